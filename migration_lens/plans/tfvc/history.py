"""Reconstruct the current snapshot, file versions and file lineage from a TFVC change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.content import is_removal, byte_length
from migration_lens.functions.paths import ancestors
from migration_lens.keys import CHANGE_KEY
from migration_lens.operators.dedup import first_row
from migration_lens.operators.graphs import find_roots
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.sequence import get_counter_block, with_window_columns
from migration_lens.plans.tfvc.replay import PATH_KEY, get_latest_contents
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate

REMOVED = "removed"


def get_latest_snapshot(estate: Estate, as_of: int | None = None) -> DataFrame:
    """Return the files that exist now, or as of changeset ``as_of`` (inclusive), with their content.

    Each path keeps its latest content, unless the path or an ancestor folder was removed at or after that write.
    """
    changes = estate.table("tfvc_changes")
    if as_of is not None:
        changes = changes.filter(F.col("changeset_id") <= as_of)
    latest_change = F.max(F.struct("changeset_id", "ordinal"))
    writes = (
        changes.filter("content IS NOT NULL")
        .groupBy(*PATH_KEY)
        .agg(latest_change.alias("written"))
    )
    removals = (
        changes.filter(is_removal("change_type"))
        .groupBy("collection", F.col("path").alias("holder"))
        .agg(latest_change.alias("removed"))
    )
    path_ancestors = writes.withColumn(
        "holder", F.explode(F.array_append(ancestors("path"), F.col("path")))
    )
    existing_paths = (
        lookup_join(path_ancestors, removals, ["collection", "holder"], "left")
        .groupBy(*PATH_KEY, "written.changeset_id", "written.ordinal")
        .agg(F.expr("count_if(removed >= written) AS hits"))
        .filter("hits = 0")
    )
    return existing_paths.join(
        get_latest_contents(changes, F.desc("ordinal")), list(PATH_KEY)
    ).select(
        *PATH_KEY,
        "changeset_id",
        byte_length("content").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "content"
    )


def build_path_versions(estate: Estate) -> DataFrame:
    """Build the SCD Type 2 history of each path, with the changeset range in which each version was valid.

    Contents are compared by hash, so they are read once and never shuffled.
    """
    state = F.when(is_removal("change_type"), REMOVED).otherwise(F.sha2("content", 256))
    states = estate.table("tfvc_changes").select(
        *CHANGE_KEY,
        "path",
        state.alias("state"),
        byte_length("content").alias("size_bytes")
    )
    states = materialize(
        first_row(
            states.filter("state IS NOT NULL"),
            [*PATH_KEY, "changeset_id"],
            [F.desc("ordinal")],
        )
    )

    block = get_counter_block("changeset_id")
    is_version = F.col("state") != REMOVED
    lagged = with_window_columns(
        states,
        PATH_KEY,
        ["changeset_id"],
        block=block,
        previous={"state_before": F.col("state")},
    )
    transitions = with_window_columns(
        lagged.filter("NOT state <=> state_before"),
        PATH_KEY,
        ["changeset_id"],
        block=block,
        totals={"versions": is_version.cast("int")},
        following={"valid_to": F.col("changeset_id")},
    )
    return transitions.filter(is_version).selectExpr(
        *PATH_KEY,
        "changeset_id AS valid_from",
        "valid_to",
        "CAST(versions AS INT) AS version_no",
        "size_bytes"
    )


def trace_file_lineage(estate: Estate) -> DataFrame:
    """Trace each rename or branch back through earlier ones to the file's original path.

    Each move produces two events: an outgoing one at its source path and an incoming one at its destination.
    Its parent is the latest preceding move into its source path.
    """
    moves = (
        estate.table("tfvc_changes")
        .filter("source_path != ''")
        .select(*CHANGE_KEY, "path", "source_path")
        .distinct()
    )
    events = moves.selectExpr(
        "collection",
        "struct(changeset_id, ordinal, path, source_path) AS move",
        "stack(2, false, source_path, true, path) AS (arrives, path)",
    )
    events_with_parent = with_window_columns(
        events,
        PATH_KEY,
        ["move", "arrives"],
        previous={"parent": F.when(F.col("arrives"), F.col("move"))},
    )
    lineage = find_roots(
        events_with_parent.filter("NOT arrives").selectExpr(
            "collection AS scope", "move AS vertex", "parent"
        )
    )
    return lineage.selectExpr(
        "scope AS collection",
        "vertex.changeset_id",
        "vertex.ordinal",
        "vertex.path",
        "root.source_path AS origin_path",
        "root.changeset_id AS origin_changeset_id",
        "CAST(depth + 1 AS INT) AS hops",
    )
