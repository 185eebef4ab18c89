"""Migrate a TFVC project as a single snapshot by aggregating its change log and building check-in requests.

Planning uses only paths and changeset IDs. File content is joined last, and each task shuffles only the
latest version it has read of each path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.content import as_base64, decode_text, is_utf8_text
from migration_lens.functions.dates import LONG_MAX
from migration_lens.functions.paths import is_within_folder, project_root, relative_to
from migration_lens.functions.text import fill_null
from migration_lens.keys import PROJECT_KEY, TARGET_PROJECT_KEY
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import (
    lookup_join,
    prefix_join,
    bloom_semi_join,
    get_shuffle_partitions,
    union_all,
)
from migration_lens.operators.sequence import with_window_columns
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate

FILE_KEY = (*PROJECT_KEY, "relative_path")
PATH_KEY = ("collection", "path")

# Code pages, content types and comment used in check-in requests.
BINARY_ENCODING, BINARY_TYPE = -1, "base64encoded"
TEXT_ENCODING, TEXT_TYPE = 65001, "rawText"
CHECK_IN_COMMENT = "Migrated from source TFVC"

MAX_REQUEST_BYTES = 16 * 2**20
CHANGE_OVERHEAD_BYTES = 256
REQUEST_SCHEMA = """
    changes array<struct<
        changeType: string,
        item: struct<path: string, version: bigint, contentMetadata: struct<encoding: int>>,
        newContent: struct<content: string, contentType: string>>>,
    comment string"""


def aggregate_changes_by_path(estate: Estate, boundary: bool = False) -> DataFrame:
    """Aggregate the change log to one row per migration pair and relative path.

    ``version`` is the changeset of the first plain 'delete', which is final even if the path is re-added;
    ``history.get_latest_snapshot`` does include re-added files. ``changeset_id`` and ``path`` identify the
    latest content. Paths are matched to a project by prefix, so ``$/P`` also matches ``$/P2``
    unless ``boundary`` is set.
    """
    changes = estate.table("tfvc_changes").selectExpr(
        "collection",
        "path",
        "IF(change_type = 'delete', changeset_id, NULL) AS version",
        "IF(content IS NULL, NULL, struct(changeset_id, ~ordinal AS precedence, path)) AS newest",
    )
    agg_exprs = (F.min("version").alias("version"), F.max("newest").alias("newest"))
    roots = estate.pairs("tfvc_migration").select(
        *PROJECT_KEY, *TARGET_PROJECT_KEY, project_root("project").alias("root")
    )
    paths = (
        changes.groupBy("collection", "path")
        .agg(*agg_exprs)
        .withColumn("top", _extract_top_folder("path"))
    )
    matched = lookup_join(
        paths, _find_candidate_roots(changes, roots), ["collection", "top"]
    ).filter(F.startswith("path", "root"))
    if boundary:
        matched = matched.filter(is_within_folder("path", "root"))
    target_path = F.translate(
        F.concat_ws("/", project_root("target_project"), "relative_path"), "\\", "/"
    )
    return (
        matched.withColumn("relative_path", relative_to("path", "root"))
        # Only paths that differ in slashes remain to be merged, so partial aggregation is not worth a pre-shuffle sort.
        .repartition(*FILE_KEY)
        .groupBy(*FILE_KEY, *TARGET_PROJECT_KEY)
        .agg(*agg_exprs)
        .filter("relative_path != ''")
        .select(
            *FILE_KEY,
            "target_collection",
            target_path.alias("target_path"),
            "version",
            "newest.changeset_id",
            "newest.path",
        )
    )


def with_target_version(estate: Estate, paths: DataFrame) -> DataFrame:
    """Add ``on_target_since`` to aggregated paths: the path's earliest changeset on the target, or null if absent."""
    target_versions = (
        estate.table("tfvc_items")
        .groupBy(
            F.col("collection").alias("target_collection"),
            F.col("path").alias("target_path"),
        )
        .agg(F.min(fill_null("version", -LONG_MAX - 1)).alias("on_target_since"))
    )
    return lookup_join(
        paths, target_versions, ["target_collection", "target_path"], "left"
    )


def filter_surviving_paths(paths: DataFrame) -> DataFrame:
    """Keep the aggregated paths that have content and were never deleted."""
    return paths.filter("version IS NULL AND changeset_id IS NOT NULL")


def build_snapshot(estate: Estate, paths: DataFrame) -> DataFrame:
    """Return the aggregated paths that were never deleted, with their ``content``."""
    return with_content(estate, filter_surviving_paths(paths))


def with_content(estate: Estate, paths: DataFrame) -> DataFrame:
    """Join the latest ``content`` to each aggregated path and drop the ``path`` column."""
    scoped_changes = bloom_semi_join(
        estate.table("tfvc_changes"), estate.accepted("tfvc_migration"), ["collection"]
    )
    return paths.join(
        get_latest_contents(scoped_changes, F.asc("ordinal")), list(PATH_KEY)
    ).drop("path")


def get_latest_contents(changes: DataFrame, tiebreaker: Column) -> DataFrame:
    """Return ``(collection, path, content)`` from each path's latest changeset that has content."""
    content_changes = changes.filter("content IS NOT NULL").select(
        *PATH_KEY, "changeset_id", "ordinal", "content"
    )
    return first_row(
        content_changes, PATH_KEY, [F.desc("changeset_id"), tiebreaker]
    ).select(*PATH_KEY, "content")


def build_upload_manifest(files: DataFrame, text_as_text: bool) -> DataFrame:
    """Build the add and edit manifest rows for snapshot files. Requires the ``on_target_since`` column."""
    is_text = F.col("is_text")
    return files.withColumn(
        "is_text", is_utf8_text("content") if text_as_text else F.lit(False)
    ).select(
        *FILE_KEY,
        "target_path",
        F.expr("IF(on_target_since IS NULL, 'add', 'edit') AS change_type"),
        F.when(is_text, TEXT_ENCODING).otherwise(BINARY_ENCODING).alias("encoding"),
        F.when(is_text, TEXT_TYPE).otherwise(BINARY_TYPE).alias("content_type"),
        F.when(is_text, decode_text("content"))
        .otherwise(as_base64("content"))
        .alias("content"),
    )


def build_manifest_with_deletes(estate: Estate, paths: DataFrame) -> DataFrame:
    """Build a manifest of uploads (text files as raw text) and deletes of paths on the target at that version."""
    deletes = paths.filter("on_target_since <= version").selectExpr(
        *FILE_KEY, "target_path", "'delete' AS change_type", "version"
    )
    return union_all(
        [
            build_upload_manifest(build_snapshot(estate, paths), text_as_text=True),
            deletes,
        ]
    )


def skipped_deletes(paths: DataFrame) -> DataFrame:
    """Return the deletes that cannot be applied to the target, with the reason."""
    return paths.filter(
        "version IS NOT NULL AND (on_target_since IS NULL OR on_target_since > version)"
    ).selectExpr(
        *FILE_KEY,
        "target_path",
        "version",
        "IF(on_target_since IS NULL, 'not in target', 'not at version') AS reason",
    )


def build_check_in_requests(
    manifest: DataFrame, request_bytes: int = MAX_REQUEST_BYTES
) -> DataFrame:
    """Batch a materialized manifest into requests per migration pair, each at most ``request_bytes`` plus one file."""
    change_bytes = (
        fill_null(F.octet_length("content"), 0)
        + F.octet_length("target_path")
        + CHANGE_OVERHEAD_BYTES
    )
    change_sizes = manifest.select(*FILE_KEY, change_bytes.alias("weight"))
    running_totals = with_window_columns(
        change_sizes, PROJECT_KEY, ["relative_path"], totals={"so_far": F.col("weight")}
    )
    request_ids = running_totals.selectExpr(
        *FILE_KEY, f"(so_far - weight) DIV {request_bytes} AS request"
    )
    change = F.expr(
        """struct(
            change_type AS changeType,
            struct(target_path AS path, version,
                   IF(content IS NULL, NULL, struct(encoding)) AS contentMetadata) AS item,
            IF(content IS NULL, NULL, struct(content, content_type AS contentType)) AS newContent)"""
    )
    return (
        manifest.join(request_ids, list(FILE_KEY))
        .repartition(get_shuffle_partitions(manifest), *PROJECT_KEY, "request")
        .groupBy(*PROJECT_KEY, "request")
        .agg(
            F.collect_list(change).alias("changes"),
            F.lit(CHECK_IN_COMMENT).alias("comment"),
        )
    )


def summarize_requests(requests: DataFrame, pair_key: Sequence[str]) -> DataFrame:
    """Summarize the change counts and content size of the check-in requests for each migration pair."""
    return (
        requests.select(*pair_key, "comment", F.inline("changes"))
        .groupBy(*pair_key)
        .agg(
            *[
                F.expr(f"count_if(changeType = '{kind}') AS {kind}s")
                for kind in ("add", "edit", "delete")
            ],
            F.count_if(F.col("newContent.contentType") == BINARY_TYPE).alias(
                "base64_files"
            ),
            fill_null(F.sum(F.length("newContent.content")), 0).alias("content_chars"),
            F.max("comment").alias("comment"),
        )
    )


def _find_candidate_roots(changes: DataFrame, roots: DataFrame) -> DataFrame:
    """Match each ``top`` folder in the changes to every root that could be a prefix of its paths.

    If a path starts with a root, its top-level folder starts with the root's top-level folder. The prefix join
    therefore only needs to run on the few distinct top-level folders instead of on every path.
    """
    top_folders = changes.select(
        "collection", _extract_top_folder("path").alias("top")
    ).distinct()
    candidates = prefix_join(
        top_folders,
        roots.withColumn("root_top", _extract_top_folder("root")),
        ["collection"],
        "top",
        "root_top",
    )
    # Materialize so that Spark has size statistics before deciding whether to shuffle the paths.
    return materialize(candidates)


def _extract_top_folder(path: str) -> Column:
    """Extract the part of the path before the second slash, such as ``$/P``."""
    return F.substring_index(path, "/", 2)
