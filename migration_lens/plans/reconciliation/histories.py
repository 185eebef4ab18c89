"""Reconcile the revision history of each migrated work item with that of its copy.

The target assigns its own revision numbers, but migration preserves revision dates. A source revision therefore
counts as migrated if the copy has one with the same timestamp. Unparseable dates are compared as strings. Revisions
with the same date are matched newest first, since a revision limit drops the oldest. No step collects all of an
item's revisions in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.dates import instant
from migration_lens.functions.fields import (
    CHANGED_DATE,
    IDENTITY_FIELDS,
    TYPE,
    display_name,
    field,
)
from migration_lens.keys import PROJECT_KEY, TARGET_PROJECT_KEY, WORK_ITEM_KEY
from migration_lens.mapping import Mapping
from migration_lens.operators.dedup import get_top_n_per_key
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.sequence import get_counter_block, with_row_number
from migration_lens.plans.work_items.copies import SOURCE_ITEM, copies
from migration_lens.plans.work_items.migration import (
    distinct_revisions,
    mapped_revisions,
)
from migration_lens.scratch import Workspace, materialize
from migration_lens.sources.estate import Estate

TARGET_KEY_ALIASES = {"collection": "target_collection", "id": "target_id"}
REVISION_STATUSES = ("same", "changed", "pending", "left_out", "missing", "extra")


def get_copied_items(estate: Estate) -> DataFrame:
    """Materialize the source items that have a copy, with the first copy's ``target_id`` and ``changed_at``."""
    pairs = estate.pairs("workitem_migration").select(*PROJECT_KEY, *TARGET_PROJECT_KEY)
    first_copies = copies(estate, changed_at=instant(field(CHANGED_DATE))).drop(
        "copy_count"
    )
    return materialize(
        lookup_join(
            first_copies.join(estate.current_items(), SOURCE_ITEM, "semi"),
            pairs,
            PROJECT_KEY,
        )
    )


def classify_revisions(estate: Estate, mapping: Mapping, items: DataFrame) -> DataFrame:
    """Return one row per revision of the ``get_copied_items`` or their copies, with both revs and a status in ``fate``.

    A revision on both sides is 'same', or 'changed' if it deviates from the mapped source in the ``differing``
    fields. Identities are compared by display name; work item types and target-only fields are ignored.
    A target-only revision is 'extra': someone has edited the target. A source-only revision is 'pending' if a
    second pass would migrate it, 'left_out' if enough later revisions were migrated to reach the mapping's limit,
    and otherwise 'missing'. No later pass will migrate a missing revision, because the copy has a later date.
    """
    paired_revisions = _pair_revisions(estate, mapping, items)
    target_dates = paired_revisions.filter("target_rev IS NOT NULL").select(
        *WORK_ITEM_KEY, "changed_at"
    )
    watermarks = (
        target_dates.union(items.select(target_dates.columns))
        .groupBy(*WORK_ITEM_KEY)
        .agg(F.max("changed_at").alias("mark"))
    )
    pending_revisions = lookup_join(paired_revisions, watermarks, WORK_ITEM_KEY).filter(
        "mark IS NULL OR changed_at > mark"
    )
    first_pending_revs = pending_revisions.groupBy(*WORK_ITEM_KEY).agg(
        F.min("source_rev").alias("first_pending")
    )
    bounds = items.select(*SOURCE_ITEM, "target_id").join(
        first_pending_revs, list(WORK_ITEM_KEY), "left"
    )
    bounds = bounds.join(
        _get_oldest_rev_within_limit(paired_revisions, mapping.revision_limit),
        list(WORK_ITEM_KEY),
        "left",
    )
    status_expr = """CASE WHEN source_rev IS NULL THEN 'extra'
                   WHEN target_rev IS NOT NULL THEN IF(size(differing) = 0, 'same', 'changed')
                   WHEN source_rev >= first_pending THEN 'pending'
                   WHEN source_rev < oldest_within THEN 'left_out' ELSE 'missing' END AS fate"""
    output_columns = (
        "target_id",
        "source_rev",
        "target_rev",
        "changed_at",
        status_expr,
        "differing",
    )
    return lookup_join(paired_revisions, bounds, WORK_ITEM_KEY).selectExpr(
        *SOURCE_ITEM, *output_columns
    )


def classify_histories(items: DataFrame, revision_statuses: DataFrame) -> DataFrame:
    """Count each copied item's revisions by status and assign the first ``verdict`` that applies.

    The verdict is 'conflict' if each side has revisions that the other lacks, so a second pass would overwrite
    the target's edits or skip the source's. Otherwise it is 'incomplete' if there are missing revisions,
    'altered' if there are changed or extra ones, 'behind' if there are pending ones, or else 'complete'.
    """
    counts = revision_statuses.groupBy(*WORK_ITEM_KEY).agg(
        *[
            F.count_if(F.col("fate") == status).alias(status)
            for status in REVISION_STATUSES
        ]
    )
    verdict = """CASE WHEN extra > 0 AND pending + missing > 0 THEN 'conflict' WHEN missing > 0 THEN 'incomplete'
                      WHEN changed + extra > 0 THEN 'altered' WHEN pending > 0 THEN 'behind' ELSE 'complete' END"""
    items_with_counts = items.join(counts, list(WORK_ITEM_KEY), "left").fillna(
        0, REVISION_STATUSES
    )
    return items_with_counts.selectExpr(
        *SOURCE_ITEM, "target_id", *REVISION_STATUSES, f"{verdict} AS verdict"
    )


def _pair_revisions(estate: Estate, mapping: Mapping, items: DataFrame) -> DataFrame:
    """Align matching source and target revisions into one row, and materialize the result without field values."""
    revisions = distinct_revisions(estate)
    source_revisions = mapped_revisions(
        estate, mapping, revisions, items.select(*SOURCE_ITEM, *TARGET_PROJECT_KEY)
    )
    target_revisions = lookup_join(
        revisions.withColumnsRenamed(TARGET_KEY_ALIASES),
        items,
        list(TARGET_KEY_ALIASES.values()),
    )
    side_aggs = [
        F.expr(f"first(state) FILTER (WHERE side = '{side}') AS {side}")
        for side in ("source", "target")
    ]
    mismatched_fields = F.map_filter(
        "source.fields",
        lambda name, value: ~value.eqNullSafe(F.col("target.fields")[name]),
    )
    mismatched_names = F.when(
        F.isnotnull("target"), F.array_sort(F.map_keys(mismatched_fields))
    )
    with Workspace(estate.spark) as workspace:
        states = workspace.hold(
            _get_revision_states(source_revisions, "source").union(
                _get_revision_states(target_revisions, "target")
            )
        )
        numbered_states = with_row_number(
            states,
            [*WORK_ITEM_KEY, "date", "side"],
            ["age"],
            "turn",
            get_counter_block("age"),
        )
        paired_states = numbered_states.groupBy(
            *WORK_ITEM_KEY, "date", "changed_at", "turn"
        ).agg(*side_aggs)
        compared_states = paired_states.withColumn(
            "differing", F.coalesce(mismatched_names, F.array())
        )
        rev_columns = "source.rev AS source_rev", "target.rev AS target_rev"
        return materialize(
            compared_states.selectExpr(
                *WORK_ITEM_KEY, *rev_columns, "changed_at", "differing"
            )
        )


def _get_revision_states(revisions: DataFrame, side: str) -> DataFrame:
    changed_at = instant("changed_date")
    normalized_fields = F.transform_values(
        F.map_filter("fields", lambda name, value: (name != TYPE) & value.isNotNull()),
        lambda name, value: F.when(
            name.isin(*IDENTITY_FIELDS), display_name(value)
        ).otherwise(value),
    )
    return revisions.select(
        *WORK_ITEM_KEY,
        F.lit(side).alias("side"),
        changed_at.alias("changed_at"),
        F.coalesce(
            F.unix_micros(changed_at).cast("string"),
            F.concat_ws(" ", F.lit("text"), "changed_date"),
        ).alias("date"),
        F.expr("-bigint(rev) AS age"),
        F.struct("rev", normalized_fields.alias("fields")).alias("state"),
    )


def _get_oldest_rev_within_limit(paired_revisions: DataFrame, limit: int) -> DataFrame:
    """Return the lowest rev among each item's latest ``limit`` migrated revisions, omitting items with fewer."""
    migrated_revisions = paired_revisions.filter(
        "source_rev IS NOT NULL AND target_rev IS NOT NULL"
    )
    cutoff_revisions = get_top_n_per_key(
        migrated_revisions, WORK_ITEM_KEY, [F.desc("source_rev")], limit, "recency"
    ).filter(F.col("recency") == limit)
    return cutoff_revisions.selectExpr(*WORK_ITEM_KEY, "source_rev AS oldest_within")
