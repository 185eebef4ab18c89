"""Incrementally sync previously migrated work items with their source.

A target item's *watermark* (``mark``) is the latest change timestamp of the item or any of its revisions. The
first source revision after the watermark is *pending*, as are all later revisions, since their dates may be
unparseable or out of order.

Results depend only on the estate, not on the output of earlier runs, so reruns are idempotent.
A target item is identified by ``item_key``: its ID, or its reflected ID until the target assigns one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.dates import instant
from migration_lens.functions.fields import field, update_fields
from migration_lens.keys import WORK_ITEM_KEY
from migration_lens.mapping import Mapping
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.sequence import get_counter_block, with_row_number
from migration_lens.plans.work_items import migration
from migration_lens.plans.work_items.copies import SOURCE_ITEM, target_projects
from migration_lens.plans.work_items.history import REVISION
from migration_lens.plans.work_items.migration import Triage
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate

TARGET_ITEM_KEY = ["target_collection", "item_key"]
TARGET_ITEM_KEY_EXPRS = ("collection AS target_collection", "string(id) AS item_key")


def get_existing_items(estate: Estate) -> DataFrame:
    """Return the current items of all target projects."""
    targets = target_projects(estate)
    target_estate = estate.within(targets.select("collection").distinct(), "work_items")
    items = lookup_join(
        target_estate.current_items("fields", "relations"),
        targets,
        targets.columns,
        "semi",
    )
    return items.selectExpr(
        *TARGET_ITEM_KEY_EXPRS,
        "project AS target_project",
        "bigint(rev)",
        "fields",
        "relations",
    )


def get_existing_revisions(estate: Estate, items: DataFrame) -> DataFrame:
    """Return the deduplicated revisions for ``get_existing_items``, with ``source_rev`` null and ``retyped`` false."""
    revision_exprs = (
        "bigint(rev)",
        "work_item_type",
        "changed_date",
        "fields",
        "int(NULL) AS source_rev",
        "false AS retyped",
    )
    raw_revisions = estate.table("work_item_revisions").selectExpr(
        *TARGET_ITEM_KEY_EXPRS, *revision_exprs
    )
    return first_row(
        lookup_join(raw_revisions, items, TARGET_ITEM_KEY, "semi"),
        [*TARGET_ITEM_KEY, "rev"],
        ["rev"],
    )


def with_watermarks(
    outcomes: DataFrame, items: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return the source items that are or will be on the target, with the target key, ``mark`` and ``last_rev``."""
    current_states = items.select(
        *TARGET_ITEM_KEY, "rev", field(fields.CHANGED_DATE).alias("changed_date")
    )
    by_target_item = current_states.union(
        revisions.select(current_states.columns)
    ).groupBy(*TARGET_ITEM_KEY)
    watermarks = by_target_item.agg(
        F.max(instant("changed_date")).alias("mark"), F.max("rev").alias("last_rev")
    )
    keyed_outcomes = outcomes.withColumn(
        "item_key", F.expr("coalesce(string(target_id), reflected_id)")
    ).drop("age")
    return keyed_outcomes.filter("outcome IN ('moved', 'exists')").join(
        watermarks, TARGET_ITEM_KEY, "left"
    )


def build_appended_revisions(
    estate: Estate, mapping: Mapping, triage: Triage, watermarked: DataFrame
) -> DataFrame:
    """Map the pending revisions within the mapping's limit and renumber them to follow the target's ``last_rev``."""
    raw_revisions = estate.table("work_item_revisions")
    timestamped = lookup_join(
        raw_revisions.select(*REVISION, instant("changed_date").alias("at")),
        watermarked,
        WORK_ITEM_KEY,
    )
    start_revs = timestamped.filter("mark IS NULL OR at > mark").groupBy(
        *WORK_ITEM_KEY, "item_key", "last_rev"
    )
    start_revs = materialize(start_revs.agg(F.min("rev").alias("first_pending")))
    pending = lookup_join(raw_revisions, start_revs, WORK_ITEM_KEY).filter(
        "rev >= first_pending"
    )
    mapped = materialize(
        migration.target_revisions(
            estate.replace(work_item_revisions=pending), mapping, triage
        )
    )
    return with_row_number(
        mapped, WORK_ITEM_KEY, ["rev"], "place", get_counter_block("rev")
    ).select(
        *TARGET_ITEM_KEY,
        F.expr("coalesce(last_rev, 0) + place AS rev"),
        mapping.target_type(F.col("source_type")).alias("work_item_type"),
        "changed_date",
        F.map_filter("fields", lambda name, _: name != fields.TYPE).alias("fields"),
        F.col("rev").alias("source_rev"),
        F.lit(False).alias("retyped"),
    )


def build_updated_histories(
    revisions: DataFrame, appended: DataFrame, mapping: Mapping
) -> DataFrame:
    """Return the full history of each item with appended revisions.

    If ``mapping.final_type`` is set, existing revisions take the type of the latest appended revision.
    """
    latest_types = appended.groupBy(*TARGET_ITEM_KEY).agg(
        F.max_by("work_item_type", "rev").alias("last_type")
    )
    existing = lookup_join(revisions, latest_types, TARGET_ITEM_KEY)
    if mapping.final_type:
        existing = existing.withColumns(
            {
                "retyped": F.expr("NOT work_item_type <=> last_type"),
                "work_item_type": existing.last_type,
            }
        )
    return existing.drop("last_type").unionByName(appended)


def build_item_upserts(
    estate: Estate,
    mapping: Mapping,
    watermarked: DataFrame,
    items: DataFrame,
    appended: DataFrame,
) -> DataFrame:
    """Build upserts for new items and items with appended revisions, as of their latest revision.

    Target-only fields and the target item's reflected ID are preserved.
    """
    latest_revisions = first_row(appended, TARGET_ITEM_KEY, [F.desc("rev")])
    latest_fields = update_fields(
        F.col("fields"), {fields.TYPE: F.col("work_item_type")}
    ).alias("newest")
    candidates = watermarked.join(
        latest_revisions.select(
            *TARGET_ITEM_KEY, F.col("rev").alias("new_rev"), latest_fields
        ),
        TARGET_ITEM_KEY,
        "left",
    )
    source_items = migration.mapped_items(
        estate, mapping, candidates.filter("target_id IS NULL OR new_rev IS NOT NULL")
    )
    joined = source_items.join(
        items.selectExpr(*TARGET_ITEM_KEY, "fields AS own", "relations"),
        TARGET_ITEM_KEY,
        "left",
    )
    merged_fields = update_fields(
        _merge_field_maps("own", "fields", "newest"),
        {fields.REFLECTED_ID: joined.own[fields.REFLECTED_ID]},
    )
    rev = F.coalesce("new_rev", F.lit(1)).alias("rev")
    return joined.select(
        *TARGET_ITEM_KEY,
        "target_project",
        rev,
        merged_fields.alias("fields"),
        "relations",
    )


def summarize_catch_up(watermarked: DataFrame, revisions: DataFrame) -> DataFrame:
    """Summarize the action taken on the target for each source item, based on the stored ``revisions``."""
    appended_rev = F.when(F.isnotnull("source_rev"), F.col("rev"))
    history_stats = revisions.groupBy(*TARGET_ITEM_KEY).agg(
        F.count("source_rev").alias("appended"),
        F.count("*").alias("history_count"),
        F.count_if("retyped").alias("retyped"),
        F.max_by(field(fields.TITLE), appended_rev).alias("title"),
        F.max_by(field(fields.STATE), appended_rev).alias("state"),
    )
    count_cols = ["appended", "history_count", "retyped"]
    action_expr = "CASE WHEN target_id IS NULL THEN 'create' WHEN appended > 0 THEN 'update' ELSE 'keep' END AS action"
    joined = watermarked.join(history_stats, TARGET_ITEM_KEY, "left").fillna(
        0, count_cols
    )
    return joined.selectExpr(
        *SOURCE_ITEM, "target_id", action_expr, *count_cols, "title", "state"
    )


def _merge_field_maps(*map_cols: str) -> Column:
    """Merge nullable field maps, keeping the last non-null value for each key."""
    merged = empty_map = F.create_map().cast("map<string, string>")
    for col_name in map_cols:
        merged = F.map_zip_with(
            merged,
            F.coalesce(col_name, empty_map),
            lambda _, old, new: F.coalesce(new, old),
        )
    return merged
