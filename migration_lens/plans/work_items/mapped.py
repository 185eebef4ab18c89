"""Preview how each part of a mapping transforms the current work items before migrating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.fields import node_paths_by_kind, extract_identities
from migration_lens.keys import PROJECT_KEY, TARGET_PROJECT_KEY, WORK_ITEM_KEY
from migration_lens.mapping import Mapping
from migration_lens.mapping.document import TAG_SEPARATOR
from migration_lens.mapping.field_maps import Merge, ValueMap
from migration_lens.operators.joins import lookup_join
from migration_lens.sources.estate import Estate


def get_copied_fields(estate: Estate, mapping: Mapping) -> DataFrame:
    """Return the target values of field copies and the names of the input fields that are not skipped."""
    mapped_columns = mapping.values(stack_rank=fields.STACK_RANK) | mapping.assigned(
        old_rank="Custom.OldRank",
        story_points=fields.STORY_POINTS,
        description2=fields.DESCRIPTION_COPY,
        urgency="Custom.Urgency",
    )
    retained_fields = F.sort_array(F.map_keys(mapping.without_skipped(F.col("fields"))))
    return _select_item_columns(estate, **mapped_columns, kept_fields=retained_fields)


def get_translated_values(estate: Estate, mapping: Mapping) -> DataFrame:
    """Return state, type, lane and risk after applying the value maps, flagging states that fell back to a default."""
    default_conditions = [
        rule.applies() & ~rule.has_entry()
        for rule in mapping.field_maps
        if isinstance(rule, ValueMap)
        and rule.target == fields.STATE
        and rule.default is not None
    ]
    columns = mapping.values(state=fields.STATE, work_item_type=fields.TYPE)
    columns |= mapping.assigned(lane="Custom.Lane", risk="Custom.Risk")
    return _select_item_columns(
        estate,
        state=columns.pop("state"),
        state_defaulted=_any_true(default_conditions),
        **columns,
    )


def tags(estate: Estate, mapping: Mapping) -> DataFrame:
    """Return each item's tags and tag count after applying the tag maps."""
    return _select_item_columns(estate, tags=mapping.tags()).select(
        *WORK_ITEM_KEY,
        F.array_join("tags", TAG_SEPARATOR).alias("tags"),
        F.size("tags").alias("tag_count"),
    )


def get_rewritten_text(estate: Estate, mapping: Mapping) -> DataFrame:
    """Return the minor release and description after applying the text maps, flagging items with merged fields."""
    merge_conditions = [
        rule.applies() & ~rule.is_done()
        for rule in mapping.field_maps
        if isinstance(rule, Merge)
    ]
    columns = mapping.assigned(minor_release="Custom.MinorRelease") | mapping.values(
        description=fields.DESCRIPTION
    )
    return _select_item_columns(estate, **columns, merged=_any_true(merge_conditions))


def find_cleaning_losses(estate: Estate, mapping: Mapping) -> DataFrame:
    """Find the field values changed by cleaning, with the number of characters removed and a truncation flag."""
    cleaner = mapping.clean
    changed_fields = F.map_filter(
        "fields", lambda _, value: cleaner.cut(cleaner.replace(value)) != value
    )
    values_df = _select_item_columns(estate, changing=changed_fields).select(
        *WORK_ITEM_KEY, F.explode("changing").alias("field", "value")
    )
    replaced_value = F.col("kept")
    return values_df.withColumn("kept", cleaner.replace(F.col("value"))).select(
        *WORK_ITEM_KEY,
        "field",
        cleaner.cut(replaced_value).alias("cleaned"),
        (F.length("value") - F.length(replaced_value)).alias("removed"),
        (cleaner.cut(replaced_value) != replaced_value).alias("truncated"),
    )


def map_node_paths(estate: Estate, mapping: Mapping) -> DataFrame:
    """Map each current or historical area and iteration path to its target path, per migration pair."""
    paths = node_paths_by_kind()
    revisions_df = estate.table("work_item_revisions").select(
        *PROJECT_KEY, "id", paths.alias("paths")
    )
    path_usage_df = (
        revisions_df.unionByName(estate.current_items(paths=paths).drop("rev"))
        .select(
            *PROJECT_KEY, "id", F.explode_outer("paths").alias("kind", "source_path")
        )
        .filter("source_path != ''")
        .groupBy(*PROJECT_KEY, "kind", "source_path")
        .agg(F.count_distinct("id").alias("item_count"))
    )
    pairs_df = estate.pairs("workitem_migration").select(
        *PROJECT_KEY, *TARGET_PROJECT_KEY
    )
    return with_target_path(lookup_join(path_usage_df, pairs_df, PROJECT_KEY), mapping)


def with_target_path(nodes_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Add the path of each ``(kind, source_path)`` in its ``target_project``, and whether it passes the filters."""
    path = F.col("source_path")
    project = F.col("target_project")
    is_area = F.col("kind") == "area"
    areas = mapping.areas
    iterations = mapping.iterations
    target_path = F.when(is_area, areas.target_path(path, project)).otherwise(
        iterations.target_path(path, project)
    )
    is_included = F.when(is_area, areas.includes(path)).otherwise(
        iterations.includes(path)
    )
    return nodes_df.withColumns({"target_path": target_path, "included": is_included})


def named_people(estate: Estate) -> DataFrame:
    """Return one row per current item and identity ``field`` that references a ``source_user``."""
    items_df = estate.current_items(people=extract_identities())
    return items_df.select(
        *PROJECT_KEY, "id", F.explode("people").alias("field", "source_user")
    )


def with_target_user(df: DataFrame, user_map_df: DataFrame) -> DataFrame:
    """Add ``target_user`` and ``mapped``. Unmapped users fall back to ``source_user``."""
    return lookup_join(df, user_map_df, ["source_user"], "left").withColumns(
        {
            "target_user": F.coalesce("target_user", "source_user"),
            "mapped": F.isnotnull("target_user"),
        }
    )


def map_users(estate: Estate) -> DataFrame:
    """Apply the user map to the users referenced in identity fields."""
    mapped_users_df = with_target_user(named_people(estate), estate.user_map)
    return mapped_users_df.select(
        *WORK_ITEM_KEY, "field", "source_user", "target_user", "mapped"
    )


def map_work_items(estate: Estate, mapping: Mapping) -> DataFrame:
    """Apply the full mapping to all current items and list the fields that changed.

    If an item's project has no migration pair, that project is also used as the target.
    """
    items_df = estate.current_items("fields", selected=mapping.selects())
    pairs_df = estate.pairs("workitem_migration").select(*PROJECT_KEY, "target_project")
    items_with_target_df = lookup_join(
        items_df, pairs_df, PROJECT_KEY, "left"
    ).withColumns(
        {
            "target_project": F.coalesce("target_project", "project"),
            "before": F.col("fields"),
        }
    )
    return mapping.apply(
        items_with_target_df, estate.user_map if mapping.user_fields else None
    ).select(
        *PROJECT_KEY,
        "id",
        "rev",
        "target_project",
        "selected",
        F.sort_array(F.map_keys(fields.diff_fields("before", "fields"))).alias(
            "changed_fields"
        ),
        "fields",
    )


def _select_item_columns(estate: Estate, **columns: Column) -> DataFrame:
    return estate.current_items(**columns).drop("project", "rev")


def _any_true(conditions: list[Column]) -> Column:
    return F.array_contains(F.array(F.lit(False), *conditions), True)
