"""Identify the work items that a cleanup of the target projects would delete, and count their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.keys import PROJECT_KEY, WORK_ITEM_KEY
from migration_lens.mapping import Mapping
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.plans.work_items.copies import target_projects
from migration_lens.sources.estate import Estate

# Table name -> (work item ID column, column that identifies a row within the item).
ITEM_TABLE_KEYS = {
    "work_items": ("id", "rev"),
    "work_item_revisions": ("id", "rev"),
    "work_item_comments": ("work_item_id", "ordinal"),
}


def flag_items_for_deletion(estate: Estate, mapping: Mapping) -> DataFrame:
    """Return the current items of all target projects, flagging those the mapping selects as ``deleted``."""
    items_df = estate.current_items(deleted=mapping.selects()).drop("rev")
    return lookup_join(items_df, target_projects(estate), PROJECT_KEY, "semi")


def with_row_counts(items_df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add a column per table in ``ITEM_TABLE_KEYS`` with the item's distinct row count across all projects."""
    row_keys_df = union_all(
        tables[name].selectExpr(
            "collection",
            f"{id_column} AS id",
            f"{sequence_column} AS place",
            f"'{name}' AS part",
        )
        for name, (id_column, sequence_column) in ITEM_TABLE_KEYS.items()
    )
    in_scope_df = lookup_join(
        row_keys_df, items_df.select("collection").distinct(), ["collection"], "semi"
    ).distinct()
    counts_df = in_scope_df.groupBy(*WORK_ITEM_KEY).agg(
        *[F.count_if(F.col("part") == name).alias(name) for name in ITEM_TABLE_KEYS]
    )
    return items_df.join(counts_df, list(WORK_ITEM_KEY), "left").fillna(
        0, list(ITEM_TABLE_KEYS)
    )
