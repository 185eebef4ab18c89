"""Reconcile the contents of staged rows, for cases where matching row counts are not sufficient.

There are three comparisons: by column, by full row, and by key (file, commit or tag). All normalize values with
``to_canonical_string`` and exclude collection, project and repository, which change during migration. Source and
target are compared by aggregation rather than by a join, so duplicate rows and hot keys do not cause skew.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.functions.cells import to_canonical_string
from migration_lens.keys import REPOSITORY_KEY
from migration_lens.plans.reconciliation.counts import SIDES
from migration_lens.sources.staging import TABLE

TABLE_PAIR_KEY = ["recon_type", "table_name"]
# Key columns of each report sheet that are stable across a migration. Work items and changesets get new ids.
ROW_KEYS = {
    "source_code": ("branch", "path"),
    "commits": ("branch", "commit_id"),
    "tags": ("ref_name",),
}
COLUMN_SUMMARY_SCHEMA = "array<struct<column_name: string, source_values: bigint, target_values: bigint, differs: boolean>>"


def reconcile_columns(
    sheet: DataFrame, ignored_columns: Collection[str] = ()
) -> DataFrame:
    """Return each side's non-null count and a ``finding`` per table pair and populated column of a staged sheet.

    The finding is 'source only', 'target only', 'different', or 'same' if both sides have each value equally often.
    Each task shuffles one row of partial aggregates per table pair, regardless of how many rows it reads.
    """
    column_summaries = [
        F.struct(
            F.lit(name),
            *[F.count(F.when(_is_on_side(side), value)) for side in SIDES],
            _checksums_differ(value),
        )
        for name, value in _get_compared_columns(sheet, ignored_columns).items()
    ]
    pair_summaries = (
        _filter_known_sides(sheet)
        .groupBy(*TABLE_PAIR_KEY)
        .agg(F.array(*column_summaries).cast(COLUMN_SUMMARY_SCHEMA).alias("sums"))
    )
    populated_columns = pair_summaries.select(*TABLE_PAIR_KEY, F.inline("sums")).filter(
        "source_values + target_values > 0"
    )
    finding = F.expr(
        "CASE WHEN target_values = 0 THEN 'source only' WHEN source_values = 0 THEN 'target only'"
        " WHEN differs THEN 'different' ELSE 'same' END"
    )
    return populated_columns.withColumn("finding", finding).drop("differs")


def find_key_differences(
    sheet: DataFrame, key: Sequence[str], ignored_columns: Collection[str] = ()
) -> DataFrame:
    """Return the ``key`` values, as JSON arrays, for which the two sides of a table pair differ, with a ``finding``.

    A key is 'missing' or 'extra' on the target, or 'other count' if the row counts differ. With equal counts it is
    'changed' if any column's values differ, and ``changed_columns`` lists those columns. Null is a valid key.
    Only keys and checksums are shuffled, not the cell values.
    """
    fields_by_name = {field.name.lower(): field for field in sheet.schema}
    if missing_columns := [name for name in key if name.lower() not in fields_by_name]:
        raise InputError(
            f"a staged sheet lacks the key columns {', '.join(missing_columns)}; it has {', '.join(sheet.columns)}"
        )
    row_key = F.to_json(
        F.array(*[to_canonical_string(fields_by_name[name.lower()]) for name in key])
    ).alias("row_key")
    compared_columns = _get_compared_columns(sheet, [*ignored_columns, *key])
    changed_columns = F.concat_ws(
        ", ",
        *[
            F.when(_checksums_differ(compared_columns[name]), name)
            for name in sorted(compared_columns)
        ],
    )
    key_summaries = (
        _filter_known_sides(sheet)
        .groupBy(*TABLE_PAIR_KEY, row_key)
        .agg(*_count_rows_per_side(), changed_columns.alias("names"))
    )
    return key_summaries.filter("source_rows != target_rows OR names != ''").selectExpr(
        "* EXCEPT (names)",
        "CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'"
        " WHEN source_rows != target_rows THEN 'other count' ELSE 'changed' END AS finding",
        "IF(source_rows = target_rows, names, NULL) AS changed_columns",
    )


def count_rows_by_content(
    sheet: DataFrame, ignored_columns: Collection[str] = ()
) -> DataFrame:
    """Count a staged sheet's source and target rows per table pair and distinct ``content`` (the row as JSON)."""
    content = F.to_json(
        F.struct(
            *[
                value.alias(name)
                for name, value in _get_compared_columns(sheet, ignored_columns).items()
            ]
        )
    )
    return (
        _filter_known_sides(sheet)
        .groupBy(*TABLE_PAIR_KEY, content.alias("content"))
        .agg(*_count_rows_per_side())
    )


def reconcile_tables(tables: DataFrame, mismatched_counts: DataFrame) -> DataFrame:
    """Derive each table pair's common, source-only and target-only row counts from the mismatched content counts."""
    source_row_count = F.when(_is_on_side("source"), F.col("row_count")).otherwise(0)
    table_sizes = _filter_known_sides(tables).select(
        *TABLE_PAIR_KEY, source_row_count.alias("size"), F.lit(0).alias("surplus")
    )
    combined_counts = table_sizes.union(
        mismatched_counts.selectExpr(*TABLE_PAIR_KEY, "0", "source_rows - target_rows")
    )
    return combined_counts.groupBy(*TABLE_PAIR_KEY).agg(
        F.expr("sum(size - greatest(surplus, 0)) AS common_rows"),
        F.expr("sum(greatest(surplus, 0)) AS source_only"),
        F.expr("sum(greatest(-surplus, 0)) AS target_only"),
    )


def _get_compared_columns(
    sheet: DataFrame, ignored_columns: Collection[str]
) -> dict[str, Column]:
    excluded_names = {
        name.lower() for name in (*TABLE, *REPOSITORY_KEY, *ignored_columns)
    }
    return {
        field.name: to_canonical_string(field)
        for field in sheet.schema
        if field.name.lower() not in excluded_names
    }


def _checksums_differ(value: Column) -> Column:
    """Check whether a group's source and target values differ, using order-independent sums of 64-bit hashes."""
    value_hash = (
        F.when(value.isNotNull(), F.xxhash64(value)).otherwise(0).cast("decimal(28)")
    )
    return F.sum(F.when(_is_on_side("source"), value_hash).otherwise(-value_hash)) != 0


def _count_rows_per_side() -> list[Column]:
    return [F.count_if(_is_on_side(side)).alias(f"{side}_rows") for side in SIDES]


def _is_on_side(side: str) -> Column:
    return F.col("node_point") == SIDES[side]


def _filter_known_sides(df: DataFrame) -> DataFrame:
    return df.filter(F.col("node_point").isin(*SIDES.values()))
