"""Running totals and lag/lead values within ordered groups of any size.

A plain window sorts each group in one task. Here each group is split into consecutive blocks. Windows run
within blocks, and a second window over one summary row per block carries values across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from migration_lens.functions.text import ColumnLike, fill_null
from migration_lens.scratch import materialize

BLOCK_BITS = 16


def get_counter_block(counter: ColumnLike) -> Column:
    """Return a block ID for a group ordered by a counter that is unique within it. Blocks have at most 65,536 rows."""
    return F.shiftright(counter, BLOCK_BITS)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    *,
    block: Column | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns computed within each ordered group.

    Args:
        keys: grouping columns; must not be null.
        order: ascending sort keys without ties.
        block: a block ID that is non-decreasing in ``order`` and shared by few rows of a group. If omitted,
            the rows are range-partitioned, which suits any distribution but costs an extra pass.
        totals: output column -> value to sum up to and including the current row.
        previous: output column -> value to take from the nearest preceding row where it is not null.
        following: output column -> non-null value to take from the next row.
    """
    if block is None:
        # Range bounds are sampled, so materialize to make both branches of the plan see the same partitions.
        rows = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                "_block", F.spark_partition_id()
            )
        )
    else:
        rows = rows.withColumn("_block", block)

    sort_key = F.struct(*order) if len(order) > 1 else order[0]
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_frame = (Window.unboundedPreceding, -1)

    block_aggs, carry_exprs, output_exprs = [], {}, {}
    for name, value in (totals or {}).items():
        carry_col = f"_carried_{name}"
        block_aggs.append(F.sum(value).alias(carry_col))
        carry_exprs[carry_col] = F.sum(carry_col).over(
            cross_block_window.rowsBetween(*preceding_frame)
        )
        running_total = F.sum(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        output_exprs[name] = running_total + fill_null(carry_col, 0)
    for name, value in (previous or {}).items():
        carry_col = f"_carried_{name}"
        block_aggs.append(
            F.max_by(value, F.nvl2(value, sort_key, F.lit(None))).alias(carry_col)
        )
        carry_exprs[carry_col] = F.last(carry_col, ignorenulls=True).over(
            cross_block_window.rowsBetween(*preceding_frame)
        )
        output_exprs[name] = F.coalesce(
            F.last(value, ignorenulls=True).over(
                block_window.rowsBetween(*preceding_frame)
            ),
            carry_col,
        )
    for name, value in (following or {}).items():
        carry_col = f"_carried_{name}"
        block_aggs.append(F.min_by(value, sort_key).alias(carry_col))
        carry_exprs[carry_col] = F.lead(carry_col).over(cross_block_window)
        output_exprs[name] = F.coalesce(F.lead(value).over(block_window), carry_col)

    carry_df = (
        rows.groupBy(*keys, "_block")
        .agg(*block_aggs)
        .withColumns(carry_exprs)
        .filter(" OR ".join(f"`{carry_col}` IS NOT NULL" for carry_col in carry_exprs))
    )
    return (
        rows.join(carry_df, [*keys, "_block"], "left")
        .withColumns(output_exprs)
        .drop("_block", *carry_exprs)
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Number the rows of each group from 1; see ``with_window_columns``."""
    return with_window_columns(rows, keys, order, block=block, totals={name: F.lit(1)})
