"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from migration_lens.functions.text import ColumnLike
from migration_lens.operators.joins import bloom_semi_join, bloom_anti_join
from migration_lens.scratch import materialize


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at most
    ``count`` rows per key and a hot key never overloads a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count}")


def first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order`` must be exact duplicates."""
    return get_top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def sifted_first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate like ``first_row``, but shuffle only a key hash for rows whose key is unique.

    Those rows keep their locality, so they also compress better in a later shuffle. Rows with duplicate keys,
    plus a few Bloom filter false positives, are ranked by their full keys and materialized. ``rows`` is scanned
    several times, so it should be read directly from files.
    """
    hashed_df = rows.withColumn("_digest", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_digest").count().filter("count > 1")
    )
    # If most rows have to be ranked anyway, pre-filtering is not worth the cost of materializing them.
    if 2 * (duplicate_hashes_df.agg(F.sum("count")).first()[0] or 0) > rows.count():
        return first_row(rows, keys, order)
    deduped_df = first_row(
        bloom_semi_join(hashed_df, duplicate_hashes_df, ["_digest"]).drop("_digest"),
        keys,
        order,
    )
    return (
        bloom_anti_join(hashed_df, duplicate_hashes_df, ["_digest"])
        .drop("_digest")
        .unionByName(materialize(deduped_df))
    )
