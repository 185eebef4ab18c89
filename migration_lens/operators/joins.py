"""Skew-tolerant joins, and text matching expressed as equi-joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOOM_WORDS = 1 << 22


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if its measured size allows, and otherwise splits
    skewed partitions. It only splits joins that read two shuffles directly, which a table just grouped by
    ``keys`` would prevent by reusing its partitioning. Adding the key hash to the join keys gives each
    side its own shuffle, and lets the sort compare numbers instead of long, similar strings.
    """
    key_hash = F.expr(f"hash({', '.join(keys)})")
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = lookup_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are in ``lookup_df``, plus a few Bloom filter false positives.

    Use this to pre-filter before a shuffle. The filter is broadcast as at most ``MAX_BLOOM_WORDS`` 64-bit
    words. Beyond a few hundred million lookup keys it saturates and lets most rows through.
    """
    return _bloom_join(df, lookup_df, keys, "semi")


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` drops. They can bypass a join with ``lookup_df``."""
    return _bloom_join(df, lookup_df, keys, "anti")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], num_salts: int = 16
) -> DataFrame:
    """Inner join on salted keys, for joins whose output can be far larger than their inputs.

    Adaptive query execution detects skew by input size and would leave a high-fanout key to one task, so each
    key's left rows are distributed over ``num_salts`` tasks and its right rows are replicated to all of them.
    """
    salted_keys = [*keys, "_salt"]
    num_partitions = get_shuffle_partitions(left_df)
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.hash(*left_df.columns), F.lit(num_salts))
    )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # Repartition both sides, since Spark may choose to broadcast either one.
    salted_df, replicated_df = (
        df.repartition(num_partitions, *salted_keys)
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, salted_keys).drop("_salt")


def prefix_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    prefix_col: str,
) -> DataFrame:
    """Inner join on ``keys`` where ``df[text_col]`` starts with ``lookup_df[prefix_col]``.

    Each text is truncated to the prefix lengths that occur for its key, so the work per row is bounded by the
    text length rather than the number of prefixes.
    """
    return lookup_join(
        _explode_prefixes(df, lookup_df, keys, text_col, prefix_col, "inner").drop(
            "_cut"
        ),
        lookup_df,
        [*keys, prefix_col],
    )


def with_prefixes(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    prefix_col: str,
    how: str = "left",
) -> DataFrame:
    """Add ``prefixes``, a possibly empty array of the ``lookup_df[prefix_col]`` values that ``df[text_col]`` starts with.

    Both inputs must be deduplicated. The array has at most one entry per character of the text. With
    ``how="inner"``, only rows whose keys are in ``lookup_df`` are kept; use a null prefix to list a key on its own.
    """
    prefixes_df = lookup_df.select(*keys, prefix_col, F.col(prefix_col).alias("_found"))
    joined_df = lookup_join(
        _explode_prefixes(df, lookup_df, keys, text_col, prefix_col, how),
        prefixes_df,
        [*keys, prefix_col],
        "left",
    )
    # One unmatched candidate prefix is enough to preserve the input row.
    filtered_df = joined_df.filter("_found IS NOT NULL OR coalesce(_cut, 0) = 0")
    return filtered_df.groupBy(*df.columns).agg(
        F.collect_list("_found").alias("prefixes")
    )


def substring_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    substring_col: str,
) -> DataFrame:
    """Inner join on ``keys`` where ``df[text_col]``, a short string, contains the literal ``lookup_df[substring_col]``."""
    substrings = F.transform(
        F.filter("_lengths", lambda length: length <= F.length(text_col)),
        lambda length: F.transform(
            F.sequence(F.lit(1), F.length(text_col) - length + 1),
            lambda start: F.substr(text_col, start, length),
        ),
    )
    with_lengths_df = lookup_join(
        df, _collect_lengths(lookup_df, keys, substring_col), keys
    )
    candidates_df = with_lengths_df.withColumn(
        substring_col, F.explode(F.array_distinct(F.flatten(substrings)))
    ).drop("_lengths")
    return lookup_join(candidates_df, lookup_df, [*keys, substring_col])


def wildcard_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    pattern_col: str,
) -> DataFrame:
    """Join like ``substring_join``, but with the SQL LIKE wildcards ``%`` and ``_`` in ``lookup_df[pattern_col]``.

    A pattern is only evaluated against texts that contain its longest literal segment.
    """
    segments = F.transform(
        F.split(pattern_col, "[%_]"),
        lambda segment: F.struct(F.length(segment), segment.alias("piece")),
    )
    anchored_df = lookup_df.withColumn("_anchor", F.array_max(segments)["piece"])
    like_pattern = F.concat(
        F.lit("%"), F.replace(pattern_col, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    return (
        substring_join(df, anchored_df, keys, text_col, "_anchor")
        .filter(F.like(text_col, like_pattern))
        .drop("_anchor")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bloom_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 18),
        F.lit(min(MAX_BLOOM_WORDS, 1 + lookup_df.count() // 4)),
    )
    bits = [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _extract_bit_index(key_hash, offset)
        )
        for offset in (0, 6, 12)
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_mask")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_mask")) == mask),
        how,
    )


def _extract_bit_index(key_hash: Column, offset: int) -> Column:
    return F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")


def _collect_lengths(
    lookup_df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    return lookup_df.groupBy(*keys).agg(
        F.collect_set(F.length(text_col)).alias("_lengths")
    )


def _explode_prefixes(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    prefix_col: str,
    how: str,
) -> DataFrame:
    with_lengths_df = lookup_join(
        df, _collect_lengths(lookup_df, keys, prefix_col), keys, how
    )
    valid_lengths = F.filter("_lengths", lambda length: length <= F.length(text_col))
    exploded_df = with_lengths_df.select(
        *df.columns, F.posexplode_outer(valid_lengths).alias("_cut", "_length")
    )
    return exploded_df.withColumn(prefix_col, F.left(text_col, "_length")).drop(
        "_length"
    )
