"""Assign records to shards with weighted rendezvous hashing.

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the shard with
the highest score. Scores are independent of the other shards, so adding a shard only moves records into it,
removing one only moves its own records, and changing a weight only moves records to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.operators.sequence import with_row_number

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

ROWS_PER_BLOCK = 25_000


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the highest-scoring shard for ``key``. Keys are hashed as strings, and null is a valid key."""
    weights = _get_shard_weights(shards)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / float(1 << 52)
        return F.struct((F.ln(uniform) / weight).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.zip_with(F.lit(list(weights)), F.lit(list(weights.values())), score_shard)
    )["shard"]


def assign_shards(
    rows: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    id_column: str = "doc_id",
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of ``id_column``, giving each shard a reproducible pseudorandom order. Rows are
    numbered in blocks of that hash, so no task sorts an entire shard, even with skewed keys. Duplicate ids,
    including nulls, get consecutive slots ordered by row hash. If a single id has more rows than fit in a
    block, blocks are built by sampled range partitioning instead, which costs an extra pass but gives the same
    slots. Existing ``shard`` and ``slot`` columns are overwritten; all other columns, null or not, pass
    through. Empty input gives empty output.
    """
    weights = _get_shard_weights(shards)
    id_counts_df = rows.select(F.col(id_column).alias("id")).groupBy("id").count()
    total_rows, max_rows_per_id = id_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    max_shard_rows = total_rows * (
        max(weights.values()) / sum(weights.values()) if key == id_column else 1
    )
    block_bits = int(max_shard_rows / block_rows).bit_length()
    sharded_df = rows.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), shards).alias("shard"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string")), 1).alias(
            "rank"
        ),
        F.col(id_column).alias("id"),
        F.xxhash64(*_get_hashable_columns(rows)).alias("content"),
    )
    sort_cols = ["rank", "id", "content"]
    block = F.shiftright("rank", 63 - block_bits)
    if max_rows_per_id > block_rows:
        # Identical rows are interchangeable, so the input partition id is a safe tiebreaker for range partitioning.
        sharded_df = sharded_df.withColumn("split", F.spark_partition_id())
        sort_cols = [*sort_cols, "split"]
        block = None
    numbered_df = with_row_number(sharded_df, ["shard"], sort_cols, "number", block)
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    rows: DataFrame, path: str, shards: ShardSpec, **options: object
) -> DataFrame:
    """Write the result of ``assign_shards`` as a new Parquet table partitioned by shard, and read it back."""
    assigned_df = assign_shards(rows, shards, **options)
    assigned_df.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(assigned_df.schema).parquet(path)


def get_reassigned_rows(
    rows: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move during resharding, with ``from_shard`` and ``to_shard`` columns."""
    assignments_df = rows.withColumns(
        {
            "from_shard": shard_for_key(F.col(key), old_shards),
            "to_shard": shard_for_key(F.col(key), new_shards),
        }
    )
    return assignments_df.filter("from_shard != to_shard")


def _get_hashable_columns(rows: DataFrame) -> list[Column]:
    """Return every column and its null flag. Spark cannot hash maps or variants, so those are converted to JSON."""
    columns = [
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    ]
    values = [
        F.to_json(column) if "map<" in dtype or "variant" in dtype else column
        for column, dtype in columns
    ]
    return [*values, *map(F.isnull, values)]


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise InputError(
            "there must be at least one shard, and every weight must be a positive number"
        )
    return {shard: float(weight) for shard, weight in weights.items()}
