"""Store token ids in ORC files, sorted by document id.

ORC compresses the ids with integer run-length encoding. Each file consists of stripes that tasks can read
independently. Stripes and their row groups carry min/max statistics and a Bloom filter on the document id,
so readers that filter on it can skip the remaining data using metadata alone.

A store is a directory. ``tokens`` contains one file per range of documents, called a part. ``parts`` has one
row per part with its global token offset; it is written last, so it also serves as the completion marker.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migration_lens.llm import byte_pairs
from migration_lens.llm.batches import bounded_slices, build_list_array, sanitize_text

TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start bigint"
MAX_BROADCAST_PARTS = 4_000_000


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings that control a store's read parallelism and pruning granularity."""

    documents_per_part: int = 25_000
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize the full ``text`` of each ``doc_id``, append ``end_id`` and write a new store.

    Null or empty text encodes to just ``end_id``. Every row is written, including duplicates: null doc_ids sort
    first, and equal doc_ids are ordered by text hash. Other columns are ignored, and empty input produces an
    empty store. A task needs roughly 20x the size of its longest text in memory.
    ``tokenizer_path`` is read on the driver and the model is broadcast to the executors.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(byte_pairs.read_model(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs.build_encoder(broadcast_model.value)
        tokens_written = 0
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                id_lists = encode(batch["text"][row_slice])
                offsets = id_lists.offsets.to_numpy().astype(np.int64)
                ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": batch["part"][row_slice],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": build_list_array(ids, offsets),
                    }
                )
                tokens_written += len(ids)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    sort_cols = ["doc_id", F.xxhash64("text")]
    num_partitions = max(
        sc.defaultParallelism, math.ceil(docs.count() / layout.documents_per_part)
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    encoded_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode_partition, TOKENS_SCHEMA
    )
    encoded_df.write.options(**layout.options()).orc(f"{path}/tokens")

    part_sizes_df = (
        _read_token_table(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.orc(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    Filters on doc_id are pushed down to the ORC indexes and Bloom filters.
    """
    parts_df = spark.read.schema(PARTS_SCHEMA).orc(f"{path}/parts")
    if parts_df.count() <= MAX_BROADCAST_PARTS:
        parts_df = F.broadcast(parts_df)
    joined_df = _read_token_table(spark, path).join(parts_df, "part")
    return joined_df.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
