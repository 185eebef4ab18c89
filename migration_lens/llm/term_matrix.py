"""A sparse document-term matrix with a global dictionary, stored as compressed sparse row (CSR) shards.

The dictionary of a large corpus does not fit on one machine, so it is never collected or broadcast:

1. Texts are split into shards of a few MB. Each shard assigns local ids to its words and hash-partitions them
   into vocabulary chunks, one per bucket.
2. A task streams the chunks of each bucket in shard order and ranks their words by first occurrence. A word's
   term id is derived from its rank and bucket. Frequent words appear in every shard, so the task retains only
   the bucket's distinct words rather than all of its chunks.
3. The ranks are shuffled back to their shards, which map local ids to term ids and count them into sparse rows.

Words are compared byte for byte, so the matrix is exact. The texts themselves are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from migration_lens.llm.batches import (
    bounded_slices,
    build_list_array,
    run_start_mask,
    sanitize_text,
)
from migration_lens.llm.chunks import utf8_bytes
from migration_lens.llm.words import hash_ranges
from migration_lens.operators.graph_blocks import Batches
from migration_lens.operators.joins import get_shuffle_partitions
from migration_lens.scratch import Workspace

# Document rows populate shard, position and gaps; vocabulary chunk rows populate shard, bucket and words.
LOCAL_SHARD_SCHEMA = (
    "shard bigint, position int, gaps binary, bucket bigint, words string"
)
RANKS_SCHEMA = "shard bigint, bucket bigint, ranks binary"
TEXT_BYTES_PER_TASK = 64 << 20
BUCKETS_PER_TASK = 8
VOCAB_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies for each document.

    Attributes:
        shards: ``rows`` holds a shard's documents with their text set to null. Document ``n`` has the ascending
            term ids ``indices[indptr[n]:indptr[n + 1]]``, with frequencies at the same positions in ``counts``.
        dictionary: one-to-one ``(term_id, word)`` mapping.
    """

    shards: DataFrame
    dictionary: DataFrame

    def row_totals(self) -> DataFrame:
        """Return each document's ``row``, total word count ``n_words`` and distinct word count ``n_distinct``."""

        def compute_totals(row: Column, index: Column) -> Column:
            start = F.get("indptr", index)
            num_distinct = F.get("indptr", index + 1) - start
            num_words = F.aggregate(
                F.slice("counts", start + 1, num_distinct),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            total_cols = num_words.cast("bigint").alias("n_words"), num_distinct.cast(
                "bigint"
            ).alias("n_distinct")
            return F.struct(row.alias("row"), *total_cols)

        return self.shards.select(F.inline_outer(F.transform("rows", compute_totals)))


def build_term_matrix(docs: DataFrame, workspace: Workspace) -> TermMatrix:
    """Build the document-term matrix of the full ``text`` column. It is valid while the ``workspace`` tables exist.

    Words are case-sensitive and split on ASCII whitespace. Every row of ``docs``, including duplicates, becomes
    a matrix row; null or empty text gives a row with no entries. All other columns pass through, regardless of
    name. Empty input produces no shards. A task needs roughly 20x the size of its longest text in memory.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(docs), math.ceil(total_bytes / TEXT_BYTES_PER_TASK)
    )
    num_buckets = num_partitions * BUCKETS_PER_TASK
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    texts_df = docs.select(row.alias("row"), sanitize_text("text").alias("text"))

    def assign_local_ids(batches: Batches) -> Batches:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                yield from _encode_shard(next(shard_ids), batch[row_slice], num_buckets)

    def rank_words(batches: Batches) -> Batches:
        for vocab_chunks, ranks, _, _ in _rank_vocab_chunks(batches):
            yield vocab_chunks.select(["shard", "bucket"]).append_column("ranks", ranks)

    def build_dictionary(batches: Batches) -> Batches:
        for vocab_chunks, _, first_rank, words in _rank_vocab_chunks(batches):
            ranks = first_rank + np.arange(len(words))
            yield pa.record_batch(
                {
                    "term_id": ranks * num_buckets + vocab_chunks["bucket"][0].as_py(),
                    "word": words,
                }
            )

    def build_csr_shard(documents: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
        return _build_sparse_rows(
            documents.sort_by("position"), bucket_ranks.sort_by("bucket"), num_buckets
        )

    schema = StructType.fromDDL(LOCAL_SHARD_SCHEMA).add(
        "row", texts_df.schema["row"].dataType
    )
    local_shards_df = workspace.hold(texts_df.mapInArrow(assign_local_ids, schema))
    vocab_chunks_df = local_shards_df.filter("bucket IS NOT NULL").select(
        "shard", "bucket", "words"
    )
    bucketed_df = vocab_chunks_df.repartition(
        num_partitions, "bucket"
    ).sortWithinPartitions("bucket", "shard")
    ranks_df = workspace.hold(bucketed_df.mapInArrow(rank_words, RANKS_SCHEMA))

    documents_df = local_shards_df.filter("position IS NOT NULL").select(
        "shard", "position", "gaps", "row"
    )
    csr_template_df = documents_df.selectExpr(
        "array(row) rows", "array(0) indptr", "array(0L) indices", "array(0) counts"
    )
    docs_by_shard, ranks_by_shard = (
        df.repartition(num_partitions, "shard").groupBy("shard")
        for df in (documents_df, ranks_df)
    )
    shards_df = docs_by_shard.cogroup(ranks_by_shard).applyInArrow(
        build_csr_shard, csr_template_df.schema.toNullable()
    )
    return TermMatrix(
        shards_df,
        bucketed_df.mapInArrow(build_dictionary, "term_id bigint, word string"),
    )


def _encode_shard(
    shard_id: int, batch: pa.RecordBatch, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's document rows and vocabulary chunks. Local word ids run across the chunks in bucket order.

    Each document stores the sorted local ids of all its words delta-encoded in ``gaps``, which compresses well.
    """
    word_lists = pc.ascii_split_whitespace(batch["text"])
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(word_lists).filter(is_word)
    data, offsets = utf8_bytes(words.dictionary)
    bucket_ids = (
        hash_ranges(data.tobytes() + bytes(8), offsets[:-1], offsets[1:])
        % np.uint64(num_buckets)
    ).astype(np.int64)
    order = np.argsort(bucket_ids)
    local_ids = np.empty_like(order)
    local_ids[order] = np.arange(len(order))

    doc_word_keys = np.sort(doc_indices.to_numpy() << 32 | local_ids[words.indices])
    doc_offsets = np.searchsorted(doc_word_keys, np.arange(batch.num_rows + 1) << 32)
    documents = {
        "position": np.arange(batch.num_rows, dtype=np.int32),
        "gaps": _pack_int32_lists(
            np.diff(doc_word_keys & 0xFFFFFFFF, prepend=0), doc_offsets
        ),
        "row": batch["row"],
    }
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    words_by_bucket = build_list_array(
        words.dictionary.take(order).cast(pa.string()),
        np.append(bucket_starts, len(order)),
    )
    vocab_chunks = {
        "bucket": bucket_ids[order[bucket_starts]],
        "words": pc.binary_join(words_by_bucket, " "),
    }
    combined = pa.concat_tables(
        map(pa.table, (documents, vocab_chunks)), promote_options="default"
    )
    combined = combined.append_column(
        "shard", pa.array(np.full(combined.num_rows, shard_id))
    )
    yield from combined.select(
        ["shard", "position", "gaps", "bucket", "words", "row"]
    ).to_batches()


def _rank_vocab_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, int, pa.Array]]:
    """Yield ``(chunks, packed ranks, first new rank, new words)`` for each single-bucket batch of sorted chunks."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(batch["bucket"].to_numpy())),
                batch.num_rows,
            ]
        )
    )
    for _, bucket_runs in groupby(runs, key=lambda run: run["bucket"][0].as_py()):
        seen_words = pa.array([], pa.string())
        for vocab_chunks in _coalesce_batches(bucket_runs):
            word_lists = pc.split_pattern(vocab_chunks["words"].cast(pa.string()), " ")
            words = pa.concat_arrays(
                [seen_words, word_lists.flatten()]
            ).dictionary_encode()
            ranks = _pack_int32_lists(
                words.indices[len(seen_words) :].to_numpy(),
                word_lists.offsets.to_numpy(),
            )
            yield vocab_chunks, ranks, len(seen_words), words.dictionary[
                len(seen_words) :
            ]
            seen_words = words.dictionary


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Concatenate small batches of vocabulary chunks, since every batch rehashes all previously seen words."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        if (pending_bytes := pending_bytes + batch.nbytes) >= VOCAB_BYTES_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _build_sparse_rows(
    documents: pa.Table, bucket_ranks: pa.Table, num_buckets: int
) -> pa.Table:
    ranks, chunk_sizes = _unpack_int32_lists(bucket_ranks["ranks"])
    term_ids = ranks * num_buckets + np.repeat(
        bucket_ranks["bucket"].to_numpy(), chunk_sizes
    )
    gaps, doc_lengths = _unpack_int32_lists(documents["gaps"])
    num_cols = term_ids.max(initial=0) + 1
    row_starts = np.arange(len(doc_lengths) + 1) * num_cols
    flat_indices, counts = np.unique(
        np.repeat(row_starts[:-1], doc_lengths) + term_ids[np.cumsum(gaps)],
        return_counts=True,
    )
    columns = {
        "rows": documents["row"].combine_chunks(),
        "indptr": np.searchsorted(flat_indices, row_starts).astype(np.int32),
        "indices": flat_indices % num_cols,
        "counts": counts.astype(np.int32),
    }
    return pa.table(
        {
            name: build_list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
    )


def _pack_int32_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack int32 lists into binary values, which Spark transfers much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(values.astype("<i4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_int32_lists(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``_pack_int32_lists`` into flattened values and the length of each list."""
    data, offsets = utf8_bytes(packed.combine_chunks())
    return data.view("<i4").astype(np.int64), np.diff(offsets) // 4
