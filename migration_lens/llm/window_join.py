"""N-gram matching against a benchmark that is too large to broadcast.

Only a Bloom filter of the n-gram hashes is broadcast, and its size is capped regardless of the benchmark size. A single
scan of the documents yields the candidates that pass the filter, and only those are joined to the benchmark on their text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import (
    bounded_slices,
    build_list_array,
    lengths_to_offsets,
    batched_udf,
    sanitize_text,
)
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.words import (
    PUNCTUATION_TRANSLATION_TABLE,
    TokenizedTexts,
    hash_ngrams,
    mix_hashes,
)
from migration_lens.operators.graph_blocks import Batches
from migration_lens.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join

# 32 MiB, which gives a false positive rate of about 1% for the n-grams of 100 MiB of text.
MAX_BLOOM_WORDS = 1 << 22
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSITION_COLUMNS = ("first", "width", "start", "end")
COVERAGE_SCHEMA = "struct<n_hit: bigint, spans: array<struct<start: int, end: int>>>"


def with_ngram_matches(df: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``row`` with a ``found`` struct of its n-gram matches against the ``(item_id, text)`` items."""
    workspace = LowFootprintWorkspace(df.sparkSession)
    keyed = df.withColumn("digest", F.unhex(F.sha2(sanitize_text("row.text"), 256)))
    item_ngrams = workspace.hold(_build_item_ngrams(items, ngram_size))
    candidates = workspace.hold(
        _find_candidate_ngrams(
            keyed.select("digest", sanitize_text("row.text").alias("text")), item_ngrams
        )
    )
    ids_by_ngram = (
        bloom_semi_join(item_ngrams, candidates, ["passage"])
        .groupBy("passage")
        .agg(F.collect_set("item_id").alias("ids"))
    )
    verified = lookup_join(candidates, ids_by_ngram, ["passage"]).groupBy("digest")
    hits = verified.agg(
        F.sort_array(F.collect_set(F.struct(*POSITION_COLUMNS))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
            "item_ids"
        ),
    )
    hits = workspace.hold(
        hits.select(
            "digest",
            "item_ids",
            batched_udf(lambda: _compute_coverage, COVERAGE_SCHEMA, hits.places).alias(
                "cover"
            ),
        )
    )
    workspace.free(item_ngrams, candidates)

    matched = lookup_join(
        bloom_semi_join(keyed, hits, ["digest"]), hits, ["digest"], "left"
    )
    match_summary = F.struct(
        F.regexp_count(sanitize_text("row.text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
        F.expr("coalesce(cover.n_hit, 0) AS n_hit"),
        F.expr("coalesce(cover.spans, array()) AS spans"),
        F.expr("coalesce(item_ids, array()) AS item_ids"),
    )
    unmatched = bloom_anti_join(keyed, hits, ["digest"])
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "row", match_summary.alias("found")
    )


def _build_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    def extract_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                tokens = TokenizedTexts.of(
                    batch["text"][row_slice], PUNCTUATION_TRANSLATION_TABLE
                )
                ngram_starts, ngram_sizes, hashes = tokens.shingles(ngram_size)
                item_ids = batch["item_id"][row_slice].take(tokens.owners[ngram_starts])
                columns = [
                    item_ids,
                    _build_ngram_texts(tokens, ngram_starts, ngram_sizes),
                    ngram_sizes,
                    *_compute_bloom_bits(hashes),
                ]
                yield pa.record_batch(
                    columns, ["item_id", "passage", "width", "slot", "mask"]
                )

    return items.mapInArrow(
        extract_ngrams,
        "item_id string, passage string, width bigint, slot bigint, mask bigint",
    )


def _find_candidate_ngrams(texts: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Return the text and position of each n-gram in ``texts`` that passes a Bloom filter of ``item_ngrams``."""
    ngram_count, ngram_sizes = item_ngrams.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    bloom = np.zeros(min(MAX_BLOOM_WORDS, 1 + ngram_count), np.int64)
    slot_masks = (
        item_ngrams.groupBy((F.col("slot") % len(bloom)).cast("int"))
        .agg(F.bit_or("mask"))
        .toArrow()
    )
    bloom[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def probe_filter(
        digests: pa.Array, tokens: TokenizedTexts, ngram_size: int
    ) -> pa.RecordBatch:
        ngram_starts = tokens.windows(ngram_size)
        slots, masks = _compute_bloom_bits(
            hash_ngrams(tokens.hashes, ngram_starts, ngram_size)
        )
        ngram_starts = ngram_starts[
            bloom_broadcast.value[slots % len(bloom_broadcast.value)] & masks == masks
        ]
        text_indices = tokens.owners[ngram_starts]
        sizes = np.full(len(ngram_starts), ngram_size)
        byte_offsets = (
            offset - tokens.origins[text_indices]
            for offset in (
                tokens.starts[ngram_starts],
                tokens.ends[ngram_starts + ngram_size - 1],
            )
        )
        columns = [
            digests.take(text_indices),
            _build_ngram_texts(tokens, ngram_starts, sizes),
            ngram_starts - tokens.bounds[text_indices],
            sizes,
            *byte_offsets,
        ]
        return pa.record_batch(columns, ["digest", "passage", *POSITION_COLUMNS])

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                tokens = TokenizedTexts.of(
                    batch["text"][row_slice], PUNCTUATION_TRANSLATION_TABLE
                )
                yield from (
                    probe_filter(batch["digest"][row_slice], tokens, ngram_size)
                    for ngram_size in ngram_sizes
                )

    return texts.mapInArrow(
        scan_batches,
        ", ".join(
            [
                "digest binary",
                "passage string",
                *(f"{name} bigint" for name in POSITION_COLUMNS),
            ]
        ),
    )


def _compute_bloom_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each hash, a slot that selects a 64-bit word of the filter and a mask of up to four bits to set."""
    mixed = mix_hashes(hashes)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return (mixed >> 24).view(np.int64), masks.view(np.int64)


def _build_ngram_texts(
    tokens: TokenizedTexts, ngram_starts: np.ndarray, ngram_sizes: np.ndarray
) -> pa.Array:
    """Join the words of each n-gram with single spaces."""
    words = pc.ascii_split_whitespace(
        pa.array([tokens.text.strip(b" ")], pa.string())
    ).flatten()
    offsets = lengths_to_offsets(ngram_sizes)
    word_indices = np.repeat(ngram_starts - offsets[:-1], ngram_sizes) + np.arange(
        offsets[-1]
    )
    return pc.binary_join(build_list_array(words.take(word_indices), offsets), " ")


def _compute_coverage(places: pa.ListArray) -> pa.StructArray:
    """Merge each text's sorted n-gram positions into a count of covered words and contiguous byte spans."""

    def merge_spans(positions: list[dict[str, int]]) -> dict:
        covered_words, max_word_end, spans = 0, -1, []
        for first_word, ngram_size, start, end in map(dict.values, positions):
            if first_word > max_word_end:
                spans.append({"start": start, "end": end})
            covered_words += max(
                0, first_word + ngram_size - max(first_word, max_word_end)
            )
            max_word_end, spans[-1]["end"] = max(
                max_word_end, first_word + ngram_size
            ), max(spans[-1]["end"], end)
        return {"n_hit": covered_words, "spans": spans}

    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        [merge_spans(positions.as_py()) for positions in places],
        pa.struct({"n_hit": pa.int64(), "spans": pa.list_(span_type)}),
    )
