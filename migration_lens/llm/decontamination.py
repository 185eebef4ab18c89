"""Detect and remove benchmark contamination in training documents.

Texts are lowercased (A to Z only) and split on every non-alphanumeric ASCII character.
The benchmark's word n-grams are hashed and broadcast. Each task hashes the n-grams of its documents,
looks them up, and verifies every hash match by comparing the words. Documents are never shuffled. For a
benchmark too large to broadcast in full, ``window_join`` broadcasts only the hashes.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm.batches import (
    build_list_array,
    run_start_mask,
    batched_udf,
    sanitize_text,
)
from migration_lens.llm.window_join import with_ngram_matches
from migration_lens.llm.words import (
    PUNCTUATION_TRANSLATION_TABLE,
    TokenizedTexts,
    hash_ngrams,
)

WINDOW_WORDS = 10
# The n-gram index is about six times the size of the benchmark items it is built from.
BROADCAST_THRESHOLD_BYTES = 16 << 20
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Annotate ``docs_df`` with the n-gram overlap between its ``text`` and ``benchmark_df`` (``item_id``, ``text``).

    An n-gram is ``width`` consecutive words of a benchmark item, or the whole item if it is shorter. Adds these
    columns, overwriting any with the same name:

    * ``n_words``: the word count, and ``n_hit``: the number of words covered by a matching n-gram;
    * ``spans``: runs of matched words as zero-based, end-exclusive UTF-8 byte ranges;
    * ``item_ids``: the sorted, distinct IDs of the matching items, as strings.

    Null and empty texts have no words in either input. An item with a null ID still produces matches but is
    omitted from ``item_ids``. Duplicate documents are preserved, and empty input gives empty output. A task needs
    memory of about 20 times its longest text. The benchmark text is broadcast only if its size is at most
    ``broadcast_bytes``; either way, the result is the same and the documents are scanned once.
    """
    row = F.col("row")
    for name in ("n_words", "n_hit", "spans", "item_ids"):
        row = row.withField(name, F.col(f"found.{name}"))
    return (
        _scan(docs_df, benchmark_df, width, broadcast_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no benchmark n-gram; see ``find_contamination``."""
    return (
        _scan(docs_df, benchmark_df, width, broadcast_bytes)
        .filter("found.n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return all rows of ``docs_df``, with the spans reported by ``find_contamination`` removed from their text."""
    is_contaminated = F.col("found.n_hit") > 0
    contaminated_text = F.when(is_contaminated, sanitize_text("row.text")).otherwise("")
    cleaned_text = batched_udf(
        lambda: _remove_spans, "string", contaminated_text, F.col("found.spans")
    )
    row = F.col("row").withField(
        "text", F.when(is_contaminated, cleaned_text).otherwise(F.col("row.text"))
    )
    return (
        _scan(docs_df, benchmark_df, width, broadcast_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def clean_text(data: bytes, doc_spans: list[dict[str, int]]) -> str:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends)).decode()

    return pa.array(
        map(clean_text, texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()),
        pa.string(),
    )


def _scan(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its match results in ``found``."""
    if width < 1:
        raise InputError("a window needs at least one word")
    rows_df = docs_df.select(F.struct("*").alias("row"))
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"),
        sanitize_text("text").alias("text"),
    )
    if (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)) + 1)
        ).first()[0]
        or 0
    ) > broadcast_bytes:
        return with_ngram_matches(rows_df, items_df, width)
    index = NgramIndex.of(*items_df.toArrow().to_pydict().values(), width)
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(vars(index))
    matches = batched_udf(
        lambda: NgramIndex(**broadcast_index.value).scan,
        CONTAMINATION_SCHEMA,
        sanitize_text("row.text"),
    )
    return rows_df.withColumn("found", matches)


@dataclass(frozen=True)
class NgramIndex:
    """An index of benchmark n-grams, sorted by hash.

    Attributes:
        occupied: A bitmap prefilter indexed by the low bits of a hash. It rejects most lookups without a search.
        items, starts, ends: Each n-gram's index into ``item_ids`` and its byte range in ``text``.
    """

    item_ids: list[str | None]
    text: bytes
    widths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, item_ids: list[str | None], texts: list[str], width: int) -> Self:
        words = TokenizedTexts.of(
            pa.array(texts, pa.large_string()), PUNCTUATION_TRANSLATION_TABLE
        )
        first_words, widths, hashes = words.shingles(width)
        order = np.argsort(hashes)
        first_words, last_words = first_words[order], (first_words + widths - 1)[order]
        occupied = np.zeros(max(1 << 20, 8 << len(hashes).bit_length()), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        locations = np.array(
            [
                words.owners[first_words],
                words.starts[first_words],
                words.ends[last_words],
            ],
            np.uint32,
        )
        return cls(
            item_ids,
            words.text,
            np.unique(widths).tolist(),
            occupied,
            hashes[order],
            *locations,
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the contamination results for each text."""
        words = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION_TABLE)
        # Difference array: its cumulative sum is the number of matches covering each word.
        coverage_delta = np.zeros(len(words.starts) + 1, np.int32)
        get_matching_items = cache(self._items_with)
        matches_by_doc = defaultdict(set)
        for width in self.widths:
            first_words, positions = self._look_up(words, width)
            byte_ranges = zip(
                words.starts[first_words].tolist(),
                words.ends[first_words + width - 1].tolist(),
            )
            matches = [
                get_matching_items(pos, words.text[slice(*span)])
                for pos, span in zip(positions.tolist(), byte_ranges)
            ]
            for doc_idx, items in zip(words.owners[first_words].tolist(), matches):
                matches_by_doc[doc_idx].add(items)
            verified_starts = first_words[
                np.fromiter(map(bool, matches), bool, len(matches))
            ]
            coverage_delta[verified_starts] += 1
            coverage_delta[verified_starts + width] -= 1

        matched_words = np.flatnonzero(np.cumsum(coverage_delta))
        item_ids = [
            sorted(set().union(*matches_by_doc.get(doc_idx, ())) - {None})
            for doc_idx in range(len(texts))
        ]
        return pa.StructArray.from_arrays(
            [
                np.diff(words.bounds),
                np.diff(np.searchsorted(matched_words, words.bounds)),
                _find_match_spans(words, matched_words),
                pa.array(item_ids, pa.list_(pa.string())),
            ],
            ["n_words", "n_hit", "spans", "item_ids"],
        )

    def _look_up(
        self, words: TokenizedTexts, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word indices of n-grams whose hash is indexed, and each hash's first index position."""
        first_words = words.windows(width)
        hashes = hash_ngrams(words.hashes, first_words, width)
        candidates = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return first_words[candidates[is_match]], positions[is_match]

    def _items_with(self, first_pos: int, passage: bytes) -> frozenset[str | None]:
        """Return the IDs of items with an n-gram that has the hash at ``first_pos`` and the exact words of ``passage``."""
        passage_words = passage.split()
        positions = range(
            first_pos, np.searchsorted(self.hashes, self.hashes[first_pos], "right")
        )
        return frozenset(
            self.item_ids[self.items[pos]]
            for pos in positions
            if self.text[self.starts[pos] : self.ends[pos]].split() == passage_words
        )


def _find_match_spans(words: TokenizedTexts, matched_words: np.ndarray) -> pa.ListArray:
    """Return the byte ranges of the runs of consecutive matched words in each text."""
    is_span_start = run_start_mask(
        matched_words - np.arange(len(matched_words))
    ) | run_start_mask(words.owners[matched_words])
    first_words = matched_words[is_span_start]
    last_words = matched_words[np.roll(is_span_start, -1)]
    doc_offsets = words.origins[words.owners[first_words]]
    span_bounds = [
        (offsets - doc_offsets).astype(np.int32)
        for offsets in (words.starts[first_words], words.ends[last_words])
    ]
    return build_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
        np.searchsorted(first_words, words.bounds),
    )
