"""Vectorised word tokenisation and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from migration_lens.llm.batches import build_list_array, lengths_to_offsets

SPACE = ord(" ")
# The multipliers of the SplitMix64 finaliser.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)


def alphabet(separators: bytes) -> bytes:
    """Build a translation table for UTF-8 bytes that lower-cases A to Z and maps ASCII ``separators`` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION_TABLE = alphabet(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION_TABLE = alphabet(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Attributes:
        text: all texts, normalised with the translation table and joined with spaces.
        origins: the byte offset of each text in ``text``.
        starts, ends: the byte range of each word in ``text``.
        bounds: word offsets; text ``n`` has the words from ``bounds[n]`` up to, but excluding, ``bounds[n + 1]``.
        owners: the index of the text that each word belongs to.
        hashes: the hash of each word.
    """

    text: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Tokenise non-null texts, splitting on the bytes that ``translation_table`` maps to spaces."""
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        text = b" ".join([b"", *encoded_texts, b" " * 8]).translate(translation_table)
        text_offsets = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
        )
        starts, ends = find_word_boundaries(text)
        word_offsets = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(np.arange(len(encoded_texts)), np.diff(word_offsets))
        return cls(
            text,
            text_offsets[:-1],
            starts,
            ends,
            word_offsets,
            text_indices,
            hash_ranges(text, starts, ends),
        )

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the index of the first word of every n-gram that lies within a single text."""
        end_text_indices = self.owners[ngram_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, size and hash of every n-gram, in order. A shorter non-empty text is one n-gram."""
        word_counts = np.diff(self.bounds)
        ngram_sizes = np.minimum(word_counts, ngram_size)[self.owners]
        ngram_starts = np.flatnonzero(
            np.arange(len(ngram_sizes)) + ngram_sizes <= self.bounds[1:][self.owners]
        )
        ngram_sizes = ngram_sizes[ngram_starts]
        hashes = np.empty(len(ngram_starts), np.uint64)
        for size in np.unique(np.minimum(word_counts[word_counts > 0], ngram_size)):
            mask = ngram_sizes == size
            hashes[mask] = hash_ngrams(self.hashes, ngram_starts[mask], size)
        return ngram_starts, ngram_sizes, hashes


def min_hashes(texts: pa.Array, count: int) -> pa.ListArray:
    """Compute a MinHash signature of length ``count`` per text, for estimating Jaccard similarity of word bigrams."""
    tokens = TokenizedTexts.of(texts, WHITESPACE_TRANSLATION_TABLE)
    ngram_starts, _, hashes = tokens.shingles(2)
    signatures = np.full((count, len(texts)), np.iinfo(np.int64).max)
    text_indices = tokens.owners[ngram_starts]
    for row in signatures:
        hashes = mix_hashes(hashes)
        np.minimum.at(row, text_indices, hashes.view(np.int64))
    return build_list_array(signatures.T.ravel(), count * np.arange(len(texts) + 1))


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-separated words. ``text`` must start and end with a space."""
    is_word_byte = np.frombuffer(text, np.uint8) != SPACE
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return transitions[0::2] + 1, transitions[1::2] + 1


def hash_ngrams(
    word_hashes: np.ndarray, ngram_starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Combine the ``ngram_size`` consecutive word hashes at each of ``ngram_starts`` into one hash."""
    combined = word_hashes[ngram_starts]
    for offset in range(1, ngram_size):
        combined *= MIX_FIRST
        combined ^= combined >> 29
        combined += word_hashes[offset:][ngram_starts]
    return combined


def hash_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in 8-byte chunks. ``text`` needs seven bytes of padding after the last range."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)

    def read_chunks(positions: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (
            8 * np.maximum(positions + 8 - range_ends, 0)
        ).astype(np.uint64)

    lengths = ends - starts
    hashes = mix_hashes(read_chunks(starts, ends)) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        extra_chunk_counts = (lengths[long_indices] - 1) // 8
        offsets = lengths_to_offsets(extra_chunk_counts)
        range_indices = np.repeat(long_indices, extra_chunk_counts)
        chunk_indices = (
            1 + np.arange(offsets[-1]) - np.repeat(offsets[:-1], extra_chunk_counts)
        )
        chunk_hashes = mix_hashes(
            read_chunks(starts[range_indices] + 8 * chunk_indices, ends[range_indices])
            + mix_hashes(chunk_indices.astype(np.uint64))
        )
        hashes[long_indices] += np.add.reduceat(chunk_hashes, offsets[:-1])
    return mix_hashes(hashes)
