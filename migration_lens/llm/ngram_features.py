"""Hashed word and word-shape n-gram features for text classification.

A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol, so
``FREE!!`` and ``WIN!!`` both become ``A!!``. It also encodes whether the word repeats the previous one. Shape
features help a model generalise patterns such as all caps, keyword stuffing and symbol noise to unseen words.
"""

import string

import numpy as np
import pyarrow as pa

from migration_lens.llm.batches import run_start_mask
from migration_lens.llm.words import (
    WHITESPACE_TRANSLATION_TABLE,
    TokenizedTexts,
    hash_ranges,
    hash_ngrams,
    mix_hashes,
    find_word_boundaries,
)

FEATURE_HASH_BITS = 22
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4)


def _char_shape(byte: int) -> str:
    char_classes = {
        " ": string.whitespace,
        "A": string.ascii_uppercase,
        "0": string.digits,
        "a": string.ascii_lowercase,
    }
    return (
        "a"
        if byte > 127
        else next(
            (symbol for symbol, chars in char_classes.items() if chr(byte) in chars),
            chr(byte),
        )
    )


SHAPE_TABLE = "".join(map(_char_shape, range(256))).encode()


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two arrays, sorted by text index."""
    words = TokenizedTexts.of(texts, WHITESPACE_TRANSLATION_TABLE)
    pairs = []
    for hashes, ngram_sizes in (
        (words.hashes, WORD_NGRAM_SIZES),
        (_hash_word_shapes(texts, words), SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            starts = words.windows(ngram_size)
            features = (
                hash_ngrams(hashes, starts, ngram_size) >> (64 - FEATURE_HASH_BITS)
            ).view(np.int64)
            packed_pairs = words.owners[starts] << FEATURE_HASH_BITS | features
            pairs.append(packed_pairs[run_start_mask(packed_pairs)])
    pairs = np.concatenate(pairs)
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> FEATURE_HASH_BITS, (pairs & ((1 << FEATURE_HASH_BITS) - 1)).astype(
        np.int32
    )


def _hash_word_shapes(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    symbols = np.frombuffer(
        b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist()]).translate(
            SHAPE_TABLE
        ),
        np.uint8,
    )
    is_collapsible = (
        (symbols == ord("a")) | (symbols == ord("A")) | (symbols == ord("0"))
    )
    shapes = symbols[run_start_mask(symbols) | ~is_collapsible].tobytes() + b" " * 8
    is_repeat = ~(run_start_mask(words.hashes) | run_start_mask(words.owners))
    return mix_hashes(hash_ranges(shapes, *find_word_boundaries(shapes)) + is_repeat)
