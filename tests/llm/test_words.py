import random
import re

import numpy as np
import pyarrow as pa

from migration_lens.llm import batches
from migration_lens.llm.words import (
    PUNCTUATION_TRANSLATION_TABLE,
    WHITESPACE_TRANSLATION_TABLE,
    TokenizedTexts,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_tokenizer_texts


def test_tokens_match_reference_regex_and_map_one_to_one_to_hashes():
    rng = random.Random(1)
    similar_tokens = [
        "".join(rng.choices("ab\x00", k=rng.randrange(1, 30))) for _ in range(20_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_tokenizer_texts(1, 300),
        " ".join(similar_tokens),
    ]
    patterns = {
        WHITESPACE_TRANSLATION_TABLE: rb"[^\x20\x09-\x0D]+",
        PUNCTUATION_TRANSLATION_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for translation_table, pattern in patterns.items():
        expected = [re.findall(pattern, text.encode().lower()) for text in texts]
        tokenized = TokenizedTexts.of(pa.array(texts), translation_table)
        tokens = [
            tokenized.text[start:end]
            for start, end in zip(tokenized.starts, tokenized.ends)
        ]
        assert [
            tokens[start:end]
            for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
        ] == expected
        assert (
            len(set(tokens))
            == len(set(tokenized.hashes))
            == len(set(zip(tokens, tokenized.hashes)))
        )


def test_shingles_do_not_cross_text_boundaries():
    tokenized = TokenizedTexts.of(
        pa.array(["a b c d", "", "b c", "B C D"]), WHITESPACE_TRANSLATION_TABLE
    )
    start_indices, widths, hashes = tokenized.shingles(3)
    assert (start_indices.tolist(), widths.tolist()) == ([0, 1, 4, 6], [3, 3, 2, 3])
    assert hashes[1] == hashes[3] and len(set(hashes)) == 3
    assert tokenized.windows(20).size == 0


def test_slices_cover_all_rows_and_are_bounded(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    sizes = np.array([3, 0, 9, 50, 1, 1, 0, 7])
    slices = list(batches.bounded_slices(pa.array(["x" * size for size in sizes])))
    assert (
        np.concatenate([sizes[row_slice] for row_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[row_slice][:-1].sum() < 10 for row_slice in slices)
