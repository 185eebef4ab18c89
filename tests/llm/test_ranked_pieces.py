import hashlib
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from migration_lens.errors import InputError
from migration_lens.llm import chunks, queries, ranked_pieces
from migration_lens.llm.ranked_pieces import (
    SPLIT_PATTERN,
    read_ranks,
    serialise_model,
    build_text_encoder,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_tokenizer_texts,
)
from tests.support import to_multiset, make_df

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def path():
    return chunks.resolve_tokenizer_path(queries.RANK_FILE)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(ranks, texts, pattern=SPLIT_PATTERN):
    encode = build_text_encoder(
        SentencePieceProcessor(model_proto=serialise_model(ranks)), pattern
    )
    assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(make_tiktoken_encoder(ranks, pattern), texts)
    )


def test_corpus_digests_match_tiktoken(spark, corpus, corpus_texts, path):
    expected = []
    encode = make_tiktoken_encoder(read_ranks(path))
    for doc_id, text in corpus_texts:
        ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(queries.byte_pair_round_trip(spark, corpus)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken(name):
    ranks = read_ranks(chunks.resolve_tokenizer_path(name))
    assert_matches_tiktoken(ranks, [""])
    assert_matches_tiktoken(
        ranks,
        [
            *EDGE_CASE_TEXTS[1:],
            *generate_tokenizer_texts(1, 3000),
            "Āāǿ <free 3> \x1c\x1f x",
        ],
    )


def test_pre_tokenization_matches_tiktoken_across_code_points():
    # A letter or digit merges with the next character if and only if the split pattern keeps them together.
    pair_ranks = {
        prefix + bytes([byte]): 256 * n + byte
        for n, prefix in ((1, b"a"), (2, b"1"))
        for byte in range(256)
    }
    code_points = [
        cp
        for cp in (*range(0x40000), *range(0xE0000, 0xE1000), sys.maxunicode)
        if cp >> 11 != 27
    ]
    texts = [
        "".join(f"a{chr(cp)} 1{chr(cp)} " for cp in code_points[offset::50])
        for offset in range(50)
    ]
    assert_matches_tiktoken(SINGLE_BYTE_RANKS | pair_ranks, texts)


@pytest.mark.parametrize("seed", range(5))
def test_handles_vocabularies_with_ties_gaps_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aab é", k=rng.randrange(2, 14))) for _ in range(600)]
    tokens = sorted({word.encode()[: rng.randrange(2, 7)] for word in words[:60]})
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(tokens, rng.sample(range(256, 900), len(tokens)))
    )
    texts = [*words, *(token.decode(errors="ignore") for token in tokens)]
    assert_matches_tiktoken(ranks, texts, r"(?s)(.){1,9}")
    assert_matches_tiktoken(ranks, ["", "no match"], r"\d")


def test_handles_edge_case_rows(spark, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2**40, "long text " * 500_000),
    ]
    encoded_df = ranked_pieces.encode(
        make_documents_df(spark, rows, "token_ids", "decoded", "ids"), path
    )
    encode = make_tiktoken_encoder(read_ranks(path))
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert to_multiset(
        ranked_pieces.decode(encoded_df, path).drop("text")
    ) == to_multiset(expected)
    assert (
        ranked_pieces.decode(
            ranked_pieces.encode(make_documents_df(spark, []), path), path
        ).collect()
        == []
    )


def test_special_tokens_encode_to_single_ids_and_round_trip(spark, path):
    # One special token is also an ordinary token, and one leaves a gap in the id range.
    special_tokens = {
        "<P>": 50256,
        "<M>": 50257,
        "<S>": 50258,
        "the": 50259,
        "<|ende ü|>": 50300,
    }
    special_texts = [
        "<P>a b <S> c\n<M>",
        "<S><P><M>",
        "<<P>>  <P <|ende ü|>other",
        "<|endoftext|>",
    ]
    rows = [
        *enumerate(
            [
                *special_texts,
                *EDGE_CASE_TEXTS,
                *("<M>".join(text) for text in generate_tokenizer_texts(2, 100)),
            ]
        )
    ]
    reference = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens=special_tokens,
    )
    encoded_df = ranked_pieces.encode(
        make_documents_df(spark, rows), path, special=special_tokens
    )
    expected = [
        (
            doc_id,
            reference.encode(text or "", allowed_special="all"),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        ranked_pieces.decode(encoded_df, path, special=special_tokens).drop("text")
    ) == to_multiset(expected)


def test_special_tokens_use_longest_match():
    encode = build_text_encoder(
        SentencePieceProcessor(
            model_proto=serialise_model(SINGLE_BYTE_RANKS, {"<a": 256, "<ab": 257})
        )
    )
    assert encode(pa.array(["<ab<a", ""])).to_pylist() == [[257, 256], []]


@pytest.mark.parametrize(
    "special", [{"": 256}, {"<a>": 5}, {"<a>": -1}, {"<a>": 256, "<b>": 256}]
)
def test_rejects_invalid_special_tokens(special):
    with pytest.raises(InputError, match="special token"):
        serialise_model(SINGLE_BYTE_RANKS, special)


def test_decode_handles_empty_input_partial_utf8_and_invalid_ids(spark, path):
    lead_byte_id = read_ranks(path)[b"\xc3"]
    cases = [
        ([], b""),
        ([lead_byte_id], b"\xc3"),
        *((ids, None) for ids in (None, [1, None], [-1], [50256], [2**40])),
    ]
    decoded_df = ranked_pieces.decode(
        make_df(spark, "token_ids array<bigint>", cases), path
    )
    assert to_multiset(decoded_df) == to_multiset(cases)


@pytest.mark.parametrize(
    ("ranks", "reason"),
    [
        ({b"a": 0}, "every single byte"),
        (SINGLE_BYTE_RANKS | {b"ab": 5}, "distinct"),
        (SINGLE_BYTE_RANKS | {b"ab": 2**24}, "lie"),
    ],
)
def test_rejects_invalid_vocabularies(ranks, reason):
    with pytest.raises(InputError, match=reason):
        serialise_model(ranks)


def test_read_ranks_rejects_wrong_file_format():
    with pytest.raises(InputError, match="no rank file"):
        read_ranks(chunks.resolve_tokenizer_path(queries.BYTE_PAIR_FILE))
