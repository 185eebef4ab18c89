import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from migration_lens.errors import InputError
from migration_lens.llm import pieces, queries
from migration_lens.llm.chunks import resolve_tokenizer_path
from migration_lens.llm.piece_transducer import compile_model, read_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_tokenizer_texts,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)


def as_unigram(model):
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(1024, 16_384) / 1024


def squeezing(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


@pytest.mark.parametrize("change", [None, as_unigram, squeezing, without_prefix])
def test_transducer_matches_sentencepiece(path, tmp_path, change):
    model = read_model(path)
    modified_path = tmp_path / "changed.model"
    if change:
        change(model)
    modified_path.write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(modified_path))
    rng = random.Random(2)
    concatenated_pieces = [
        "".join(model.pieces[rng.randrange(259, 32_000)].piece for _ in range(6))
        for _ in range(2000)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *generate_tokenizer_texts(3, 2000),
        *concatenated_pieces,
    ]
    assert pieces.build_text_encoder(compile_model(model))(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)

    id_lists = [
        *reference.encode(texts),
        *([rng.randrange(300) for _ in range(n % 6)] for n in range(3000)),
    ]
    assert pieces.build_decoder(str(modified_path))(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_corpus_round_trip(spark, corpus, corpus_texts, path):
    reference = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, ids := reference.encode(text), len(ids), True)
        for doc_id, text in corpus_texts
    ]
    assert to_multiset(queries.piece_round_trip(spark, corpus)) == to_multiset(expected)


def test_handles_edge_case_rows(spark, path):
    reference = SentencePieceProcessor(model_file=path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, "long text " * 20_000),
        (51, "x" * 100_000),
    ]
    encoded_df = pieces.encode(
        make_documents_df(spark, rows, "piece_ids", "decoded"), path
    )
    assert to_multiset(pieces.decode(encoded_df, path)) == to_multiset(
        (
            (doc_id, text, None, None)
            if text is None
            else (doc_id, text, reference.encode(text), text.replace("▁", " "))
        )
        for doc_id, text in rows
    )
    assert (
        pieces.decode(pieces.encode(make_documents_df(spark, []), path), path).collect()
        == []
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, path):
    ids_df = make_df(spark, "piece_ids array<int>", [([1, None, -5, 99_999, 2],)])
    assert pieces.decode(ids_df, path).first().decoded == " ⁇ " * 3


def test_rejects_model_without_byte_fallback(path, tmp_path):
    model = read_model(path)
    model.trainer_spec.byte_fallback = False
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(InputError, match="byte fallback"):
        read_model(str(tmp_path / "other.model"))
