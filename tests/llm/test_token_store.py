import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from migration_lens.errors import InputError
from migration_lens.llm import byte_pairs, chunks, queries
from migration_lens.llm.token_store import OrcLayout, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_tokenizer_texts,
)
from tests.support import to_multiset, collect_records, session_settings


@pytest.fixture(scope="module")
def path():
    return chunks.resolve_tokenizer_path(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("remembered", [chunks.REMEMBERED_BYTES, 500])
def test_chunked_encoding_matches_full_text_encoding(
    path, library_ids, monkeypatch, remembered
):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", remembered)
    encode = byte_pairs.build_encoder(byte_pairs.read_model(path))
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        generate_tokenizer_texts(1, 2000),
        generate_tokenizer_texts(2, 2000),
    ):
        assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(library_ids, texts)
        )


def test_special_token_encodes_to_its_id(path, library_ids):
    encode = byte_pairs.build_encoder(byte_pairs.read_model(path))
    special_token = "<|endoftext|>"
    special_texts = [
        text.replace("the", special_token).replace("ll", "<|end")
        for text in generate_tokenizer_texts(3, 900)
    ]
    texts = [f"a {special_token} b", *special_texts]
    encoded = encode(pa.array(texts)).to_pylist()
    assert encoded[0] == [64, 220, 50256, 275] and encoded == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        byte_pairs.read_model(chunks.resolve_tokenizer_path("word_bpe_49k.json"))


def test_corpus_digest_matches_reference_tokenizer(
    spark, corpus, corpus_texts, library_ids
):
    expected, offset = [], 0
    for doc_id, text in corpus_texts:
        ids = [*library_ids(text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert to_multiset(queries.token_file_digest(spark, corpus)) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, path, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, "no id"),
        (7, "same id"),
        (7, "same id"),
        (2**40, "long text " * 200_000),
    ]
    write_tokens(
        make_documents_df(spark, rows, "part", "ids", "offset"),
        str(tmp_path),
        path,
        end_id=9,
    )
    stored = collect_records(read_tokens(spark, str(tmp_path)).orderBy("start"))
    assert to_multiset((row["doc_id"], row["ids"]) for row in stored) == to_multiset(
        (doc_id, [*library_ids(text), 9]) for doc_id, text in rows
    )
    assert [row["doc_id"] for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(len(row["ids"]) for row in stored[:-1]),
    ]


def test_empty_input_writes_empty_store(spark, tmp_path, path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), path, end_id=2)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_stripes_are_read_in_parallel_and_pruned_by_metadata(spark, tmp_path, path):
    docs_df = spark.range(80_000).selectExpr(
        "2 * id AS doc_id", "repeat(concat(' ', id % 997, ' ', id % 991), 8) AS text"
    )
    write_tokens(docs_df, str(tmp_path), path, 2, OrcLayout(stripe_bytes=1024))
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert all(
        orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).file_version == "0.12"
        for file in files
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        num_partitions = (
            read_tokens(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
    assert num_partitions > len(files)

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(30_000) <= 1000
    # Odd ids are absent but fall within a row group's min/max range, so only the Bloom filter can prune it.
    assert (
        sum(count_scanned_rows(doc_id) == 0 for doc_id in (30_001, 70_003, 110_005))
        >= 2
    )
