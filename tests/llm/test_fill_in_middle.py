import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm import fill_in_middle, queries
from migration_lens.llm.fill_in_middle import (
    FimConfig,
    apply_fim,
    invert_fim,
    compute_round_trip_digests,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql_definition,
    make_documents_df,
)
from tests.support import to_multiset


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def build_reference_example(doc_id, text):
    """Apply the default FIM transformation to a whole string in plain Python, without chunking."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = [
        int(sha256(f"7:{'' if doc_id is None else doc_id}")[offset : offset + 8], 16)
        for offset in range(0, 32, 8)
    ]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (lines[:middle_start], lines[middle_start:middle_end], lines[middle_end:]),
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if draws[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(lines), form, len(prefix), len(middle), f"{context}<M>{middle}"


def compute_expected_digests(doc_id, text):
    *metadata, output = build_reference_example(doc_id, text)
    return *metadata, sha256(output), sha256(text or "")


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices([*"\n\n\n\r\x85<>PSM😀a", "<P", "M>"], k=rng.randrange(30)))
        for _ in range(400)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts], -3),
        (2**62, "a line\n" * 100_000 + "x" * 200_000),
    ]
    return [*rows, (None, "no\nid\nat\nall"), *[(7, "the\nsame\nrow\n")] * 5]


def test_corpus_digests_match_reference_and_sql_definition(spark, corpus, corpus_texts):
    result = to_multiset(queries.middle_round_trip(spark, corpus))
    assert (
        result
        == to_multiset(compute_expected_digests(*row) for row in corpus_texts)
        == to_multiset(run_corpus_sql_definition(corpus, "middle_round_trip"))
    )


@pytest.mark.parametrize("piece_chars", [3, FimConfig.piece_chars])
def test_edge_cases_match_reference_regardless_of_chunk_size(
    spark, odd_rows, piece_chars
):
    docs_df = make_documents_df(spark, odd_rows, "n", "form", "output")
    result_df = compute_round_trip_digests(docs_df, FimConfig(piece_chars=piece_chars))
    assert to_multiset(result_df) == to_multiset(
        compute_expected_digests(*row) for row in odd_rows
    )


def test_persisted_examples_round_trip_to_original_text(spark, odd_rows, tmp_path):
    apply_fim(make_documents_df(spark, odd_rows)).write.parquet(
        str(tmp_path / "examples")
    )
    examples_df = spark.read.parquet(str(tmp_path / "examples"))
    assert to_multiset(examples_df) == to_multiset(
        build_reference_example(*row) for row in odd_rows
    )
    assert to_multiset(
        invert_fim(examples_df.select("doc_id", "form", "output"))
    ) == to_multiset((doc_id, text or "") for doc_id, text in odd_rows)


def test_custom_config_splits_on_words_and_applies_fim_rate(spark):
    config = FimConfig(
        seed=1,
        percent=50,
        suffix_first_percent=0,
        markers=("[p]", "[m]", "[s]"),
        unit=r"\S+ ",
    )
    rows = [(doc_id, "one two three <P> and a rest") for doc_id in range(200)]
    examples_df = apply_fim(make_documents_df(spark, rows), config)
    form_counts = to_multiset(examples_df.select("form", "n"))
    assert (
        form_counts.keys() == {("plain", 7), ("psm", 7)}
        and 70 < form_counts["psm", 7] < 130
    )
    assert to_multiset(invert_fim(examples_df, config)) == to_multiset(rows)


def test_chunks_are_emitted_in_source_order_with_output_positions():
    text = "".join(f"line {n}\n" for n in range(40))
    _, chunks = FimConfig(piece_chars=20).cut(3, text)
    chunks = list(chunks)
    assert re.sub("<.>", "", "".join(chunk for _, chunk in chunks)) == text
    assert all(
        build_reference_example(3, text)[-1][position:].startswith(chunk)
        and len(chunk) <= 23
        for position, chunk in chunks
    )


def test_duplicate_rows_are_balanced_across_partitions_with_one_shuffle(
    spark, monkeypatch
):
    docs_df = spark.range(4000, numPartitions=2).select(
        F.lit(1).alias("doc_id"), F.lit("a\nb\nc").alias("text")
    )
    monkeypatch.setattr(fill_in_middle, "_partitions", lambda texts: 8)
    monkeypatch.setattr(fill_in_middle, "_frame", lambda source, rows, schema: rows)
    result_rdd = compute_round_trip_digests(docs_df)
    partition_sizes = result_rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 700
    assert result_rdd.toDebugString().count(b"ShuffledRDD") == 1


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<a>", "<b>"), ("ab", "bc", "d"), ("||", "<", ">"), ("", "a", "b")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(InputError, match="markers"):
        FimConfig(markers=markers)


@pytest.mark.parametrize(
    "options", [{"percent": 101}, {"suffix_first_percent": -1}, {"unit": "("}]
)
def test_rejects_invalid_config_at_construction(options):
    with pytest.raises(InputError):
        FimConfig(**options)


@pytest.mark.parametrize(
    ("unit", "units"), [("", 6), (r"\S*", 2), (r"(?<=\.)", 2), ("absent", 1)]
)
def test_zero_length_matches_do_not_create_empty_units(unit, units):
    assert [FimConfig(unit=unit).cut(1, text)[0][1] for text in ("ab. c.", "")] == [
        units,
        0,
    ]


def test_splits_newline_only_text_in_bounded_memory():
    text = "\n" * 500_000
    tracemalloc.start()
    try:
        metadata, chunks = FimConfig().cut(1, text)
        total_chars = sum(len(chunk) for _, chunk in chunks)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (metadata, total_chars) == (
        build_reference_example(1, text)[:-1],
        len(text) + 9,
    ) and peak_bytes < 12 * len(text)


def test_emitted_records_are_independent_of_input_order(odd_rows):
    rows = [(doc_id, text or "") for doc_id, text in odd_rows]
    forward_records, reversed_records = (
        to_multiset(fill_in_middle._emit_records(FimConfig(), 3, ordered_rows))
        for ordered_rows in (rows, reversed(rows))
    )
    assert forward_records == reversed_records and max(forward_records.values()) == 1


def test_empty_input_returns_no_rows(spark):
    assert compute_round_trip_digests(make_documents_df(spark, [])).collect() == []
    assert invert_fim(apply_fim(make_documents_df(spark, []))).collect() == []
