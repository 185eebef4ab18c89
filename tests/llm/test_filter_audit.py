import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm import queries
from migration_lens.llm.filter_audit import audit_filter_orders, evaluate_filters
from migration_lens.llm.term_matrix import (
    VOCAB_BYTES_PER_BATCH,
    _rank_vocab_chunks,
    build_term_matrix,
)
from migration_lens.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql_definition,
    make_documents_df,
    generate_tokenizer_texts,
)
from tests.support import to_multiset, make_df, collect_records, session_settings

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_failed_filters(rows):
    """Yield the set of failed filters for each ``(doc_id, text, ...)`` row."""
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    for doc_id, text, *_ in rows:
        text, words = text or "", split_words(text)
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text),
            doc_id is not None and min(ids_by_text[text]) < doc_id,
        )
        yield {filter_id for filter_id, fails in zip("ABCDE", failure_flags) if fails}


def brute_force_audit(rows, labels):
    """Yield the expected audit rows by applying the filters sequentially in every possible order."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    docs_by_lang = defaultdict(list)
    for (doc_id, _, lang), failed in zip(rows, get_failed_filters(rows)):
        docs_by_lang[lang or ""].append((doc_id, failed))
    for lang_key, docs in docs_by_lang.items():
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failing = [failed for _, failed in docs if filter_id in failed]
                removed_by_label = (
                    sum(doc_id in label_ids for doc_id in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failing) - len(removed_ids),
                    failing.count({filter_id}),
                    *removed_by_label,
                )
                steps.append((lang_key, "".join(order), step, *counts))
                shapley[filter_id] += len(removed_ids)
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def test_corpus_audit_matches_brute_force_and_sql(spark, corpus):
    def read_rows(table, *columns):
        return list(
            zip(
                *pq.read_table(f"{corpus}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    expected = brute_force_audit(
        read_rows("documents", "doc_id", "text", "lang"),
        read_rows("labels", "doc_id", "quality", "toxic"),
    )
    audit_df = queries.filter_interactions(spark, corpus)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert (
        to_multiset(audit_df)
        == to_multiset(expected)
        == to_multiset(run_corpus_sql_definition(corpus, "filter_interactions"))
    )


def test_term_matrix_stores_all_counts_with_global_dictionary(spark):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *generate_tokenizer_texts(1, 300), "a\vb\fc\x1cd A a"]
        )
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ), Workspace(spark) as workspace:
        matrix = build_term_matrix(
            make_documents_df(spark, rows, "shard", "row"), workspace
        )
        entries = collect_records(matrix.dictionary)
        shards = collect_records(matrix.shards)
    word_by_id = {entry["term_id"]: entry["word"] for entry in entries}
    assert (
        len(entries) == len(word_by_id) == len(set(word_by_id.values()))
        and len(shards) > 10
    )
    counts_by_doc = {}
    for shard in shards:
        for row, (start, end) in zip(
            shard["rows"], pairwise(shard["indptr"]), strict=True
        ):
            term_ids = shard["indices"][start:end]
            assert (
                term_ids == sorted(set(term_ids))
                and row["shard"] == row["row"] == "extra"
            )
            counts_by_doc[row["doc_id"]] = dict(
                zip(map(word_by_id.get, term_ids), shard["counts"][start:end])
            )
    assert counts_by_doc == {
        doc_id: Counter(split_words(text)) for doc_id, text in rows
    }


def test_filters_handle_thresholds_nulls_duplicates_and_long_text(spark):
    def make_text(num_words, num_distinct):
        return " ".join(f"w{n % num_distinct}" for n in range(num_words))

    cases = [
        *[
            (1, make_text(100, 80), "en", ""),
            (2, make_text(99, 99), "en", "A"),
            (3, make_text(100, 79), "en", "B"),
        ],
        *[
            (4, "A" + "😀" * 9, "de", "A"),
            (5, "AÉ" + "😀" * 7, "de", "AC"),
            (6, make_text(400_000, 400_000) + "|", "", "D"),
        ],
        *[(7, None, None, "A"), (8, "", "de", "AE"), (9, " ", None, "A")],
        *[(10, "X X", "en", "ABC")] * 2,
        *[(11, "X X", "de", "ABCE")] * 2,
        (None, "X X", "en", "ABC"),
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("failed", "digest", "document", "row", "part", "toxic", "size")
    }
    evaluated_df = evaluate_filters(
        make_df(spark, "doc_id bigint, text string, lang string", cases).withColumns(
            conflicting_columns
        )
    )
    assert to_multiset(
        evaluated_df.select("doc_id", "failed", "n_words", "digest")
    ) == to_multiset(
        (doc_id, failed, len(split_words(text)), "extra")
        for doc_id, text, _, failed in cases
    )
    labels = [
        (2, 1, 0),
        (2, 1, 0),
        (2, 0, 1),
        (3, None, None),
        (11, 1, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    expected = brute_force_audit([case[:3] for case in cases], labels)
    assert to_multiset(
        audit_filter_orders(evaluated_df, make_df(spark, LABELS_SCHEMA, labels))
    ) == to_multiset(expected)


def test_audit_supports_custom_filters(spark):
    evaluated_df = make_df(
        spark,
        "doc_id bigint, site string, failed string",
        [(1, "s", "xy"), (2, "s", "yz"), (3, "s", None)],
    )
    audit_df = audit_filter_orders(
        evaluated_df, make_df(spark, LABELS_SCHEMA, []), part="site", filters="xy"
    )
    assert to_multiset(
        audit_df.select(
            "filter_order", "step", "kept", "removed", "unique_fails", "shapley"
        )
    ) == to_multiset(
        [
            ("xy", 1, 2, 1, 0, 1),
            ("xy", 2, 1, 1, 1, 3),
            ("yx", 1, 1, 2, 1, 3),
            ("yx", 2, 1, 0, 0, 1),
        ]
    )
    with pytest.raises(InputError, match="different letters"):
        audit_filter_orders(
            evaluated_df, make_df(spark, LABELS_SCHEMA, []), part="site", filters="xx"
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_audit_handles_empty_input_and_blank_texts(spark, rows):
    audit_df = audit_filter_orders(
        evaluate_filters(make_documents_df(spark, rows, "lang")),
        make_df(spark, LABELS_SCHEMA, []),
    )
    assert to_multiset(audit_df) == to_multiset(
        brute_force_audit([(*row, "extra") for row in rows], [])
    )


def test_skewed_vocab_bucket_is_ranked_in_bounded_batches():
    def make_vocab_batch(bucket, words, num_rows):
        return pa.record_batch(
            {
                "shard": np.arange(num_rows),
                "bucket": np.full(num_rows, bucket),
                "words": [words] * num_rows,
            }
        )

    skewed_batches = (make_vocab_batch(0, f"w{i} the", 10_000) for i in range(100))
    last_batch = pa.concat_batches(
        [make_vocab_batch(0, "w1", 1), make_vocab_batch(1, "other", 1)]
    )
    rank_counts, dictionary = Counter(), []
    for batch, packed_ranks, first_rank, words in _rank_vocab_chunks(
        iter([*skewed_batches, last_batch])
    ):
        assert batch.nbytes < 2 * VOCAB_BYTES_PER_BATCH
        rank_counts.update(packed_ranks.to_pylist())
        dictionary += enumerate(words.to_pylist(), first_rank)
    assert dictionary == [
        *enumerate(["w0", "the", *(f"w{i}" for i in range(1, 100))]),
        (0, "other"),
    ]
    expected = {**{(rank, 1): 10_000 for rank in (0, *range(2, 101))}, (2,): 1, (0,): 1}
    assert {
        tuple(np.frombuffer(packed, "<i4")): count
        for packed, count in rank_counts.items()
    } == expected
