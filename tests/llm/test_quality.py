import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from migration_lens.llm import queries
from migration_lens.llm.ngram_features import ngram_indicators
from migration_lens.llm.quality import (
    SvmSettings,
    dual_coordinate_descent,
    learn_quality,
    score_quality,
)
from migration_lens.llm.training import SampleLimits, Sigmoid, sample_labelled_texts
from migration_lens.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    count_held_out_outcomes,
    generate_prose,
)
from tests.support import to_multiset, make_df, collect_records


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    indicators = rng.random((80, 6)) < 0.5
    values = rng.normal(size=6)
    signs = np.where(indicators @ values + rng.normal(size=80) > 0, 1, -1)
    settings = SvmSettings(cost=0.5, tolerance=1e-7, max_epochs=5000)
    weights, bias = dual_coordinate_descent(
        [np.flatnonzero(row) for row in indicators], values, signs, settings
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(
                0, 1 - signs * (indicators * values @ params[:-1] + params[-1])
            ).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        loss(solution) <= loss(solution + perturbation) + 1e-6
        for perturbation in rng.normal(size=(2000, 7)) * 0.01
    )


def test_ngram_features_are_independent_of_batching():
    row_indices, features = ngram_indicators(pa.array(EDGE_CASE_TEXTS[1:]))
    for i, text in enumerate(EDGE_CASE_TEXTS[1:]):
        assert features[row_indices == i].tolist() == sorted(
            set(ngram_indicators(pa.array([text]))[1])
        )


def test_sigmoid_calibration_recovers_true_parameters():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=20_000)
    fitted = Sigmoid.fit(
        scores, (rng.random(20_000) < Sigmoid(2, -1)(scores)).astype(int)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "lpad(id, 10, 'x') AS text", "int(id % 2) AS good"
    )
    with Workspace(spark) as workspace:
        row_limited = to_multiset(
            sample_labelled_texts(
                workspace, docs_df, docs_df, "good", SampleLimits(rows=100)
            )
        )
        byte_limited = to_multiset(
            sample_labelled_texts(
                workspace,
                docs_df.repartition(3),
                docs_df,
                "good",
                SampleLimits(100, text_bytes=305),
            )
        )
    assert (len(row_limited), len(byte_limited)) == (
        100,
        30,
    ) and byte_limited < row_limited


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            (
                generate_prose(rng, 30)
                if n % 2
                else generate_prose(rng, 30).upper().replace(" ", "!! ")
            ),
        )
        for n in range(100, 160)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, generate_prose(rng, 500_000)),
    ]
    edge_case_rows += [(51, "ONLY!! WORDS!! NEVER!! SEEN!! BEFORE")]
    docs_df = make_documents_df(spark, rows + edge_case_rows, "score", "features")
    labels_df = docs_df.select(
        "doc_id", F.expr("IF(doc_id >= 100, doc_id % 2, NULL) AS quality")
    )
    scores = collect_records(
        score_quality(docs_df, learn_quality(docs_df, labels_df)).select(
            "doc_id", "score"
        )
    )
    score_by_id = {row["doc_id"]: row["score"] for row in scores}
    assert len(scores) == len(rows + edge_case_rows) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert (
        score_by_id[0] == score_by_id[1]
        and score_by_id[51] < 0.3 < 0.7 < score_by_id[50]
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = learn_quality(empty_df, empty_df.withColumn("quality", F.lit(1)))
    assert to_multiset(
        score_quality(make_documents_df(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "text", 0.5)])
    assert score_quality(empty_df, model).collect() == []


def test_held_out_accuracy(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    confusion_matrix = count_held_out_outcomes(
        queries.quality_scores(spark, corpus_dir), corpus_dir, "quality"
    )
    assert (
        confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
        and confusion_matrix[1, 0] <= 0.01 * confusion_matrix[1, 1]
    )


def plain_ngrams(text):
    words = text.lower().split()
    shapes = [
        re.sub("[0-9]+", "0", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", word)))
        for word in text.split()
    ]
    shapes = [
        (shape, word == prev_word)
        for shape, word, prev_word in zip(shapes, words, [None, *words])
    ]
    ngram_specs = [(words, 1), (words, 2), *((shapes, order) for order in (1, 2, 3, 4))]
    return {
        tuple(tokens[i : i + order])
        for tokens, order in ngram_specs
        for i in range(len(tokens) - order + 1)
    }


def test_scores_match_dense_reference_implementation(spark):
    rng = random.Random(4)
    vocab = "the The cat sat 12 WIN FREE!! now.".split()
    labels = np.arange(40) % 2
    texts = [
        " ".join(
            rng.choices(vocab, range(1, 9)[:: 1 - 2 * label], k=rng.randrange(5, 9))
        )
        for label in labels
    ]
    ngrams = list(set().union(*map(plain_ngrams, texts)))
    indicators = np.array(
        [[ngram in plain_ngrams(text) for ngram in ngrams] for text in texts]
    )
    indicators = indicators[:, indicators.sum(axis=0) >= 2]
    positive_freq, negative_freq = (
        indicators[labels == label].mean(axis=0) + 10 / 40 for label in (1, 0)
    )
    features = np.column_stack(
        [indicators * np.log(positive_freq / negative_freq), np.ones(40)]
    )
    signed_features = features * (2 * labels - 1)[:, None]
    duals = np.zeros(40)
    gram_matrix = signed_features @ signed_features.T
    for _ in range(20_000):
        duals = np.clip(
            duals + (1 - gram_matrix @ duals) / np.trace(gram_matrix), 0, 0.1
        )

    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_df(spark, "doc_id bigint, quality int", enumerate(labels.tolist()))
    model = learn_quality(
        docs_df, labels_df, settings=SvmSettings(tolerance=1e-9, max_epochs=2000)
    )
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())
    assert scores == pytest.approx(
        dict(enumerate(model.scale(features @ (duals @ signed_features)))), abs=1e-4
    )


def test_score_at_threshold_is_predicted_positive(spark, corpus, monkeypatch):
    scores_df = make_df(
        spark,
        "doc_id bigint, score double",
        [(1, 0.7), (2, float(np.nextafter(0.7, 0)))],
    )
    monkeypatch.setattr(queries, "learn_quality", lambda docs, labels: None)
    monkeypatch.setattr(queries, "score_quality", lambda docs, model: scores_df)
    assert to_multiset(
        queries.quality_scores(spark, corpus).select("doc_id", "predicted")
    ) == to_multiset([(1, 1), (2, 0)])
