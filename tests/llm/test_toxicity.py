"""The toxic terms and their obfuscated variants in this module are synthetic test data."""

import math
import random
import zlib
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from migration_lens.llm import queries
from migration_lens.llm.lexicon_learning import fit_toxicity_model
from migration_lens.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    count_held_out_outcomes,
    generate_prose,
)
from tests.support import to_multiset, make_df

MODEL = ToxicityModel(
    {"loser": 1, "trash": 0.5, "scum*": 0.25, "scumbag": 2, "shut up": 4},
    ["trash can", "scumble*"],
)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("You LOSER!!! loser$$$ “loser”", 3),
        ("l0s3r 1oser lo$er ｌｏｓｅｒ 𝐥𝐨𝐬𝐞𝐫", 5),
        ("lоѕеr lοser lo​ser l̶oser ʟᴏꜱᴇʀ", 5),
        ("closer losers trashy", 0),
        ("the trash  can is trash", 0.5),
        ("scummy scumbag scumbled", 2.25),
        ("shut\n up, shut upstairs", 4),
        ("", 0),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_exceptions(text, weight):
    assert MODEL.matcher()(pa.array([text]))[0]["weight"].as_py() == weight


def test_scores_reflect_term_density_over_full_text(spark):
    filler = "word " * 1_000_000
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (None, "fine"),
        (20, filler + "loser"),
    ]
    toxic_rows = [(21, "what a loser"), (22, filler + "loser " * 10_000)]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows, "score")
    scored_df = score_toxicity(docs_df, MODEL).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1", "score >= 0.3"
    )
    assert to_multiset(scored_df) == to_multiset(
        (n, True, n in (21, 22)) for n, _ in clean_rows + toxic_rows
    )
    assert to_multiset(drop_toxic(docs_df, MODEL)) == to_multiset(
        (*row, "extra") for row in clean_rows
    )


def naive_score(words):
    """Score unobfuscated text by checking every term and exception at every word position."""

    def match_length(term, index):
        remaining_text = " ".join([*words[index:], ""])
        return remaining_text.startswith(
            term[:-1] if term.endswith("*") else f"{term} "
        ) and len(term.rstrip("*"))

    offsets = [len(" ".join([*words[:index], ""])) for index in range(len(words))]
    total_weight = 0
    for index, offset in enumerate(offsets):
        exception_end = max(
            offsets[i] + match_length(phrase, i)
            for i in range(index + 1)
            for phrase in MODEL.exceptions
        )
        matched_weights = [
            weight
            for term, weight in MODEL.weights.items()
            if offset + match_length(term, index) > exception_end
        ]
        total_weight += max(matched_weights, default=0)
    return 1 / (
        1 + math.exp(5.545 - 4 * math.log(1 + 1000 * total_weight / (len(words) + 20)))
    )


def test_scores_match_naive_implementation(spark):
    rng = random.Random(5)
    vocabulary = (
        "loser losers trash can scum scumbag scumbled scummy shut up upstairs".split()
    )
    char_variants = {"o": "oO0о", "e": "eE3е", "s": "sS5ѕ", "a": "aA4а", "t": "tT7ｔ"}
    texts = [
        rng.choices(vocabulary, k=rng.randrange(8)) + ["fine"] * rng.randrange(150)
        for _ in range(200)
    ]
    rows = [
        (n, "".join(rng.choice(char_variants.get(c, c)) for c in ", ".join(words)))
        for n, words in enumerate(texts)
    ]
    scores = dict(
        score_toxicity(make_documents_df(spark, rows), MODEL)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(dict(enumerate(map(naive_score, texts))), abs=1e-12)


def test_drops_document_with_score_equal_to_threshold(spark):
    docs_df = make_documents_df(spark, [(1, "some trash")])
    score = score_toxicity(docs_df, MODEL).first().score
    assert [
        drop_toxic(docs_df, MODEL, threshold).count()
        for threshold in (score, math.nextafter(score, 1))
    ] == [0, 1]


def test_fit_learns_terms_stems_and_exceptions_but_ignores_duplicated_text(spark):
    rng = random.Random(1)
    duplicated_text = generate_prose(rng, 60, 10**7)
    examples = [
        (generate_prose(rng, 60) + " grokwood" * (n % 50 == 0), 0) for n in range(900)
    ]
    examples += [
        (
            f"{generate_prose(rng, 60)} {rng.choice(['snarf', 'grok' + generate_prose(rng, 1)])}",
            1,
        )
        for _ in range(60)
    ]
    examples += [(f"{duplicated_text} snarf {n}", 1) for n in range(40)]
    docs_df = make_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)], "label", "rank"
    )
    labels = [
        *((n, label) for n, (_, label) in enumerate(examples)),
        (None, 1),
        (0, None),
        (5000, 1),
    ]
    model = fit_toxicity_model(
        docs_df, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert {term for term in model.weights if not term.startswith("grok")} == {"snarf"}
    assert "grok*" in model.weights and model.exceptions == ["grokwood"]


def train_toxicity_model(spark, examples):
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, toxic int",
        [(n, *row) for n, row in enumerate(examples)],
    )
    return fit_toxicity_model(docs_df, docs_df)


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark):
    rng = random.Random(2)
    duplicated_text = generate_prose(rng, 5000, 10**7)
    examples = [(generate_prose(rng, 100, 10**7), 0) for _ in range(900)]
    examples += [(f"{generate_prose(rng, 100, 10**7)} snarf", 1) for _ in range(40)]
    examples += [(f"{duplicated_text} snarf {n}", 1) for n in range(300)]
    model = train_toxicity_model(spark, examples)
    assert set(model.weights) == {"snarf"}
    test_rows = [
        (1, f"{generate_prose(rng, 100, 10**7)} snarf"),
        (2, generate_prose(rng, 100, 10**7)),
        (3, duplicated_text),
    ]
    assert to_multiset(
        drop_toxic(make_documents_df(spark, test_rows), model)
    ) == to_multiset(test_rows[1:])


def test_fit_keeps_all_terms_and_exceptions_supported_by_training_data(spark):
    suffixes = ["".join(letters) for letters in product("bcdfghjkm", repeat=4)]
    toxic_terms, benign_terms = (
        [prefix + suffix for suffix in suffixes]
        for prefix in ("grokish", "grokishwood")
    )
    rng = random.Random(3)
    examples = [
        (" ".join(rng.sample(toxic_terms, len(toxic_terms))), 1) for _ in range(12)
    ]
    examples += [
        (" ".join(benign_terms), 0),
        *((generate_prose(rng, 5000, 10**7), 0) for _ in range(40)),
    ]
    model = train_toxicity_model(spark, examples)
    assert set(toxic_terms) <= set(model.weights) and model.exceptions == benign_terms


def test_empty_or_single_class_training_data_yields_empty_model(spark):
    for rows in ([], [(1, "only toxic " * 9)]):
        docs_df = make_documents_df(spark, rows)
        model = fit_toxicity_model(docs_df, docs_df.withColumn("toxic", F.lit(1)))
        assert not model.weights and to_multiset(
            drop_toxic(docs_df, model)
        ) == to_multiset(rows)


def test_held_out_accuracy(spark, samples):
    folder = str(samples / "sf0.1")
    confusion_matrix = count_held_out_outcomes(
        queries.toxicity_scores(spark, folder), folder, "toxic"
    )
    assert confusion_matrix[1, 1] >= 0.93 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_training_labels_exclude_held_out_documents(spark, corpus):
    labelled_ids = [
        row.doc_id
        for row in queries.read_corpus_table(spark, corpus, "labels").collect()
    ]
    training_ids_df = queries.read_training_labels(spark, corpus).select("doc_id")
    assert to_multiset(training_ids_df) == to_multiset(
        (n,) for n in labelled_ids if zlib.crc32(str(n).encode()) % 4 != 2
    )
