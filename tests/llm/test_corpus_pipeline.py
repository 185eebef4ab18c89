"""End-to-end corpus pipeline tests. All text, including the toxic terms and boilerplate, is synthetic."""

import random

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from migration_lens.llm.chunks import resolve_tokenizer_path
from migration_lens.llm.queries import SENTENCEPIECE_FILE
from tests.llm.support import generate_prose
from tests.support import make_arrow_table, to_multiset

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, n_removed int, row int"


def write_corpus(folder, texts, toxic_ids=(), benchmark_texts=()):
    rows = [
        (doc_id, text, None, f"site {doc_id}", len(text or ""), 1, 2, 3)
        for doc_id, text in texts
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, rows),
        "labels": (
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts],
        ),
        "benchmark": ("item_id bigint, text string", enumerate(benchmark_texts)),
    }
    for name, (schema, values) in tables.items():
        columns = [column.split()[0] for column in schema.split(",")]
        pq.write_table(
            make_arrow_table((dict(zip(columns, row)) for row in values), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    boilerplate = "This site uses cookies."
    benchmark_question = generate_prose(rng, 12)
    clean_docs = {
        **{n: generate_prose(rng, 80) for n in range(200)},
        200: None,
        201: "",
        202: boilerplate,
        None: generate_prose(rng, 100_000),
    }
    toxic_docs = {n: f"{generate_prose(rng, 80)} snarf sn4rf" for n in range(300, 330)}
    texts = [
        (n, f"{text}\n{boilerplate}" if n in range(20) else text)
        for n, text in clean_docs.items()
    ]
    texts += [
        *toxic_docs.items(),
        (400, boilerplate),
        (401, clean_docs[0]),
        (402, clean_docs[30] + " again"),
        (31, clean_docs[31]),
    ]
    texts += [(403, f"{generate_prose(rng, 50)} {benchmark_question}")]
    folder = write_corpus(tmp_path, texts, toxic_docs, [benchmark_question])

    input_counts = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, folder):
            input_counts[name] = docs.count()
            assert (
                docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
            )
            assert docs.filter(
                "n_chars != length(text) OR (score, n_removed, row) != (1, 2, 3)"
            ).isEmpty()
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    expected = [
        (n, token_ids := tokenizer.encode(text or ""), len(token_ids))
        for n, text in clean_docs.items()
    ]
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(expected)
    assert input_counts == {
        "toxicity": 239,
        "line_dedup": 209,
        "jaccard_join": 208,
        "decontamination": 205,
        "sentencepiece": 204,
    }


def test_keeps_one_copy_of_article_duplicated_across_sites(spark, tmp_path):
    rng = random.Random(2)
    article = "\n".join(generate_prose(rng, 60) for _ in range(3))
    unique_text = generate_prose(rng, 80)
    texts = [
        *((n, article) for n in range(30)),
        *((n, "Short.") for n in range(30, 60)),
        (60, unique_text),
    ]
    # Add near-duplicates that differ by one word, and copies of a second article that each replace a different line.
    texts += [(n, article.replace("\n", f" {n}\n", 1)) for n in range(70, 80)]
    lines = [generate_prose(rng, 40) for _ in range(6)]
    edits = [(80 + n, generate_prose(rng, 40)) for n in range(5)]
    texts += [
        (80 + n, "\n".join([*lines[:n], edits[n][1], *lines[n + 1 :]]))
        for n in range(5)
    ]
    texts += [(90, "\n".join(lines))]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    result_rows = corpus_pipeline.run(spark, write_corpus(tmp_path, texts)).collect()
    decoded = sorted(
        (row.doc_id, tokenizer.decode(row.piece_ids)) for row in result_rows
    )
    assert decoded == [
        (0, article),
        (30, "Short."),
        (60, unique_text),
        *edits,
        texts[-1],
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
