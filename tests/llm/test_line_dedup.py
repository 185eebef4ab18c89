import random
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from migration_lens.llm import queries
from migration_lens.llm.line_dedup import BoilerplateConfig, remove_boilerplate
from tests.llm.support import run_corpus_sql_definition, generate_prose
from tests.support import to_multiset, make_df

SCHEMA = "doc_id bigint, text string, source string"


def test_corpus_boilerplate_removal_matches_sql(spark, corpus):
    cleaned_df = queries.texts_without_boilerplate(spark, corpus)
    assert to_multiset(cleaned_df) == to_multiset(
        run_corpus_sql_definition(corpus, "texts_without_boilerplate")
    )
    assert cleaned_df.filter("n_removed > 0").count() > 0


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    unique_text = "\n".join(f"line {n}" for n in range(100_000))
    cases = [
        (1, "Accept cookies\nbody\n\nok\n  Accept cookies\r\n", "a", "body\n\nok\n", 2),
        (1, "ok\nAccept cookies\n", "b", "ok\n", 1),
        (None, "Accept cookies", None, "", 1),
        (None, "Accept cookies", None, "", 1),
        (2, f"{unique_text}\nAccept cookies\nok", "c", f"{unique_text}\nok", 1),
        *((n, "House footer", "abc"[n % 3], "House footer", 0) for n in range(10, 40)),
        (3, None, "a", None, 0),
        (4, "", "d", "", 0),
        (5, "OK\naccept cookies", "d", "OK\naccept cookies", 0),
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("n_removed", "removed", "lines", "row", "document_high")
    }
    docs_df = make_df(spark, SCHEMA, cases).withColumns(conflicting_columns)
    cleaned_df = remove_boilerplate(
        docs_df, BoilerplateConfig(min_sites=4, copy_share=1)
    )
    assert to_multiset(
        cleaned_df.select("doc_id", "source", "text", "n_removed", "removed")
    ) == to_multiset((doc_id, *rest, "extra") for doc_id, _, *rest in cases)


def test_default_config_removes_line_shared_by_four_sites(spark):
    rows = [
        (n, f"The own text of site {n}.\nAll rights reserved.", str(n))
        for n in range(4)
    ]
    cleaned_df = remove_boilerplate(make_df(spark, SCHEMA, rows))
    assert to_multiset(cleaned_df.select("text", "n_removed")) == to_multiset(
        (f"The own text of site {n}.", 1) for n in range(4)
    )


def test_exact_counts_correct_low_precision_sketch_errors(spark):
    site_counts = [*range(280, 320), 3, 900]
    rows = [
        (
            n,
            "\n".join(
                f"on {site_count} sites" for site_count in site_counts if n < site_count
            ),
            str(n),
        )
        for n in range(900)
    ]
    cleaned_df = remove_boilerplate(
        make_df(spark, SCHEMA, rows),
        BoilerplateConfig(min_sites=300, sketch_bits=7, copy_share=1),
    )
    assert cleaned_df.filter("doc_id = 0").first().text == "\n".join(
        f"on {n} sites" for n in site_counts if n < 300
    )


@pytest.mark.parametrize(
    "text", ["Hi", "a" * 299, "A first paragraph.\n\nok\n" + "And a second one. " * 200]
)
def test_keeps_one_copy_of_duplicate_text_of_any_length(spark, text):
    cleaned_df = remove_boilerplate(
        make_df(spark, SCHEMA, [(n, text, str(n)) for n in (None, 7, 3, 5)])
    )
    assert to_multiset(
        cleaned_df.filter(F.col("text").rlike(r"\S")).select("doc_id", "text")
    ) == to_multiset([(3, text)])


def test_keeps_original_intact_when_each_copy_edits_a_different_line(spark):
    lines = [f"Paragraph number {n} of the article." for n in range(6)]
    rows = [
        (n, "\n".join([*lines[:n], f"Edit {n}.", *lines[n + 1 :]]), str(n))
        for n in range(5)
    ]
    cleaned_df = remove_boilerplate(
        make_df(spark, SCHEMA, [*rows, (9, "\n".join(lines), "home")])
    )
    expected = [*((n, f"Edit {n}.") for n in range(5)), (9, "\n".join(lines))]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_keeps_each_shared_passage_once_across_overlapping_pages(spark):
    passages = [f"Shared passage number {n}." for n in range(6)]
    rows = [
        (n, "\n".join(subset), str(n))
        for n, subset in enumerate(combinations(passages, 3))
    ]
    cleaned_df = remove_boilerplate(make_df(spark, SCHEMA, rows))
    assert (
        sorted(line for row in cleaned_df.collect() for line in row.text.splitlines())
        == passages
    )


def test_spare_near_copies_keeps_article_and_removes_cookie_notice(spark):
    rng, notice = random.Random(4), "Accept cookies"
    lines = [generate_prose(rng, 80) for _ in range(6)]
    near_duplicates = {
        n: "\n".join(f"{line} {n}" if rng.random() < 0.6 else line for line in lines)
        for n in range(40)
    }
    unique_texts = {n: generate_prose(rng, 200) for n in range(40, 140)}
    rows = [
        (n, f"{text}\n{notice}", str(n))
        for n, text in (near_duplicates | unique_texts).items()
    ]
    quoting_row = (200, f"{unique_texts[40]} again\n{lines[0]}", "blog")
    docs_df = make_df(spark, SCHEMA, [*rows, quoting_row, (None, None, None)])
    cleaned_df = remove_boilerplate(
        docs_df, BoilerplateConfig(copy_share=1, spare_near_copies=True)
    )
    expected = (
        near_duplicates | unique_texts | {200: f"{unique_texts[40]} again", None: None}
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        expected.items()
    )


def test_removes_short_boilerplate_lines(spark):
    rows = [(n, f"Log in\nThe own text of site {n}.\n\n>", str(n)) for n in range(4)]
    cleaned_df = remove_boilerplate(make_df(spark, SCHEMA, rows))
    assert to_multiset(cleaned_df.select("text", "n_removed")) == to_multiset(
        (f"The own text of site {n}.\n", 2) for n in range(4)
    )


def test_matches_brute_force(spark):
    rng = random.Random(3)
    line_pool = [
        "",
        " ",
        *(f"{pad}{'é' * size}" for size in range(1, 60) for pad in ("", "\t")),
    ]
    rows = []
    for n in range(300):
        lines = [
            rng.choice([*line_pool, *[f"own {n} " * rng.randrange(9)] * 60])
            for _ in range(rng.randrange(5))
        ]
        rows.append((n, "\n".join(lines), rng.choice([None, *"abcdefg"])))

    trimmed = {
        n: [line.strip(" \t\r") for line in text.split("\n")] for n, text, _ in rows
    }
    sites_by_line = {
        line: {site for n, _, site in rows if line in trimmed[n]}
        for line in chain(*trimmed.values())
    }
    shared_lines = {
        line for line in sites_by_line if line and len(sites_by_line[line]) >= 4
    }
    shared_bytes = {
        n: len("".join(line for line in lines if line in shared_lines).encode())
        for n, lines in trimmed.items()
    }
    duplicate_ids = sorted(
        (n for n in trimmed if 2 * shared_bytes[n] > len("".join(trimmed[n]).encode())),
        key=lambda n: -shared_bytes[n],
    )
    canonical_id_by_line = {
        line: next((n for n in duplicate_ids if line in trimmed[n]), None)
        for line in shared_lines
    }
    expected = []
    for n, text, _ in rows:
        retained_lines = [
            raw_line
            for raw_line, line in zip(text.split("\n"), trimmed[n])
            if canonical_id_by_line.get(line, n) == n
        ]
        expected.append(
            (n, "\n".join(retained_lines), len(trimmed[n]) - len(retained_lines))
        )
    assert to_multiset(
        remove_boilerplate(make_df(spark, SCHEMA, rows)).drop("source")
    ) == to_multiset(expected)


def test_downstream_filter_scales_linearly_with_line_count(spark):
    unique_text = "\n".join(f"own line {n}" for n in range(200_000))
    docs_df = make_df(
        spark,
        SCHEMA,
        [(1, f"{unique_text}\nAccept cookies", "a"), (2, "Accept cookies", "b")],
    )
    cleaned_df = remove_boilerplate(
        docs_df, BoilerplateConfig(min_sites=2, copy_share=1)
    )
    assert [
        row.text == unique_text
        for row in cleaned_df.filter(F.col("text").rlike(r"\S")).collect()
    ] == [True]


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_df(spark, SCHEMA, [])).collect() == []
