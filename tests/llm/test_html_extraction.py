"""Tests for HTML main-text extraction. The inline pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from migration_lens.llm import html_extraction, queries
from migration_lens.llm.html_extraction import (
    WORD_WEIGHTS,
    TokenWeights,
    best_run,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.support import generate_prose
from tests.support import to_multiset, make_df

BODY = "The body of the article has quite a few words."


def test_max_subarray_matches_brute_force():
    rng = np.random.default_rng(1)
    for size in range(200):
        scores = rng.integers(-4, 4, size % 15)
        spans = [
            (start, end)
            for end in range(len(scores) + 1)
            for start in range(end, -1, -1)
        ]
        assert best_run(scores) == max(
            spans, key=lambda span: scores[slice(*span)].sum()
        )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>no</title><script>x='</p><p>no'</script><!-- <p>no --><p title='a>b'>yes<style>p{}</style>",
            "yes",
        ),
        (
            "<h1>A</h1><p>un<b>broken</b>\n word<br>next<p>1 < 2 &amp;lt; &copy &#1;",
            "A unbroken word next 1 < 2 &lt; © \x01",
        ),
        (
            f"<header>{BODY * 2}</header><article><header><h1>Title</h1></header><p>{BODY}</article>",
            f"Title {BODY}",
        ),
        (
            f"<p>{BODY}</p><div class='ad-slot'><div>Buy</div> now</div><p>{BODY}</p>",
            f"{BODY} {BODY}",
        ),
        (
            f"<div><p>{BODY}</p></div><section id=userComments><article>{BODY * 9}</article></section>",
            BODY,
        ),
        (
            f"<p class=cookie>{BODY * 3}<p>{BODY}<aside>{BODY * 3}</aside><div hidden>{BODY * 3}</div>",
            BODY,
        ),
        (
            f"<ul><li><a>Home</a><li><a>About us</a></ul><p>{BODY} <a>More</a></p>",
            f"{BODY} More",
        ),
        (
            f"<form><nav>Menu</nav><article>{BODY}</article><footer>Legal</footer></form>",
            BODY,
        ),
        (
            f"<body class=sidebar><div class='page-with-ads'><pre><i class=comment>{BODY}</i></pre>",
            BODY,
        ),
        (f"<p>{BODY}</p><a href='cut off", BODY),
        ("<nav>Only a menu</nav>", ""),
        ("plain text", "plain text"),
        ("", ""),
    ],
)
def test_extracts_expected_main_text(page, text):
    assert TokenWeights().main_text(page) == text


ARTICLE_HTML = f"<h1>The title here</h1><p>{BODY}</p><p>{BODY}</p>"
LAYOUTS = [
    f"<a>Site name</a><div class='layout sidebar-right'><article>{ARTICLE_HTML}</article><aside>{BODY}</aside></div>",
    f"<div>Site name</div><div class='layout sidebar-right'><div>{ARTICLE_HTML}</div><div class=sidebar>{BODY}</div></div>",
    f"<a href='#c'>Skip to content</a><form><nav>Menu</nav><article>{ARTICLE_HTML}</article><button>Send</button></form>",
    f"<a href='#c'>Skip to content</a><form><div>{ARTICLE_HTML}</div></form>",
    f"<nav>Menu</nav><h1>The title here</h1><div class=elementor-widget-container><p>{BODY}<p>{BODY}</div>",
    f"<article><div><div><h1>The title here</h1></div></div><p>{BODY}<section id=related-work>{BODY}</article>Legal",
    f"<div><div>Some words on top</div></div><div>{ARTICLE_HTML}</div><div><ul><li><a>Older</a><li><a>Newer</a></ul></div>",
    f"<div class=post>{ARTICLE_HTML}</div><div class=comments>{f'<p>{BODY}</p>' * 5000}</div>",
]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_max_subarray_scan_isolates_full_article_in_each_layout(page, monkeypatch):
    assert TokenWeights().main_text(page) == f"The title here {BODY} {BODY}"
    monkeypatch.setattr(html_extraction, "best_run", lambda scores: (0, len(scores)))
    assert TokenWeights().main_text(page) != f"The title here {BODY} {BODY}"


def test_learns_boilerplate_class_names(spark):
    rng, rows = random.Random(3), []
    for i in range(200):
        text = generate_prose(rng, 20)
        content = f"<article>{text}</article>" if i % 2 else text
        rows.append(
            (
                f"<div class=k1>{content}</div><div class=z9>{generate_prose(rng, 200)}</div>",
                text,
            )
        )
    pages_df = make_df(spark, "html string, article string", rows)
    weights = fit_token_weights(pages_df)
    assert weights.chances[".z9"] < 0.01 and weights.chances[".k1"] == 1
    assert extract_main_text(pages_df, weights).filter("text != article").isEmpty()


@pytest.mark.parametrize(
    "junk",
    ["<a x", "<a x='", "<b>", "<li></li><i>", "<!--", "</x>", "<script>", "<svg>"],
)
def test_repeated_malformed_markup_is_parsed_in_linear_time(junk):
    assert TokenWeights().main_text(f"<p>{BODY}</p>" + junk * 50_000) == BODY


def test_extracts_corpus_articles(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.main_texts(spark, corpus)) == to_multiset(expected)


def test_weights_fitted_on_labelled_pages_generalise_to_unlabelled_pages(spark):
    rng, rows = random.Random(2), []
    for i in range(300):
        blocks = [
            generate_prose(rng, size)
            for size in (1, rng.randrange(20, 80), rng.randrange(1, 30), 1)
        ]
        article = "<h2>{}</h2><p>{}</p><ul><li>{}</li></ul><p>{}</p>".format(*blocks)
        article = f"<article>{article}</article>" if i % 2 else article
        rows.append(
            (
                f"<div>{generate_prose(rng, 9)}</div><div>{article}</div><div><p>{generate_prose(rng, 7)}</div>",
                " ".join(blocks),
            )
        )
    pages_df = make_df(spark, "html string, article string", rows)
    weights = fit_token_weights(pages_df)
    assert all(
        (weight > 0) == (feature in WORD_WEIGHTS)
        for feature, weight in weights.learned.items()
    )
    assert extract_main_text(pages_df).filter("text != article").count() == 150
    assert extract_main_text(pages_df, weights).filter("text != article").count() == 0


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>some words</p>" * 100_000
    rows = [
        (None, None, ""),
        (1, "", ""),
        (1, "", ""),
        (2, long_html, " ".join(["some words"] * 100_000)),
    ]
    pages_df = make_df(spark, "page_id bigint, html string", rows).withColumns(
        {"text": F.lit(1), "hash": F.lit(2)}
    )
    assert to_multiset(
        extract_main_text(pages_df, fit_token_weights(pages_df)).drop("hash")
    ) == to_multiset(rows)
    assert (
        extract_main_text(
            pages_df.limit(0), fit_token_weights(pages_df.limit(0))
        ).collect()
        == []
    )
