"""Helpers for building and checking small test corpora. All text in this module is synthetic."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens import definitions
from tests.support import to_multiset, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs \n trailing ",
    "It's 12,345.6 o'clock -- isn't it?!",
    "no break   em  ideographic　 next\x85 line",
    "数据集 😀 🧬 étoile \x00 \x7f �",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁marked▁",
    " " * 70 + "x" + " " * 33,
    "ab" * 5000,
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame, adding ``extra_columns`` to test name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return (
        docs_df.withColumns({name: F.lit("extra") for name in extra_columns})
        if extra_columns
        else docs_df
    )


def generate_prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def generate_tokenizer_texts(seed: int, count: int) -> list[str]:
    """Generate random texts from fragments that tokenizers tend to handle differently."""
    rng = random.Random(seed)
    fragments = [
        *"   \n\t  \x85'sdt.,-=10aAé語😀▁",
        "ing",
        "the",
        "ll",
        "....",
        "    ",
        "€",
        "→",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def run_corpus_sql_definition(folder: str, name: str) -> list[tuple]:
    """Run the named SQL definition against a corpus in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(definitions.build_sql_statement(name)).fetchall()


def count_held_out_outcomes(
    scores_df: DataFrame, folder: str, label_column: str
) -> Counter:
    """Return the confusion matrix of the held-out documents as counts per (label, prediction) pair."""
    labels_df = scores_df.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select(label_column, "predicted")
    )


def _make_word(word_id: int) -> str:
    return "".join(
        "bcdfghjkmn"[int(digit)] + "aeou"[position % 4]
        for position, digit in enumerate(str(word_id))
    )
