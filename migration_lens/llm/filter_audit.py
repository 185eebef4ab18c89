"""Audit how the filters of a cleaning pipeline interact: what each one removes under every possible ordering.

A late filter looks useless if an earlier one already removed the same documents, so its own count is misleading.
All filters are therefore evaluated once per document. Documents that fail the same set of filters have the same
outcome in every ordering, so all orderings can be computed from a small table of counts per failure set.
"""

import math
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm.batches import sanitize_text
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.term_matrix import build_term_matrix
from migration_lens.operators.joins import lookup_join

FILTERS = "ABCDE"
# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8


@dataclass(frozen=True)
class FilterConfig:
    """Settings for filters A to D. Filter E rejects a document if one with a smaller doc_id has the same text.

    Attributes:
        min_words: filter A rejects texts with fewer words.
        min_distinct_percent: filter B rejects texts with a lower percentage of distinct words.
        max_capitals_percent: filter C rejects texts with a higher percentage of code points in A to Z.
        forbidden: filter D rejects texts that contain a match of this regex.
    """

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10
    forbidden: str = "[#$%&*|]"


def evaluate_filters(
    docs: DataFrame, config: FilterConfig = FilterConfig()
) -> DataFrame:
    """Drop each row's text and add ``n_words``, ``n_distinct`` and the letters of the filters it ``failed``.

    A and B are computed from the corpus's document-term matrix. A value equal to its threshold passes. Null text
    is treated as empty, including for E. Identical rows get the same result and do not cause each other to fail
    E, and a null doc_id is neither smaller nor larger than any other. Existing columns with the new names are
    replaced, and all others pass through. Empty input gives empty output. A task needs memory for roughly twenty
    times its longest text.
    """
    document = F.struct("*").dropFields("text").alias("document")
    texts = docs.select(document, sanitize_text("text").alias("text"))
    uppercase_count = F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")).cast(
        "bigint"
    )
    flagged = texts.select(
        "*",
        (
            100 * uppercase_count
            > config.max_capitals_percent * F.length("text").cast("bigint")
        ).alias("shouts"),
        F.col("text").rlike(config.forbidden).alias("has_forbidden"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    with LowFootprintWorkspace(docs.sparkSession) as workspace:
        totals = build_term_matrix(flagged, workspace).row_totals()
        doc_stats = LowFootprintWorkspace(docs.sparkSession).hold(
            totals.select("row.*", "n_words", "n_distinct")
        )

    doc_id = F.col("document.doc_id")
    id_ranges = doc_stats.groupBy("digest").agg(
        F.min(doc_id).alias("first_id"), F.max(doc_id).alias("last_id")
    )
    fail_conditions = {
        "A": F.col("n_words") < config.min_words,
        "B": 100 * F.col("n_distinct") < config.min_distinct_percent * F.col("n_words"),
        "C": F.col("shouts"),
        "D": F.col("has_forbidden"),
        "E": F.col("first_id") < doc_id,
    }
    failed = F.concat_ws(
        "",
        *[F.when(condition, letter) for letter, condition in fail_conditions.items()],
    )
    row = (
        F.col("document")
        .withField("n_words", F.col("n_words"))
        .withField("n_distinct", F.col("n_distinct"))
    )
    joined = lookup_join(
        doc_stats, id_ranges.filter("first_id < last_id"), ["digest"], "left"
    )
    return joined.select(row.withField("failed", failed).alias("row")).select("row.*")


def audit_filter_orders(
    filter_results: DataFrame,
    labels: DataFrame,
    part: str = "lang",
    filters: str = FILTERS,
) -> DataFrame:
    """Return one row of counts per ``part`` value, permutation of ``filters`` and 1-based step, including zeros.

    ``filter_results`` has doc_id and ``failed``, with one letter per failed filter, from ``evaluate_filters`` or
    any other source. The counts are the rows ``kept`` after the step, ``removed`` by it, and ``redundant``, which
    fail its filter but were removed earlier. ``unique_fails`` counts rows that fail only this filter.
    ``good_lost`` and ``toxic_lost`` count removed rows for which any row of ``labels`` has quality or toxic set
    to 1. ``shapley`` is the filter's removals summed over all permutations. A null ``part`` value is treated as
    an empty string, and empty input gives empty output.
    """
    if not (
        filters.isascii()
        and filters.isalpha()
        and len(filters) == len(set(filters)) <= MAX_FILTERS
    ):
        raise InputError(f"filters are named by 1 to {MAX_FILTERS} different letters")
    label_aggs = [
        F.bool_or(F.col(label).cast("int") == 1).alias(label)
        for label in ("quality", "toxic")
    ]
    positive_labels = (
        labels.groupBy("doc_id").agg(*label_aggs).filter("quality OR toxic")
    )
    failed = F.concat_ws(
        "", *[F.when(F.col("failed").contains(letter), letter) for letter in filters]
    )
    projected = filter_results.select(
        "doc_id", sanitize_text(part).alias("part"), failed.alias("failed")
    )
    by_failure_set = lookup_join(
        projected, positive_labels, ["doc_id"], "left"
    ).groupBy("part", "failed")
    failure_counts = by_failure_set.agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(quality) AS good"),
        F.expr("count_if(toxic) AS bad"),
    )

    orderings = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    steps = failure_counts.withColumn("filter_order", F.explode(orderings))
    steps = steps.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    fails_step = F.expr("contains(failed, substr(filter_order, step, 1))")
    reaches_step = F.expr(
        "translate(failed, left(filter_order, step - 1), '') = failed"
    )
    # Among the filters a row fails, each comes first in the same number of permutations.
    shapley_contribution = F.expr(
        f"size * ({math.factorial(len(filters))} DIV length(failed))"
    )

    def sum_if(condition: Column, value: Column = F.col("size")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        sum_if(reaches_step & ~fails_step).alias("kept"),
        sum_if(reaches_step & fails_step).alias("removed"),
        sum_if(~reaches_step & fails_step).alias("redundant"),
        sum_if(fails_step & (F.length("failed") == 1)).alias("unique_fails"),
        sum_if(reaches_step & fails_step, F.col("good")).alias("good_lost"),
        sum_if(reaches_step & fails_step, F.col("bad")).alias("toxic_lost"),
        sum_if(fails_step, shapley_contribution).alias("shapley"),
    )
