"""Tests for compact surrogate keys and how they reduce shuffle size for the source code sheet."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from migration_lens import queries
from migration_lens.scratch import materialize
from tests.rows import commit, assign_sequence_ids, sizes
from tests.support import session_settings
from tests.test_plans import NO_BROADCAST

ITEM_COUNT = 20_000


def measure_shuffle_bytes(spark, df):
    """Run the query with automatic broadcast joins disabled and return the total bytes shuffled."""

    def sum_exchange_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    with session_settings(spark, NO_BROADCAST):
        df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def long_names(spark, estate_of):
    """Return an estate with many files in a single repository that has a 500-character name."""
    key_exprs = (
        "'C' AS collection",
        "'P' AS project",
        "repeat('r', 500) AS repo",
        "'main' AS branch",
    )
    listing_exprs = "0 AS page", "int(id) AS ordinal", "concat('/', id) AS path"
    object_exprs = (
        "sha1(string(id)) AS object_id",
        "'blob' AS git_object_type",
        "false AS is_folder",
    )
    estate = estate_of(
        **assign_sequence_ids(
            git_commits=[commit("c", "main", changed_paths=["/1"])],
            git_blobs=sizes(a=1),
        )
    )
    return estate.replace(
        git_items=materialize(
            spark.range(ITEM_COUNT).selectExpr(
                *key_exprs, *listing_exprs, *object_exprs
            )
        ),
        git_commits=materialize(
            estate.table("git_commits").withColumn("repo", F.lit("r" * 500))
        ),
    )


def test_repository_names_are_not_shuffled_with_each_file(spark, long_names):
    sheet_df = queries.git_source_code_sheet(spark, long_names)
    assert measure_shuffle_bytes(spark, sheet_df) < 500 * ITEM_COUNT
    assert tuple(
        sheet_df.agg(F.count("*"), F.sum("commit_count"), F.min("repo")).first()
    ) == (ITEM_COUNT, 1, "r" * 500)


def test_output_rows_are_clustered_by_branch(spark, long_names):
    branch_col = F.explode(F.lit(list("abcde")))
    tables = {
        name: long_names.table(name).withColumn("branch", branch_col)
        for name in ("git_items", "git_commits")
    }
    sheet_df = queries.git_source_code_sheet(spark, long_names.replace(**tables))
    assert sorted(
        name for name, _ in groupby(sheet_df.toArrow()["branch"].to_pylist())
    ) == list("abcde")


def test_column_profile_measures_full_names_without_shuffling_them(spark, long_names):
    profile_df = queries.sheet_column_profile(spark, long_names)
    assert measure_shuffle_bytes(spark, profile_df) < 500 * ITEM_COUNT
    max_lengths = {row.column_name: row.max_length for row in profile_df.collect()}
    assert (len(max_lengths), max_lengths["repo"], max_lengths["path"]) == (14, 500, 6)
