"""Tests for the physical plan properties that determine whether queries scale to a large estate."""

import re

import pytest

from migration_lens import queries
from migration_lens.cli import COMMANDS
from migration_lens.scratch import materialize
from tests.rows import commit, assign_sequence_ids, sizes
from tests.support import get_executed_plan, session_settings, get_shuffle_row_counts

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
QUERIES = [
    name
    for name, function in COMMANDS.items()
    if function.__module__ == queries.__name__
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_cartesian_products_forced_broadcasts_and_single_partitions(
    spark, odd_estate, name
):
    with session_settings(spark, NO_BROADCAST):
        plan = get_physical_plan(COMMANDS[name](spark, odd_estate))
    # Only Bloom filter words may be broadcast, because their count is bounded.
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoop|BroadcastHashJoin (?!.*\[_word#)|BatchEvalPython",
        plan,
    )
    full_group_windows = [
        window
        for window in re.findall(r"Window \[.*\n.*", plan)
        if "_block" not in window
    ]
    assert all("WindowGroupLimit" in window for window in full_group_windows)
    # Only the one-row partial results of a global aggregate may be shuffled to a single partition.
    assert not re.search(
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])", plan
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("git_commits_sheet", ["changed_paths", "parents"]),
        ("tfvc_files_sheet", ["content"]),
        ("run_summary_sheet", ["body"]),
        ("work_item_id_batches", ["fields", "relations"]),
    ],
)
def test_unused_large_columns_are_pruned(spark, odd_estate, name, unread):
    scanned_columns = ",".join(
        re.findall(
            r"FileScan parquet \[(.*?)\]",
            get_physical_plan(COMMANDS[name](spark, odd_estate)),
        )
    )
    assert "collection#" in scanned_columns
    assert not [column for column in unread if f"{column}#" in scanned_columns]


def test_resource_filter_is_pushed_down_and_pages_are_parsed_once(spark, odd_estate):
    plan = get_physical_plan(queries.tfvc_shelvesets_sheet(spark, odd_estate))
    assert "EqualTo(resource,shelvesets)" in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "exchanges", "scans"),
    [
        ("git_source_code_sheet", 11, {"git_items": 1}),
        ("tfvc_files_sheet", 15, {"api_pages": 0, "tfvc_items": 1}),
    ],
)
def test_large_tables_have_no_redundant_scans_or_shuffles(
    spark, odd_estate, name, exchanges, scans
):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_physical_plan(COMMANDS[name](spark, odd_estate))
    assert plan.count(" Exchange ") <= exchanges
    assert {table: plan.count(f"/{table}.parquet") for table in scans} == scans


def test_skewed_path_is_deduplicated_before_shuffle_and_split_across_tasks(
    spark, estate_of
):
    location_exprs = (
        "'C' AS collection",
        "'P' AS project",
        "'r' AS repo",
        "0 AS page",
        "int(id) AS ordinal",
    )
    object_exprs = (
        "sha1(string(id)) AS object_id",
        "'blob' AS git_object_type",
        "false AS is_folder",
    )
    # Each file in a branch was ingested ten times, and every third file has the same path.
    path_exprs = (
        "string(id DIV 30) AS branch",
        "IF(id DIV 10 % 3 = 0, '/hot', concat('/', id DIV 10)) AS path",
    )
    items_df = materialize(
        spark.range(240_000, numPartitions=8).selectExpr(
            *location_exprs, *path_exprs, *object_exprs
        )
    )
    commits = [commit("c", str(branch), changed_paths=["/hot"]) for branch in range(20)]
    estate = estate_of(
        **assign_sequence_ids(git_commits=commits, git_blobs=sizes(a=1))
    ).replace(git_items=items_df)
    size_conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    small_partition_conf = {
        f"spark.sql.adaptive.{name}": "20k"
        for name in (*size_conf_keys, "coalescePartitions.minPartitionSize")
    }
    with session_settings(
        spark,
        {**NO_BROADCAST, **small_partition_conf, "spark.sql.shuffle.partitions": "32"},
    ):
        sheet_df = queries.git_source_code_sheet(spark, estate)
        assert max(get_shuffle_row_counts(sheet_df)) == 24_000
        assert re.search(
            r"Join\(skew=true\) \[_key_hash#\d+, [^\]]*path#",
            get_executed_plan(sheet_df),
        )
