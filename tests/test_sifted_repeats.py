"""Tests for deduplication that avoids shuffling rows with unique keys."""

import pytest
from pyspark.sql import functions as F

from migration_lens import queries
from migration_lens.operators.dedup import sifted_first_row
from tests.rows import commit, assign_sequence_ids, sizes
from tests.support import to_multiset, make_df, session_settings, get_shuffle_row_counts
from tests.test_plans import NO_BROADCAST

FILE_COUNT = 2_000
OCCURRENCE_SCHEMA = "branch string, path string, place int"


@pytest.fixture
def overlapping_pages(estate_of):
    """Build an estate with many files, ten of which are duplicated on a later page with a larger blob."""
    branch_fields = {
        "collection": "C",
        "project": "P",
        "repo": "r",
        "branch": "main",
        "is_folder": False,
    }
    items = [
        {
            **branch_fields,
            "page": page,
            "ordinal": i,
            "path": f"/{i}",
            "object_id": object_id,
        }
        for page, count, object_id in [(0, FILE_COUNT, "small"), (1, 10, "large")]
        for i in range(count)
    ]
    other_tables = assign_sequence_ids(
        git_commits=[commit("c", "main", changed_paths=["/1"])],
        git_blobs=sizes(small=12, large=12345),
    )
    return estate_of(git_items=items, **other_tables)


@pytest.mark.parametrize("singles", [0, 500])
def test_dedup_keeps_first_row_per_key(spark, singles):
    # Hashing ignores nulls, so the first two keys collide.
    first_rows = [
        ("x", None, 0),
        (None, "x", 1),
        (None, None, 2),
        ("main", "/a", 3),
        ("main", "/b", 4),
    ]
    first_rows += [("dev", f"/{i}", 9) for i in range(singles)]
    duplicate_rows = [(None, None, 5), ("main", "/a", 6), ("main", "/b", 4)]
    df = make_df(spark, OCCURRENCE_SCHEMA, duplicate_rows + first_rows)
    assert to_multiset(
        sifted_first_row(df, ["branch", "path"], ["place"])
    ) == to_multiset(first_rows)


@pytest.mark.parametrize("count", [0, 3])
def test_dedup_keeps_all_rows_when_keys_are_unique(spark, count):
    rows = [("main", f"/{i}", i) for i in range(count)]
    assert to_multiset(
        sifted_first_row(
            make_df(spark, OCCURRENCE_SCHEMA, rows), ["branch", "path"], ["place"]
        )
    ) == to_multiset(rows)


def test_column_profile_shuffles_files_only_for_three_lookup_joins(
    spark, overlapping_pages
):
    with session_settings(spark, NO_BROADCAST):
        profile_df = queries.sheet_column_profile(spark, overlapping_pages)
        assert [
            row_count
            for row_count in get_shuffle_row_counts(profile_df)
            if row_count > FILE_COUNT // 10
        ] == [FILE_COUNT] * 3
    size_profile = {row.column_name: row for row in profile_df.collect()}["size_bytes"]
    assert (size_profile.number_like, size_profile.max_length) == (FILE_COUNT, 2)


def test_caller_supplied_items_are_evaluated_once(spark, overlapping_pages):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda path: call_count.add(1) or path, "string")
    items_df = overlapping_pages.table("git_items").withColumn(
        "path", counting_udf("path")
    )
    assert (
        len(
            queries.git_source_code_sheet(
                spark, overlapping_pages.replace(git_items=items_df)
            ).collect()
        )
        == FILE_COUNT
    )
    assert call_count.value == FILE_COUNT + 10
