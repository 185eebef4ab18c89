"""Tests for source-to-target reconciliation of staged tables by column, by key and by full row."""

import json
import random
from collections import Counter, defaultdict

import pytest
from migration_lens.plans.reconciliation import staged_rows
from tests.support import to_multiset, make_df, get_shuffle_row_counts

SCHEMA = "recon_type string, table_name string, node_point string, repo string, path string, author string, size int"
COLUMN_INDEXES = {"path": 4, "author": 5, "size": 6}


def generate_random_rows():
    """Generate staged rows where the target is a copy of the source with some rows dropped, duplicated, added or changed."""
    rng, rows = random.Random(4), []

    def generate_values():
        return [
            rng.choice([None, "", *"abcdef"]),
            rng.choice([None, "", "x"]),
            rng.choice([None, 0, 1]),
        ]

    for table in (f"t{i}" for i in range(80) for _ in range(rng.randint(1, 4))):
        source = generate_values()
        other = generate_values()
        targets = rng.choice(
            [[source]] * 5
            + [
                [],
                [source, source],
                [source, other],
                [source[:1] + other[1:]],
                [source[:2] + other[2:]],
            ]
        )
        rows += [
            ("git", table, "Source", "old", *source),
            ("git", table, "Elsewhere", "old", *other),
        ]
        rows += [("git", table, "Target", "new", *target) for target in targets]
    return rows


def group_source_and_target(rows, key_func):
    groups = defaultdict(lambda: ([], []))
    for row in rows:
        if row[2] != "Elsewhere":
            groups[key_func(row)][row[2] == "Target"].append(row)
    return groups.items()


def values(rows, column):
    return Counter(
        row[COLUMN_INDEXES[column]]
        for row in rows
        if row[COLUMN_INDEXES[column]] is not None
    )


def test_column_reconciliation_matches_brute_force_comparison(spark):
    rows, expected = generate_random_rows(), []
    for table_key, sides in group_source_and_target(rows, lambda row: row[:2]):
        for column in COLUMN_INDEXES:
            source, target = (values(side_rows, column) for side_rows in sides)
            finding = (
                "source only"
                if not target
                else "target only" if not source else "different"
            )
            if any(totals := (source.total(), target.total())):
                expected.append(
                    (
                        *table_key,
                        column,
                        *totals,
                        "same" if source == target else finding,
                    )
                )
    assert len({row[-1] for row in expected}) == 4
    assert to_multiset(
        staged_rows.reconcile_columns(make_df(spark, SCHEMA, rows))
    ) == to_multiset(expected)


def test_key_differences_match_brute_force_comparison(spark):
    rows, expected = generate_random_rows(), []
    for key, (source, target) in group_source_and_target(
        rows, lambda row: (*row[:2], json.dumps(row[4:5]))
    ):
        changed_columns = [
            column
            for column in ("author", "size")
            if values(source, column) != values(target, column)
        ]
        if len(source) != len(target):
            finding = (
                "missing" if not target else "extra" if not source else "other count"
            )
            expected.append((*key, len(source), len(target), finding, None))
        elif changed_columns:
            expected.append(
                (*key, len(source), len(target), "changed", ", ".join(changed_columns))
            )
    assert len({row[-2] for row in expected}) == 4
    assert to_multiset(
        staged_rows.find_key_differences(make_df(spark, SCHEMA, rows), ["path"])
    ) == to_multiset(expected)


def test_skewed_tables_and_keys_are_partially_aggregated_before_shuffle(spark):
    staged_df = spark.range(40_000, numPartitions=4).selectExpr(
        "'git' recon_type",
        "'t' table_name",
        "IF(id % 2 = 0, 'Source', 'Target') node_point",
        "id % 5 path",
        "id size",
    )
    assert get_shuffle_row_counts(staged_rows.reconcile_columns(staged_df)) == [4]
    assert get_shuffle_row_counts(
        staged_rows.find_key_differences(staged_df, ["path"])
    ) == [4 * 5]
