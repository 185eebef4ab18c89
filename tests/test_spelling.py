"""Tests that fuzzy matching limits shuffle volume without missing matches. All names are synthetic."""

import random
from string import ascii_letters, ascii_lowercase

import pytest

from migration_lens.operators.spelling import SHORT_NAME_LENGTH, find_fuzzy_matches
from tests.support import (
    to_multiset,
    edit_distance,
    make_df,
    session_settings,
    get_shuffle_row_counts,
)


def search(spark, names, candidates):
    names_df = make_df(spark, "key int, name string", names)
    candidates_df = make_df(spark, "key int, candidate string", candidates)
    return find_fuzzy_matches(names_df, candidates_df, ["key"])


def generate_edits(text, step):
    positions = range(0, len(text) + 1, step)
    return {
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos in positions
        for inserted in ("", "😀")
        for num_deleted in (0, 1)
    }


def test_matches_up_to_two_edits_at_any_position(spark):
    step_by_length = {**dict.fromkeys(range(12), 1), SHORT_NAME_LENGTH + 2: 7}
    pairs = {
        (edited_twice, ascii_letters[:length])
        for length, step in step_by_length.items()
        for edited_once in generate_edits(ascii_letters[:length], step)
        for edited_twice in generate_edits(edited_once, step)
    }
    # Give each pair its own join key so that segments from other names cannot mask a missed match.
    rows = [
        (key, name, candidate, edit_distance(name, candidate))
        for key, (name, candidate) in enumerate(pairs)
    ]
    assert to_multiset(
        search(spark, [row[:2] for row in rows], [(row[0], row[2]) for row in rows])
    ) == to_multiset(rows)


def test_nulls_never_match_and_duplicates_match_once(spark):
    edge_cases = [(None, "Ann"), (1, None), (1, "")]
    names = [*edge_cases, (1, "ANNE"), (2, "İİİa"), (3, "Ann")]
    candidates = [*edge_cases, (1, "Ann"), (2, "İİİb".lower())]
    expected = [(1, "", "", 0), (1, "ANNE", "Ann", 1), (2, "İİİa", "İİİb".lower(), 1)]
    assert to_multiset(search(spark, names * 2, candidates * 2)) == to_multiset(
        expected
    )
    assert (
        search(spark, [], candidates).isEmpty() and search(spark, names, []).isEmpty()
    )


@pytest.mark.parametrize(("common", "rows_per_candidate"), [("", 3), ("service ", 211)])
def test_shuffle_rows_per_candidate_are_bounded_by_segment_or_variant_count(
    spark, common, rows_per_candidate
):
    rng = random.Random(5)
    candidates = [
        (1, common + "".join(rng.choices(ascii_lowercase, k=20 - len(common))))
        for _ in range(1000)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = search(
            spark, [(1, name[:-1]) for _, name in candidates[:5]], candidates
        )
        assert max(get_shuffle_row_counts(matches_df)) <= rows_per_candidate * len(
            candidates
        )
        assert to_multiset(matches_df) == to_multiset(
            (1, name[:-1], name, 1) for _, name in candidates[:5]
        )
