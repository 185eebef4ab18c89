"""Tests for matching changed paths to migration pairs at a cost independent of other projects' names."""

from migration_lens.plans.tfvc import replay
from tests.rows import make_tfvc_change, make_form_row, assign_sequence_ids
from tests.support import to_multiset, session_settings, get_shuffle_row_counts


def test_path_is_looked_up_once_regardless_of_project_name_lengths(spark, estate_of):
    form_rows = [
        make_form_row("tfvc_migration", project_name=name)
        for name in ("P", *["q" * length for length in range(2, 12)])
    ]
    changes = [
        make_tfvc_change(n, f"$/P/src/module/file{n % 300}", b"x") for n in range(900)
    ]
    estate = estate_of(**assign_sequence_ids(form_rows=form_rows), tfvc_changes=changes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths_df = replay.aggregate_changes_by_path(estate).select(
            "relative_path", "changeset_id"
        )
        assert max(get_shuffle_row_counts(paths_df)) == 300
    assert to_multiset(paths_df) == to_multiset(
        (f"src/module/file{n % 300}", n) for n in range(600, 900)
    )


def test_edge_case_paths_match_every_project_by_folder_prefix(estate_of):
    tables = assign_sequence_ids(
        form_rows=[
            make_form_row("tfvc_migration", project_name=name)
            for name in ("P", "P", "P😀", "P/su")
        ]
    )
    paths = [
        "$/P/a",
        "$/P//a",
        "$/P😀/b",
        "$/P/sub/c",
        "$/P/su/d",
        "$/Pe",
        "$/P",
        "$/p/f",
        "$/",
        "P/g",
        "",
        None,
    ]
    changes = [make_tfvc_change(n, path, b"") for n, path in enumerate(paths)]
    changes += [
        make_tfvc_change(20, "$/P/e", change_type="delete"),
        make_tfvc_change(21, "$/P/h", b"", collection=None),
    ]
    estate = estate_of(**tables, tfvc_changes=changes * 2)
    columns = ["project", "relative_path", "version", "changeset_id"]
    folder_matches = [
        ("P", "a", None, 1),
        ("P", "sub/c", None, 3),
        ("P", "su/d", None, 4),
        ("P😀", "b", None, 2),
        ("P/su", "d", None, 4),
    ]
    prefix_only_matches = [
        ("P", "😀/b", None, 2),
        ("P/su", "b/c", None, 3),
        ("P", "e", 20, 5),
    ]
    assert to_multiset(
        replay.aggregate_changes_by_path(estate).select(columns)
    ) == to_multiset(folder_matches + prefix_only_matches)
    assert to_multiset(
        replay.aggregate_changes_by_path(estate, boundary=True).select(columns)
    ) == to_multiset([*folder_matches, ("P", "e", 20, None)])
    assert replay.aggregate_changes_by_path(estate_of(**tables)).isEmpty()
