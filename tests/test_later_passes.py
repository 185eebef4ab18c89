"""Tests for post-migration runs: reruns on a changed source, incremental sync, history attachment and deletes."""

import json

import pytest
from migration_lens.jobs import work_items
from tests.rows import (
    SOURCE,
    TARGET,
    areas,
    make_migrated_item,
    make_form_row,
    assign_sequence_ids,
    make_work_item,
    make_revision,
)
from tests.support import to_multiset, read_stored_table

MIGRATION_FORM_ROW = make_form_row("workitem_migration")
WORK_ITEM_URL_PREFIX = "https://h/C/P/_workitems/edit/"


def make_timestamp(day):
    return f"2024-01-{day:02d}T00:00:00Z"


def make_dated_revision(item_id, rev, day, work_item_type="Task", at=SOURCE, **fields):
    return {
        **make_revision(item_id, rev, work_item_type, **fields),
        **at,
        "changed_date": day and make_timestamp(day),
    }


@pytest.fixture
def estate_with(estate_of):
    def build_estate(items, revisions, **tables):
        return estate_of(
            **assign_sequence_ids(
                form_rows=[MIGRATION_FORM_ROW],
                work_items=items,
                work_item_revisions=revisions,
                **tables,
            )
        )

    return build_estate


STALE_ITEMS = [
    *[
        make_work_item(1, Title="one", Tags="new"),
        make_work_item(2, Title="two"),
        make_work_item(3, Title="three"),
    ],
    *[
        make_migrated_item(
            1, 11, rev=2, ChangedDate=make_timestamp(2), Title="stale", Reason="own"
        ),
        make_migrated_item(1, 12),
    ],
    *[
        make_migrated_item(2, 21, ChangedDate=make_timestamp(9)),
        make_work_item(30, at=TARGET, Title="native"),
    ],
]
STALE_REVISIONS = [
    *[
        make_dated_revision(1, 1, 1),
        make_dated_revision(1, 2, 3),
        make_dated_revision(1, 4, 4),
        make_dated_revision(1, 5, None),
        make_dated_revision(1, 6, 1, "Bug", Title="ône"),
    ],
    *[make_dated_revision(2, 1, 9), make_dated_revision(3, 1, 1, State="New")],
    *[
        make_dated_revision(11, 1, 1, at=TARGET),
        make_dated_revision(11, 3, 3, "Bug", at=TARGET),
        make_dated_revision(21, 1, 1, "Epic", at=TARGET),
    ]
    * 2,
]


def test_delete_job_resumes_after_interruption_and_is_idempotent(
    spark, estate_with, tmp_path
):
    other_project = {"collection": "T", "project": "Other"}
    estate = estate_with(
        [
            *[
                make_work_item(1, at=TARGET, rev=2, WorkItemType="Bug"),
                make_work_item(1, at=other_project, WorkItemType="Test Plan"),
            ],
            *[
                make_work_item(2, at=TARGET, WorkItemType="Test Plan"),
                make_work_item(3, at=TARGET),
                make_work_item(1, WorkItemType="Bug"),
            ],
        ],
        [
            *[make_dated_revision(1, 1, 1, at=other_project)] * 2,
            make_dated_revision(2, 1, 1, at=TARGET),
            make_dated_revision(9, 1, 1, at=TARGET),
            make_dated_revision(1, 1, 1),
        ],
        work_item_comments=[
            {**TARGET, "work_item_id": item_id} for item_id in (1, 1, 9)
        ],
    )
    expected = to_multiset(
        [
            ("T", "Q", 1, True, 1, 2, 0),
            ("T", "Q", 2, False, 0, 0, 2),
            ("T", "Q", 3, False, 0, 0, 1),
        ]
    )
    assert (
        to_multiset(work_items.work_item_delete_job(spark, estate, tmp_path))
        == expected
    )
    # Simulate a run that failed before the comment deletes were committed.
    (tmp_path / "work_item_comments" / "v000002" / "_SUCCESS").unlink()
    assert (
        to_multiset(work_items.work_item_delete_job(spark, estate, tmp_path))
        == expected
    )
    files_before_rerun = sorted(tmp_path.rglob("*"))
    work_items.work_item_delete_job(spark, estate, tmp_path)
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    assert to_multiset(
        read_stored_table(spark, tmp_path / "work_item_revisions").select(
            "collection", "id"
        )
    ) == to_multiset([("T", 2), ("T", 9), ("C", 1)])
    assert to_multiset(
        read_stored_table(spark, tmp_path / "work_item_comments").select("work_item_id")
    ) == to_multiset([(9,)])
