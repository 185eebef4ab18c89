"""Tests for reconciling the revision histories of source work items and their migrated copies."""

import json

import pytest

from migration_lens import queries
from migration_lens.operators import sequence
from tests.rows import (
    SOURCE,
    TARGET,
    make_migrated_item,
    make_form_row,
    assign_sequence_ids,
    make_work_item,
    make_revision,
)
from tests.support import to_multiset

MIGRATION_FORM_ROW = make_form_row("workitem_migration")


def make_revision_history(item_id, *days, at=SOURCE, **fields):
    """Build one revision per day of January 2024. Non-integer values are used as the changed date as is."""
    dates = [
        f"2024-01-{day:02d}T00:00:00Z" if isinstance(day, int) else day for day in days
    ]
    return [
        {
            **make_revision(item_id, rev, "Task", **fields),
            **at,
            "changed_date": changed_date,
        }
        for rev, changed_date in enumerate(dates, 1)
    ]


@pytest.fixture
def with_copies(estate_of):
    """Return a factory for estates where each source item with revisions has a migrated copy with ID + 100."""

    def build_estate(*revisions):
        source_ids = {
            row["id"] for row in revisions if row["collection"] == SOURCE["collection"]
        }
        items = [
            row
            for item_id in source_ids
            for row in (
                make_work_item(item_id),
                make_migrated_item(item_id, item_id + 100),
            )
        ]
        return estate_of(
            **assign_sequence_ids(
                form_rows=[MIGRATION_FORM_ROW],
                work_items=items,
                work_item_revisions=revisions,
            )
        )

    return build_estate


def test_max_revisions_exempts_only_revisions_followed_by_enough_migrated_ones(
    spark, with_copies, monkeypatch
):
    # Use a block size of two so that revisions with the same date are numbered across multiple blocks.
    monkeypatch.setattr(sequence, "BLOCK_BITS", 1)
    estate = with_copies(
        *make_revision_history(1, 7, 7, 7, 7, 7)
        + make_revision_history(101, 7, 7, 7, at=TARGET),
        *make_revision_history(2, 1, "soon", None)
        + make_revision_history(102, None, 9, at=TARGET),
        *make_revision_history(3, 1, "soon")
        + make_revision_history(103, "soon", at=TARGET),
    )
    reconciled_df = queries.reconcile_work_item_revisions(
        spark, estate, {"max_revisions": 2}
    )
    assert to_multiset(
        reconciled_df.select("id", "source_rev", "target_rev", "fate")
    ) == to_multiset(
        [
            *[(1, rev, None, "left_out") for rev in (1, 2)],
            *[(1, rev, rev - 2, "same") for rev in (3, 4, 5)],
            *[(2, rev, None, "missing") for rev in (1, 2)],
            (2, 3, 1, "same"),
            (2, None, 2, "extra"),
            # An incremental run picks up all revisions when the migrated copy has no parseable date.
            (3, 1, None, "pending"),
            (3, 2, 1, "same"),
        ]
    )
