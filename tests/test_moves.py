"""Tests for migrating work items with their history, links, attachments and nodes. All user names are fictional."""

from dataclasses import replace

import pytest
from migration_lens.jobs import work_items
from tests.rows import (
    SOURCE,
    make_attachment_url,
    areas,
    make_attachment_relation,
    make_migrated_item,
    make_form_row,
    assign_sequence_ids,
    make_work_item,
    make_link,
    make_page,
    make_revision,
    make_upload,
)
from tests.support import collect_records

MIGRATION_FORM_ROW = make_form_row("workitem_migration")


def make_cutover_tables(*target_areas):
    unmarked_project = {"collection": "T", "project": "Unmarked"}
    return assign_sequence_ids(
        form_rows=[
            MIGRATION_FORM_ROW,
            make_form_row(
                "workitem_migration", project_name="O", target_project="Unmarked"
            ),
        ],
        api_pages=[
            areas(*target_areas),
            make_page(
                "workitem_types", {"name": "Bug", "fields": []}, at=unmarked_project
            ),
        ],
        work_items=[
            make_work_item(
                1,
                *[
                    make_link(2),
                    make_link(3),
                    make_link(3),
                    make_link(4),
                    make_link(5),
                    make_attachment_relation("a"),
                    make_attachment_relation("big", 480_000_001),
                ],
                WorkItemType="Bug",
                AreaPath=r"P\here",
                Description=f"{make_attachment_url('a')} {make_attachment_url('unsent')}",
            ),
            make_work_item(2, make_link(1), WorkItemType="Bug", AreaPath=r"P\later"),
            make_work_item(3, WorkItemType="Bug", AreaPath=r"P\never"),
            make_work_item(4, WorkItemType="Bug", ClosedDate="closed"),
            make_work_item(
                5,
                WorkItemType="Bug",
                AreaPath=r"O\never",
                at={"collection": "C", "project": "O"},
            ),
            make_migrated_item(3, 13),
        ],
        work_item_revisions=[
            make_revision(1, 1, AreaPath=r"P\later"),
            *[make_revision(1, 2, AreaPath=r"P\here")] * 2,
        ],
        work_item_comments=[
            {
                **SOURCE,
                "work_item_id": 1,
                "text": f"<img src='{make_attachment_url('A')}?name=x'>",
            }
        ],
        attachment_uploads=[make_upload("a", "new-a")],
    )


@pytest.fixture
def with_history(estate_of):
    early_revision = make_revision(
        1,
        2,
        "Task",
        Title="té",
        AreaPath=r"P\Legacy\a\b",
        AssignedTo='{"displayName": "Zoë"}',
    )
    return estate_of(
        **assign_sequence_ids(
            form_rows=[
                MIGRATION_FORM_ROW,
                make_form_row("user_map", source_user="Zoë", target_user="Zoë Å"),
            ],
            work_items=[
                make_work_item(1),
                make_work_item(2),
                make_work_item(3),
                make_migrated_item(3, 13),
            ],
            work_item_revisions=[
                make_revision(
                    1,
                    7,
                    "User Story",
                    State="Closed",
                    IterationPath=r"P\R\Sprint 2",
                    ChangedBy="Ké",
                ),
                *[early_revision] * 2,
                make_revision(3, 1),
            ],
        )
    )


def test_attachment_urls_are_rewritten_in_linear_time(spark, estate_of):
    noise = "http://" * 150_000 + " ahh" * 100_000
    tables = assign_sequence_ids(
        form_rows=[MIGRATION_FORM_ROW],
        work_items=[
            make_work_item(
                1,
                Description=f"{noise} {make_attachment_url('a')}{make_attachment_url('-')}",
            )
        ],
        attachment_uploads=[make_upload("ahttps", "$1")],
    )
    (row,) = collect_records(
        work_items.attachment_link_repair(spark, estate_of(**tables))
    )
    assert (
        row["repaired_text"]
        == f"{noise} https://h/T/Q/_apis/wit/attachments/$1://h/C/_apis/wit/attachments/-"
    )
