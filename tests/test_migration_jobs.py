"""Tests for the output and idempotency of the migration jobs."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from migration_lens import Estate
from migration_lens.jobs import git, tfvc, validation, work_items
from migration_lens.plans.git import mirror
from migration_lens.plans.tfvc import replay
from tests.rows import make_tfvc_change, make_work_item
from tests.support import (
    to_multiset,
    run_sql_definition,
    collect_records,
    get_shuffle_row_counts,
    read_stored_table,
)

MIGRATION_FORM_ROW = {
    "row_id": 1,
    "server_url": "https://h/C",
    "project_name": "P",
    "target_url": "https://h/T",
}


def test_git_mirror_matches_source_refs_and_is_idempotent(spark, odd_estate, tmp_path):
    changes_df = git.git_mirror_job(spark, odd_estate, tmp_path)
    mirrored_df = read_stored_table(spark, tmp_path / "target_refs")
    assert to_multiset(
        mirror.apply_ref_changes(mirrored_df, changes_df)
    ) == to_multiset(mirrored_df)
    source_repos = {row[:3] for row in to_multiset(changes_df)}
    refs = run_sql_definition(odd_estate, "seen_refs").select(
        ["collection", "project", "repo", "name", "object_id"]
    )
    assert to_multiset(
        row for row in to_multiset(mirrored_df).elements() if row[:3] in source_repos
    ) == to_multiset(ref for ref in to_multiset(refs) if ref[:3] in source_repos)


def test_tfvc_migration_rerun_starts_from_clean_snapshot(spark, estate_of, tmp_path):
    form_rows = [{**MIGRATION_FORM_ROW, "form": "tfvc_migration"}]
    changes = [
        make_tfvc_change(1, "$/P/gone", b"1"),
        make_tfvc_change(2, "$/P/kept", b"2"),
        make_tfvc_change(3, "$/P2/near", b"3"),
    ]
    assert (
        tfvc.tfvc_migration_job(
            spark, estate_of(form_rows=form_rows, tfvc_changes=changes), tmp_path
        ).count()
        == 3
    )
    updated_estate = estate_of(
        form_rows=form_rows,
        tfvc_changes=[*changes, make_tfvc_change(4, "$/P/gone", change_type="delete")],
    )
    tfvc.tfvc_migration_job(spark, updated_estate, tmp_path, boundary=True)
    assert to_multiset(
        read_stored_table(spark, tmp_path / "snapshot").select(
            "relative_path", "content"
        )
    ) == to_multiset([("kept", b"2")])
    assert (
        read_stored_table(
            spark, tmp_path / "manifest", collection="C", project="P"
        ).count()
        == 1
    )


def test_large_manifest_is_split_into_size_limited_requests(
    spark, odd_estate, tmp_path
):
    totals_df = tfvc.tfvc_manifest_json(spark, odd_estate, tmp_path, request_bytes=2000)
    assert to_multiset(totals_df) == to_multiset(
        run_sql_definition(odd_estate, "tfvc_manifest_json")
    )
    assert to_multiset(
        read_stored_table(spark, tmp_path / "skipped_deletes")
    ) == to_multiset(run_sql_definition(odd_estate, "tfvc_skipped_deletes"))
    requests = [
        json.loads(line)
        for path in tmp_path.glob("requests/v*/*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert len(requests) > 2 * totals_df.count()
    for request in requests:
        assert request.keys() == {"changes", "comment"}
        assert len(request["changes"]) <= 8
        for change in request["changes"]:
            nested_keys = {
                name: sorted(value)
                for name, value in change.items()
                if name != "changeType"
            }
            if change["changeType"] == "delete":
                assert nested_keys == {"item": ["path", "version"]}
            else:
                assert nested_keys == {
                    "item": ["contentMetadata", "path"],
                    "newContent": ["content", "contentType"],
                }


def test_large_file_round_trips_through_request_json(spark, estate_of):
    estate = estate_of(
        form_rows=[{**MIGRATION_FORM_ROW, "form": "tfvc_migration"}],
        tfvc_changes=[make_tfvc_change(1, "$/P/a", bytes(16_200_000))],
    )
    assert to_multiset(
        tfvc.tfvc_manifest_json(spark, estate).select("adds", "content_chars")
    ) == to_multiset([(1, 21_600_000)])


def test_each_task_shuffles_only_latest_content_per_path(spark):
    changes_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'C' AS collection",
        "string(id % 5) AS path",
        "id AS changeset_id",
        "0 AS ordinal",
        "binary(string(id)) AS content",
    )
    latest_df = replay.get_latest_contents(changes_df, F.asc("ordinal"))
    assert get_shuffle_row_counts(latest_df) == [4 * 5]
    assert to_multiset(latest_df) == to_multiset(
        ("C", str(n % 5), str(n).encode()) for n in range(3995, 4000)
    )


def test_invalid_file_paths_are_quarantined(spark, odd_estate, tmp_path):
    exported_count = tfvc.tfvc_file_tree_scan(spark, odd_estate, tmp_path).count()
    tree_dir = tmp_path / "tree" / "v000001"
    assert exported_count == sum(
        path.is_file() for path in (tree_dir / "files").rglob("*")
    )
    assert (tree_dir / "_SUCCESS").exists() and not list(
        (tree_dir / "_incoming").iterdir()
    )
    reason_counts = Counter(
        row["obstacle"]
        for row in collect_records(read_stored_table(spark, tmp_path / "set_aside"))
    )
    assert reason_counts.keys() == {
        "control character",
        "unsafe name",
        "name too long",
        "also a folder",
    }
    assert (
        exported_count + reason_counts.total()
        == run_sql_definition(odd_estate, "tfvc_migration_job").num_rows
    )


def test_snapshot_as_of_earlier_changeset(spark, estate_of, tmp_path):
    changes = [
        make_tfvc_change(1, "$/P/a", b"old"),
        make_tfvc_change(2, "$/P/a", b"new"),
        make_tfvc_change(3, "$/P", change_type="delete"),
    ]
    tfvc.tfvc_snapshot_latest(spark, estate_of(tfvc_changes=changes), tmp_path, as_of=1)
    assert to_multiset(
        read_stored_table(spark, tmp_path / "snapshot").select("path", "content")
    ) == to_multiset([("$/P/a", b"old")])


def test_link_migration_rerun_creates_no_duplicates(spark, sample_estate, tmp_path):
    work_items.link_migration(spark, sample_estate, tmp_path)
    plan_df = work_items.link_migration(spark, sample_estate, tmp_path)
    links_df = read_stored_table(spark, tmp_path / "target_links")
    assert set(to_multiset(links_df).values()) == {1}
    key_columns = ["target_id", "rel", "target_linked_id"]
    assert (
        to_multiset([])
        != to_multiset(plan_df.filter("status = 'create'").select(key_columns))
        <= to_multiset(links_df.select(key_columns))
    )


def test_bulk_update_changes_only_target_fields_and_is_idempotent(
    spark, odd_estate, tmp_path
):
    updated_rows = to_multiset(
        work_items.work_item_bulk_update_job(spark, odd_estate, tmp_path)
    )
    assert (
        to_multiset(work_items.work_item_bulk_update_job(spark, odd_estate, tmp_path))
        == updated_rows
    )
    updated_keys = {row[:2] for row in updated_rows}
    after = {
        (row["collection"], row["id"]): row
        for row in collect_records(read_stored_table(spark, tmp_path / "current_items"))
    }
    before = {
        (row["collection"], row["id"]): row
        for row in run_sql_definition(odd_estate, "current_items").to_pylist()
    }
    assert after.keys() == before.keys()
    for key, old_row in before.items():
        changed_fields = {
            name.rpartition(".")[2]
            for name, _ in set(old_row["fields"]) ^ set(after[key]["fields"])
        }
        assert changed_fields <= (
            {"State", "StackRank", "StoryPoints", "Tags"}
            if key in updated_keys
            else set()
        )
        assert (after[key]["rev"], after[key]["relations"]) == (
            old_row["rev"] + (key in updated_keys),
            old_row["relations"],
        )


def test_reflected_id_reset_selects_no_items_on_rerun(spark, odd_estate, tmp_path):
    assert work_items.reflected_id_reset_job(spark, odd_estate, tmp_path).count() > 0
    assert work_items.reflected_id_reset_job(
        spark, odd_estate, tmp_path, what_if=True
    ).isEmpty()
    reset_estate = Estate(
        spark, work_items=read_stored_table(spark, tmp_path / "current_items")
    )
    assert work_items.reflected_id_reset_job(
        spark, reset_estate, what_if=True
    ).isEmpty()


def test_new_server_revision_wins_over_local_edit_with_same_rev(
    spark, estate_of, tmp_path
):
    first_revision = make_work_item(1, WorkItemType="Bug", Title="old", Marker="first")
    work_items.reflected_id_reset_job(
        spark, estate_of(work_items=[first_revision]), tmp_path
    )
    second_revision = make_work_item(
        1, rev=2, WorkItemType="Bug", Title="new", Marker="second"
    )
    reset_df = work_items.reflected_id_reset_job(
        spark, estate_of(work_items=[first_revision, second_revision]), tmp_path
    )
    assert to_multiset(reset_df.select("old_reflected_id")) == to_multiset(
        [("second",)]
    )
    assert to_multiset(
        read_stored_table(spark, tmp_path / "current_items").selectExpr(
            "rev", "fields['System.Title']"
        )
    ) == to_multiset([(3, "new")])


@pytest.mark.parametrize(
    "job", [work_items.work_item_bulk_update_job, work_items.reflected_id_reset_job]
)
def test_dry_run_returns_result_without_writing(spark, odd_estate, tmp_path, job):
    assert to_multiset(job(spark, odd_estate, tmp_path, what_if=True)) == to_multiset(
        run_sql_definition(odd_estate, job.__name__)
    )
    assert list(tmp_path.iterdir()) == []


def test_writes_one_row_per_unmapped_user(spark, odd_estate, tmp_path):
    users = collect_records(work_items.user_map(spark, odd_estate, tmp_path))
    unmapped_counts = Counter(row["source_user"] for row in users if not row["mapped"])
    assert to_multiset(
        read_stored_table(spark, tmp_path / "unmapped_users")
    ) == to_multiset(unmapped_counts.items())


def test_attachments_are_accepted_or_quarantined(spark, odd_estate, tmp_path):
    status_counts = to_multiset(
        validation.validate_attachments(spark, odd_estate, tmp_path).select("status")
    )
    assert read_stored_table(spark, tmp_path / "accepted").count() == status_counts.pop(
        ("ok",)
    )
    assert (
        to_multiset(read_stored_table(spark, tmp_path / "quarantined").select("reason"))
        == status_counts
    )
