"""Tests that compare queries on small estates with hand-computed results. All people are fictional."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from migration_lens.cli import COMMANDS
from tests.rows import (
    SOURCE,
    TARGET,
    areas,
    make_attachment_relation,
    make_blob,
    make_tfvc_change,
    commit,
    make_migrated_item,
    make_form_row,
    assign_sequence_ids,
    make_work_item,
    make_page_from_names,
    make_page,
    make_revision,
    sizes,
    make_tag,
    make_tfvc_item,
)
from tests.support import to_multiset, write_estate

P = ("C", "P")
R = ("C", "P", "r")
MAIN = ("C", "P", "r", "main")
OTHER_PROJECT = {"collection": "C", "project": "O"}
JANUARY = "2024-01-02T03:04:05.5Z"
MARCH = "2024-03-01T00:00:00Z"
GIT, TFVC, ITEMS = (
    [make_form_row(f"{kind}_migration")] for kind in ("git", "tfvc", "workitem")
)
COMMON_FIELD_PREFIX = "Microsoft.VSTS.Common."
PARENT_LINK_TYPE = "Hierarchy-Reverse"
TFVC_BRANCH_TABLES = {
    "api_pages": [
        make_page(
            "tfvc_branches",
            {"path": "$/P/Main"},
            {"path": "$/P/Main/Sub"},
            {"path": "$/P/Idle?"},
        )
    ],
    "tfvc_items": [
        make_tfvc_item("$/P", 0),
        make_tfvc_item("$/P/Main/Sub/a"),
        make_tfvc_item("$/P/Main2/b"),
        make_tfvc_item("$/P", 9),
    ],
}
CASES = {}


def register_case(name, expected, **tables):
    CASES[name] = assign_sequence_ids(**tables), expected


register_case(
    "form_validation",
    [
        (1, "git_scope", "accepted", [], "https://h/C", "a  b", None, None, None, None),
        (
            2,
            "tfvc_migration",
            "rejected",
            ["project_name", "target_url"],
            "h",
            None,
            None,
            None,
            None,
            None,
        ),
        (3, " git_scope", "unknown form", [], None, None, None, None, None, None),
    ],
    form_rows=[
        {
            "form": "git_scope",
            "server_url": "\xa0https://h/C//\n",
            "project_name": " a  b ",
        },
        {
            "form": "tfvc_migration",
            "server_url": "h",
            "project_name": "\t",
            "target_url": "/",
        },
        {"form": " git_scope"},
    ],
)
register_case(
    "project_scope",
    [
        ("tfvc_scope", "C", "p", "P", 1),
        ("tfvc_scope", "C", "O", "O", 2),
        ("workitem_scope", "C", "gone", None, 3),
    ],
    form_rows=[
        make_form_row("tfvc_scope", project_name="p"),
        make_form_row("tfvc_scope", project_name=None),
        make_form_row("workitem_scope", project_name="gone"),
    ],
    api_pages=[make_page_from_names("projects", "P", "O", "o", "")],
)
register_case(
    "migration_pairs",
    [
        (1, "git_migration", *R, "T", "Q", "r", 2, True, False),
        (3, "tfvc_migration", *P, None, "T", "Q", None, 1, False, True),
        (4, "tfvc_migration", "C", "Q", None, "T", "Q", None, 1, False, True),
    ],
    form_rows=[
        *GIT,
        make_form_row("git_migration", target_repo="other"),
        *TFVC,
        make_form_row("tfvc_migration", project_name="Q", target_project=""),
    ],
)
register_case(
    "migration_preflight_job",
    [
        (1, "T", "Q", "Scrum-custom-template", "migrate", "exists", None),
        (2, "T", "O", "Own", "exists", "create", "own there"),
        (3, "T", "Q", None, "skip", "skip", None),
        (4, "T", "O", "Scrum-custom-template", "exists", "exists", None),
    ],
    form_rows=[
        *ITEMS,
        make_form_row("workitem_migration", project_name="O", target_project=None),
        make_form_row("workitem_migration", project_name="gone"),
        make_form_row("workitem_migration", target_project="O"),
    ],
    api_pages=[
        make_page_from_names("projects", "P", "O"),
        make_page("properties", {"name": "System.ProcessTemplateType", "value": "t1"}),
        make_page(
            "properties",
            {"name": "System.ProcessTemplateType", "value": "t2"},
            at=OTHER_PROJECT,
        ),
        make_page(
            "processes",
            {"typeId": "t1", "name": "Scrum"},
            {"typeId": "t2", "name": "Own"},
        ),
        make_page("processes", {"typeId": "own there", "name": "Own"}, at=TARGET),
        make_page_from_names("projects", "Q", at=TARGET),
    ],
)
register_case(
    "fetch_time_model",
    [("users", 3, 11.0, 10.0, 2**0.5), ("nodes", 2, 5.0, 0.0, 1.0)],
    api_pages=[
        *[
            make_page("users", body="é" * size, elapsed_ms=ms)
            for size, ms in [(0, 10), (1000, 23), (2000, 30)]
        ],
        *[make_page("nodes", elapsed_ms=ms) for ms in (4, 6, None)],
        make_page("nodes", elapsed_ms=900, status=500),
    ],
)
register_case(
    "listing_gap_audit",
    [("git_items", *MAIN, 3, 3, 1), ("tfvc_items", *P, None, None, 1, 0, None)],
    git_items=[make_blob("/a", "x", page=page) for page in (0, 2, 5, 5)],
    tfvc_items=[make_tfvc_item("$/P")],
)
register_case(
    "git_tags_sheet",
    [
        (
            *R,
            "refs/tags/v1",
            "v1",
            "tag v1",
            "note",
            "c1",
            "about c1",
            "Bo",
            "2024-01-02 03:04:05.5",
        )
    ],
    git_refs=[
        make_tag("v1", "c1", JANUARY),
        make_tag("light", "c1"),
        make_tag("lost", "c9", JANUARY),
        make_tag("v1", "c1", MARCH),
    ],
    git_commits=[commit("c1"), commit("c1", "dev", comment="clipped")],
)
register_case(
    "git_all_commits_sheet",
    [
        (*R, "c1", "Ada", "about c1", MARCH, "refs/tags/light"),
        (*R, "c2", "Ada", "about c2", None, "not tagged"),
    ],
    git_refs=[
        make_tag("v1", "c1", JANUARY),
        make_tag("light", "c1"),
        make_tag("light", "c2"),
    ],
    git_commits=[
        commit("c1", date=MARCH),
        commit("c1", "dev"),
        commit("c2", None),
        commit(""),
    ],
)
register_case(
    "git_commit_first_release",
    [
        (*R, "c4", None, None),
        (*R, "c3", "refs/tags/a", datetime(2024, 3, 1)),
        *[
            (*R, commit_id, "refs/tags/b", datetime(2024, 1, 2, 3, 4, 5, 500_000))
            for commit_id in ("c2", "c1")
        ],
    ],
    git_refs=[
        make_tag("a", "c3", MARCH),
        make_tag("c", "c2", JANUARY),
        make_tag("b", "c2", JANUARY),
        make_tag("light", "c4"),
    ],
    git_commits=[
        commit("c4", parents=["c3"]),
        commit("c3", parents=["c1", "unknown"]),
        commit("c2", parents=["c1"]),
        commit("c1", parents=["c2", None]),
    ],
)
register_case(
    "git_file_last_change",
    [(*MAIN, "/a", "c2", "Ada", JANUARY, 2), (*MAIN, "/b", None, None, None, 0)],
    git_items=[
        make_blob("/a", "x"),
        make_blob("/b", "y"),
        make_blob("/", "z", git_object_type="tree"),
    ],
    git_commits=[
        commit("c2", date=JANUARY, changed_paths=["/a", "/a"]),
        commit("c1", date=MARCH, changed_paths=["/a"]),
        commit("c3", "dev", changed_paths=["/b"]),
    ],
)
register_case(
    "git_largest_files",
    [
        (*R, 1, "big", 50, "/a", 2),
        *[(*R, n + 2, f"o{n}", 7, f"/{n}", 1) for n in range(9)],
    ],
    git_items=[
        make_blob("/b", "big"),
        make_blob("/a", "big", "dev"),
        make_blob("/c", "lost"),
        *[make_blob(f"/{n}", f"o{n}") for n in range(10)],
    ],
    git_blobs=sizes(big=50, **{f"o{n}": 7 for n in range(10)}) * 2,
)
register_case(
    "git_folder_sizes",
    [(*MAIN, "/", 4, 17, 7), (*MAIN, "/a", 3, 10, 5), (*MAIN, "/a/b", 2, 5, 5)],
    git_items=[
        make_blob("/top", "y"),
        make_blob("/a/one", "x"),
        make_blob("/a/b/same", "x"),
        make_blob("/a/b/lost", "z"),
    ],
    git_blobs=sizes(x=5, y=7),
)
register_case(
    "git_branch_divergence",
    [
        (*MAIN, "main", 0, 0, True, datetime(2024, 3, 1)),
        (*R, "dev", "main", 1, 1, False, None),
        (*R, "old", "main", 0, 1, True, None),
    ],
    api_pages=[
        make_page(
            "repositories",
            {"name": "r", "defaultBranch": "refs/heads/main"},
            {"name": "s"},
        )
    ],
    git_commits=[
        commit("c2", date=MARCH),
        *[commit("c1", branch) for branch in ("main", "dev", "old", None)],
        commit("c3", "dev", date="yesterday"),
        commit("c1", repo="s"),
    ],
)
register_case(
    "forked_repositories",
    [(*P, "a", *P, "b", 4, 0.8)],
    git_items=[
        make_blob(f"/{n}", f"o{n}", repo=repo)
        for repo, count in {"b": 5, "a": 4, "c": 3}.items()
        for n in range(count)
    ],
)
register_case(
    "sheet_column_profile",
    [
        ("collection", 0, 1, 12, 0, 0),
        ("project", 0, 1, 9, 0, 0),
        ("repo", 0, 1, 6, 0, 0),
        ("branch", 0, 4, 8, 0, 0),
        ("file_name", 0, 40, 30, 1, 0),
        ("file_type", 0, 4, 11, 0, 0),
        ("folder_level", 0, 1, 14, 2, 0),
        ("path", 0, 41, 30, 0, 0),
        ("size_bytes", 0, 3, 12, 2, 0),
        ("last_modified", 0, 20, 22, 0, 2),
        ("author", 0, 3, 8, 0, 0),
        ("comments", 2, 0, 10, 0, 0),
        ("commit_id", 0, 2, 11, 0, 0),
        ("commit_count", 0, 1, 14, 2, 0),
    ],
    git_items=[make_blob("/-12", "x"), make_blob("/" + "é" * 40, "y")],
    git_blobs=sizes(x=123),
    git_commits=[commit("c1", date=MARCH, comment=None)],
)
register_case(
    "tfvc_summary_sheet",
    [
        (*P, True, "$/P", "P root", 1, 0, 1),
        (*P, False, "$/P/Main", "Main", 2, 2, 0),
        (*P, False, "$/P/Main/Sub", "Sub", 1, 1, 0),
        (*P, False, "$/P/Idle?", "Idle", 0, 0, 0),
    ],
    **TFVC_BRANCH_TABLES,
)
register_case(
    "tfvc_item_owning_branch",
    [
        (*P, "$/P", None, None, 0),
        (*P, "$/P/Main/Sub/a", "$/P/Main/Sub", "a", 2),
        (*P, "$/P/Main2/b", None, None, 0),
    ],
    **TFVC_BRANCH_TABLES,
)
register_case(
    "tfvc_changesets_sheet",
    [(*P, 2**40, None, None, "No comment", 1), (*P, 7, "Ada", MARCH, "", 2)],
    tfvc_changesets=[
        {
            **SOURCE,
            "changeset_id": 7,
            "comment": "",
            "created_date": MARCH,
            "author": {"display_name": "Ada"},
        },
        {**SOURCE, "changeset_id": 2**40},
        {**SOURCE, "changeset_id": 7, "comment": "edited"},
    ],
)
register_case(
    "tfvc_migration_with_deletes_job",
    [
        (*P, "a", "$/Q/a", "edit", 65001, "rawText", "x\ny", None),
        (*P, "b", "$/Q/b", "add", -1, "base64encoded", "AAE=", None),
        (*P, "c", "$/Q/c", "delete", None, None, None, 5),
        (*P, "e", "$/Q/e", "add", -1, "base64encoded", "Y2Fm6Q==", None),
    ],
    form_rows=TFVC,
    tfvc_changes=[
        make_tfvc_change(1, "$/P/a", b"old"),
        make_tfvc_change(2, "$/P//a", b"x\r\ny"),
        make_tfvc_change(2, "$/P//a", b"second in its changeset", ordinal=1),
        make_tfvc_change(3, "$/P/b", b"\x00\x01"),
        make_tfvc_change(4, "$/P/b", change_type="delete, sourceRename"),
        make_tfvc_change(5, "$/P/c", change_type="delete"),
        make_tfvc_change(6, "$/P/c", b"back"),
        make_tfvc_change(7, "$/P/d", change_type="delete"),
        make_tfvc_change(8, "$/P/e", b"caf\xe9"),
    ],
    tfvc_items=[
        make_tfvc_item(f"$/Q/{name}", at=TARGET, version=version)
        for name, version in [("a", None), ("c", 5), ("d", 8)]
    ],
)
register_case(
    "tfvc_path_versions",
    [("C", "a", 1, 3, 1, 1), ("C", "a", 3, 4, 2, 2), ("C", "a", 6, None, 3, 2)],
    tfvc_changes=[
        *[
            make_tfvc_change(changeset_id, "a", content)
            for changeset_id, content in {
                1: b"x",
                2: b"x",
                3: b"yy",
                5: None,
                6: b"yy",
            }.items()
        ],
        make_tfvc_change(4, "a", change_type="merge, delete"),
    ],
)
register_case(
    "tfvc_file_lineage",
    [
        ("C", 1, 0, "b", "a", 1, 1),
        ("C", 2, 0, "c", "a", 1, 2),
        ("C", 3, 0, "a", "a", 1, 3),
    ],
    tfvc_changes=[
        make_tfvc_change(n, path, source_path=source_path)
        for n, (source_path, path) in enumerate(["ab", "bc", "ca", ("", "d")], 1)
    ],
)
register_case(
    "reconcile_git_files",
    [
        (*MAIN, "/b", "changed", "x", "y"),
        (*MAIN, "/c", "extra", None, "z"),
        (*R, "dev", "/a", "missing", "x", None),
    ],
    form_rows=GIT,
    git_items=[
        *[
            make_blob("/a", None),
            make_blob("/b", "x"),
            make_blob("/a", "x", "dev"),
            make_blob("/folder", "t", is_folder=True),
        ],
        *[
            make_blob(*file, at=TARGET)
            for file in [("/a", None), ("/b", "y"), ("/b", "x"), ("/c", "z")]
        ],
    ],
)
register_case(
    "reconcile_git_commits",
    [
        (*MAIN, 3, 3, 2, 2, "c3", "NOT MATCHED"),
        (*R, "dev", 1, 1, 0, 0, None, "MATCHED"),
    ],
    form_rows=GIT,
    git_commits=[
        *map(commit, ["c3", "c2", "c1", "c1"]),
        *[commit(commit_id, at=TARGET) for commit_id in ("c8", "c9", "c1")],
        *[commit("c1", "dev", at=side) for side in (SOURCE, TARGET)],
    ],
)
register_case(
    "reconcile_tfvc_files",
    [
        (*P, "b", "size", 2, 3),
        (*P, "c", "unknown size", None, 1),
        (*P, "d", "missing", 4, None),
        (*P, "e", "extra", None, 5),
    ],
    form_rows=TFVC,
    tfvc_items=[
        *[
            make_tfvc_item(f"$/P/{name}", size)
            for name, size in {"a": 1, "b": 2, "c": None, "d": 4, "folder": 0}.items()
        ],
        *[
            make_tfvc_item(f"$/Q/{name}", size, TARGET)
            for name, size in {"a": 1, "b": 3, "c": 1, "e": 5}.items()
        ],
        make_tfvc_item("$/P2/outside"),
    ],
)
register_case(
    "reconcile_work_items",
    [
        (*P, 1, 1, 11, [], "same"),
        (*P, 2, 1, 12, ["System.State", "System.Title"], "different"),
        (*P, 3, 2, 13, [], "duplicated"),
        (*P, 4, 0, None, [], "missing"),
    ],
    form_rows=ITEMS,
    work_items=[
        *[
            make_work_item(1, Title="t"),
            make_work_item(2, Title="t"),
            make_work_item(3),
            make_work_item(4),
        ],
        *[
            make_migrated_item(1, 11, Title="t"),
            make_migrated_item(2, 12, Title="T", State=""),
            make_migrated_item(3, 14, Title="x"),
            make_migrated_item(3, 13),
        ],
    ],
)
register_case(
    "estate_sizing",
    [
        ("project", *P, 3, 5, 1, 2, 7, 1, 0),
        ("project", "C", "O", 0, 0, 0, 0, 0, 0, 1),
        ("collection", "C", None, 3, 5, 1, 2, 7, 1, 1),
        ("total", None, None, 3, 5, 1, 2, 7, 1, 1),
    ],
    git_items=[
        make_blob("/a", "x"),
        make_blob("/a", "x", "dev"),
        make_blob("/b", "lost"),
    ],
    git_blobs=sizes(x=5),
    git_commits=[commit("c1"), commit("c1", "dev")],
    tfvc_items=[
        make_tfvc_item("$/P", None),
        make_tfvc_item("$/P/a", 7),
        make_tfvc_item("$/P/a", 8),
    ],
    tfvc_changesets=[{**SOURCE, "changeset_id": 1}] * 2,
    work_items=[
        make_work_item(1, at=OTHER_PROJECT),
        make_work_item(1, rev=2, at=OTHER_PROJECT),
    ],
)
register_case(
    "field_type_inference",
    [
        (*P, "System.A", "BIGINT", 2, False),
        (*P, "System.B", "FLOAT", 2, False),
        (*P, "System.C", "BOOLEAN", 1, True),
        (*P, "System.D", "TIMESTAMP", 1, True),
        (*P, "System.E", "TEXT", 2, False),
    ],
    work_items=[
        make_work_item(1, A="-1", B="2", C="TRUE", D=MARCH, E="1"),
        make_work_item(2, A="7", B="2.5", C="", E="1 "),
    ],
)
register_case(
    "field_copy_maps",
    [
        (
            "C",
            1,
            "",
            "2",
            None,
            None,
            "2",
            [
                f"{COMMON_FIELD_PREFIX}BacklogPriority",
                f"{COMMON_FIELD_PREFIX}StackRank",
                "System.WorkItemType",
            ],
        ),
        (
            "C",
            2,
            "5",
            "5",
            None,
            "d",
            None,
            ["Custom.Urgency", f"{COMMON_FIELD_PREFIX}StackRank", "System.Description"],
        ),
    ],
    work_items=[
        make_work_item(
            1,
            WorkItemType="Bug",
            Marker="m",
            more={
                f"{COMMON_FIELD_PREFIX}BacklogPriority": "",
                f"{COMMON_FIELD_PREFIX}StackRank": "2",
            },
        ),
        make_work_item(
            2,
            Description="d",
            more={f"{COMMON_FIELD_PREFIX}StackRank": "5", "Custom.Urgency": "its own"},
        ),
    ],
)
register_case(
    "field_tag_maps",
    [("C", 1, "ui; UI; ScrumState:New; Yes; sir; deep", 5), ("C", 2, "", 0)],
    work_items=[
        make_work_item(
            1,
            Tags="ui; UI;;ui ",
            State="New",
            AreaPath=r"P\a\b\deep\ui",
            more={"Microsoft.VSTS.CMMI.Blocked": "Yes; sir"},
        ),
        make_work_item(2, State=""),
    ],
)
register_case(
    "field_text_maps",
    [
        ("C", 1, "3 beta", "{1} <br/><br/><h3>Acceptance Criteria</h3>$1", True),
        ("C", 2, None, "##DONE##", False),
    ],
    work_items=[
        make_work_item(
            1,
            Description="{1}",
            more={
                "Custom.Release": "PRODUCT 2021.3 beta",
                f"{COMMON_FIELD_PREFIX}AcceptanceCriteria": "$1",
            },
        ),
        make_work_item(
            2,
            Description="##DONE##",
            more={"Custom.Release": "product 2021.3", "Custom.MinorRelease": "its own"},
        ),
    ],
)
register_case(
    "field_string_clean",
    [
        ("C", 1, "System.Title", "caf\t", 2, False),
        ("C", 1, "System.Description", "x" * 1_000_000, 1, True),
    ],
    work_items=[
        make_work_item(
            1, Title="café😀\t", State="New", Description="é" + "x" * 1_000_001
        )
    ],
)
register_case(
    "work_item_field_usage",
    [
        ("C", "N/A", "System.State", 3, 0.75, 2, 4, "New"),
        ("C", "N/A", "System.Title", 2, 0.5, 2, 1, "a"),
    ],
    work_items=[
        make_work_item(1, State="New", Title="b"),
        make_work_item(2, State="New", Title="a"),
        make_work_item(3, State="Done"),
        make_work_item(4, Tags=""),
    ],
)
register_case(
    "node_path_map",
    [
        (*P, "area", r"P\Legacy\x", r"Q\Archive\x", False),
        (*P, "area", r"P\Team 1", r"Q\Team 1", True),
        (*P, "iteration", r"P\R1\Sprint 07", r"Q\Sprints\07", True),
    ],
    form_rows=ITEMS,
    work_items=[
        make_work_item(1, AreaPath=r"P\Legacy\x", IterationPath=r"P\R1\Sprint 07")
    ],
    work_item_revisions=[make_revision(1, 1, AreaPath=r"P\Team 1", IterationPath="")],
)

NOT_READY_TABLES = {
    "form_rows": [
        *ITEMS,
        make_form_row("workitem_migration", project_name="Idle", target_project="Idle"),
    ],
    "api_pages": [
        make_page(
            "workitem_types", {"name": "Product Backlog Item", "fields": []}, at=TARGET
        ),
        make_page("users", {"displayName": "ADA"}, at=TARGET),
        areas(r"q\A"),
    ],
    "work_items": [
        make_work_item(
            1,
            make_attachment_relation("f", 480_000_001),
            WorkItemType="User Story",
            AreaPath=r"P\a",
            AssignedTo="Ada",
        ),
        make_work_item(2, AreaPath=r"P\a\b\c", IterationPath=r"P\a", AssignedTo="Bo"),
        make_migrated_item(1, 11),
    ],
    "work_item_revisions": [make_revision(1, 1, AreaPath=r"P\a\b\c")],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected case, keyed by name. Cases run concurrently because small jobs leave most cores idle."""

    def run_case(name, estate_dir):
        return to_multiset(
            COMMANDS[name](spark, write_estate(estate_dir, **CASES[name][0]))
        )

    selected_cases = [
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    assert outcomes[name].result() == to_multiset(CASES[name][1])


def test_all_tags_option_returns_one_row_per_commit_tag(spark, estate_of):
    name = "git_all_commits_sheet"
    commits_df = COMMANDS[name](spark, estate_of(**CASES[name][0]), all_tags=True)
    assert to_multiset(commits_df) == to_multiset(
        [*CASES[name][1], (*R, "c1", "Ada", "about c1", MARCH, "refs/tags/v1")]
    )
