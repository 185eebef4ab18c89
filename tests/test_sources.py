"""Tests for input forms, API pages, versioned tables, file trees and scratch storage."""

import json
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from migration_lens import Estate
from migration_lens.errors import InputError, MissingColumnsError
from migration_lens.scratch import materialize, get_shared_folder
from migration_lens.sources import file_tree, forms, pages
from migration_lens.sources.tables import (
    BY_PROJECT,
    FORMAT_OPTIONS,
    PartitionLayout,
    Table,
)
from tests.rows import assign_sequence_ids, make_page
from tests.support import (
    to_multiset,
    get_executed_plan,
    make_df,
    collect_records,
    session_settings,
    read_stored_table,
)


def test_csv_form_columns_are_matched_by_trimmed_headers(spark, tmp_path):
    # The access token is a dummy value.
    path = tmp_path / "form.csv"
    path.write_text(
        '\ufeff Repository Name,PAT,Server URL\xa0,Project Name\napp,not-a-token,"https://h/C/\n",007\n,, ,P\n',
        encoding="utf-8",
    )
    form_df = forms.read_form(spark, str(path), "git_scope")
    assert "not-a-token" not in str(collect_records(form_df))
    assert to_multiset(forms.accepted_rows(form_df, "git_scope")) == to_multiset(
        [(1, "https://h/C", "007", "app", None, "C")]
    )
    assert to_multiset(
        forms.rejected_rows(form_df, "git_scope").select("row_id", "missing")
    ) == to_multiset([(2, ["server_url"])])
    assert to_multiset(
        forms.checked_rows(form_df).select("row_id", "status")
    ) == to_multiset([(1, "accepted"), (2, "rejected")])


def test_error_lists_missing_required_columns(spark, tmp_path):
    path = tmp_path / "form.json"
    path.write_text(
        json.dumps(
            {
                "row_id": 4,
                "form": "git_migration",
                " server_url ": "h/C",
                "project_name": "P",
            }
        )
    )
    form_df = forms.read_form(spark, str(path))
    for validate in (
        forms.checked_rows,
        lambda df: forms.accepted_rows(df, "git_migration"),
    ):
        with pytest.raises(MissingColumnsError) as exc_info:
            validate(form_df)
        assert exc_info.value.columns == ["repo_name", "target_url"]


def test_invalid_pages_yield_no_rows_and_report_a_reason(estate_of):
    # Synthetic responses; all but the first are deliberately invalid.
    valid_body = '{"count": 1, "count": 2, "value": [1, {"name": "P", "id": 7}]}'
    responses = [
        (200, valid_body),
        (None, valid_body),
        (503, valid_body),
        (200, valid_body + "}"),
        (200, valid_body[:-2]),
        (200, '{"value": {}}'),
    ]
    estate = estate_of(
        api_pages=[
            {
                "page_id": page_id,
                "collection": "C",
                "resource": "projects",
                "status": status,
                "body": body,
            }
            for page_id, (status, body) in enumerate(responses)
        ]
    )
    assert to_multiset(
        estate.listed("projects").select("page_id", "position", "id", "name")
    ) == to_multiset([(0, 1, None, "P")])
    assert to_multiset(
        pages.bad_pages(estate.table("api_pages")).select("page_id", "reason")
    ) == to_multiset(
        enumerate(
            [
                "no answer",
                "status 503",
                *["no complete JSON object with a value"] * 2,
                "value is no array",
            ],
            start=1,
        )
    )


def test_long_page_is_accepted_and_spoofed_end_marker_is_rejected(estate_of):
    # The second response is synthetic and deliberately malformed.
    spoofed_body = '{"value":[{"id":"x"}]},"end of document"] junk'
    estate = estate_of(
        **assign_sequence_ids(
            api_pages=[
                make_page("projects", {"name": "n" * 20_000_001}),
                make_page("projects", body=spoofed_body),
            ]
        )
    )
    assert to_multiset(
        estate.listed("projects").select("page_id", F.length("name"))
    ) == to_multiset([(1, 20_000_001)])


@pytest.mark.parametrize(
    ("elements", "mebibytes", "end", "reason"),
    [
        (130, 1, "]}", None),
        (33, 1, "", "no complete JSON object with a value"),
        (1, 129, "]}", "an element is too large"),
    ],
)
def test_pages_over_variant_size_limit_are_parsed_or_quarantined(
    spark, elements, mebibytes, end, reason
):
    # All responses are synthetic, and the second is deliberately truncated.
    element = F.concat(
        F.lit('{"name": "'),
        F.repeat(F.lit("n"), F.col("id").cast("int") * 2**20),
        F.lit('"},'),
    )
    body = F.concat(F.lit('{"value": ['), F.repeat(element, elements), F.lit(f"0{end}"))
    select_exprs = [
        "'C' AS collection",
        "'P' AS project",
        "'projects' AS resource",
        "id AS page_id",
        "200 AS status",
        "id",
    ]
    page_df = (
        spark.range(mebibytes, mebibytes + 1, numPartitions=1)
        .selectExpr(*select_exprs)
        .withColumn("body", body)
    )
    assert to_multiset(pages.bad_pages(page_df).select("reason")) == to_multiset(
        [(reason,)] if reason else []
    )
    assert pages.listed(page_df, "projects").count() == (0 if reason else elements)


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(1).select(
                F.raise_error("lost executor").cast("bigint").alias("id")
            )
        )
    assert read_stored_table(spark, tmp_path).count() == 3
    table.write(table.read().filter("id > 0"))
    assert read_stored_table(spark, tmp_path).count() == 2
    assert f"{tmp_path}/v000001" in table.superseded_folders()


def test_single_project_read_prunes_other_collection_partitions(spark, tmp_path):
    rows = [("", "P", 1), ("007", "P", 2), ("a/../é", "P", 3), ("a/../é", "Q", 4)]
    Table(spark, str(tmp_path)).write(
        make_df(spark, "collection string, project string, n int", rows), BY_PROJECT
    )
    assert to_multiset(read_stored_table(spark, tmp_path)) == to_multiset(rows)
    project_df = read_stored_table(spark, tmp_path, collection="a/../é", project="Q")
    assert to_multiset(project_df) == to_multiset(rows[3:])
    assert "PartitionFilters: [isnotnull(collection_label" in get_executed_plan(
        project_df
    )


def test_empty_table_preserves_columns(spark, tmp_path):
    Table(spark, str(tmp_path)).write(
        make_df(spark, "collection string, project string", []), BY_PROJECT
    )
    assert read_stored_table(spark, tmp_path).columns == ["collection", "project"]


def test_file_tree_round_trip_preserves_paths_and_content(spark, tmp_path):
    paths = [
        ".hidden",
        "_x/.a.crc",
        "a/b/c/d/e:f.gz",
        "a/é %41 [*]",
        *[f"wide/{n}/f" for n in range(8)],
    ]
    files = [(path, path.encode() * index) for index, path in enumerate(paths)]
    # The second write simulates task retries after executor loss.
    for _ in range(2):
        root = file_tree.write_tree(
            make_df(spark, "path string, content binary", files),
            str(tmp_path / "my tree"),
        )
    assert (Path(root) / paths[2]).read_bytes() == files[2][1]
    assert to_multiset(
        file_tree.scan_tree(spark, root, entries_per_walk=3)
    ) == to_multiset(files)


def test_each_task_uses_its_own_staging_directory(spark, tmp_path):
    def write_files(*files):
        return file_tree.write_tree(
            make_df(spark, "path string, content binary", files), str(tmp_path)
        )

    # Null content fails the task, leaving a partially written file behind.
    for _ in range(2):
        with pytest.raises(PySparkException, match="NoneType"):
            write_files(("a/broken", None))
    assert file_tree.scan_tree(spark, write_files()).isEmpty()
    assert to_multiset(
        file_tree.scan_tree(spark, write_files(("a/b", b""), ("a/b", b"")))
    ) == to_multiset([("a/b", b"")])
    staging_dir = tmp_path / "_incoming"
    task_dirs = {path.parent for path in staging_dir.rglob("*") if path.is_file()}
    assert len(task_dirs) == 2 and task_dirs == set(staging_dir.iterdir())


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="does not stay inside"):
        file_tree.write_tree(
            make_df(spark, "path string, content binary", [("../../out", b"")]),
            str(tmp_path / "tree"),
        )
    assert not (tmp_path / "out").exists()


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(1)).inputFiles()
    )


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        == f"file:{tempfile.gettempdir()}"
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_large_sheet_is_split_into_ordered_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(FORMAT_OPTIONS["csv"], "maxRecordsPerFile", "10000")
    df = spark.range(25_000).selectExpr("IF(id < 3, 'short', 'long') AS sheet", "id")
    Table(spark, str(tmp_path), "csv").write(
        df, PartitionLayout(("sheet",), ("id",), continuous=True), {"id": "Row (no.)"}
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("v*/sheet_label=long-*/*.csv"))
    ]
    assert len(parts) >= 3
    assert {part[0] for part in parts} == {"Row (no.)"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(3, 25_000))


def test_partitioned_write_evaluates_input_once_and_splits_skewed_project(
    spark, tmp_path
):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(batch.num_rows)
            yield batch

    select_exprs = (
        "'C' AS collection",
        "IF(id % 3 = 0, 'hot', string(id % 50)) AS project",
        "sha1(string(id)) AS load",
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(*select_exprs)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    ):
        Table(spark, str(tmp_path)).write(
            df.mapInArrow(count_rows, df.schema), BY_PROJECT
        )
    assert evaluated_rows.value == 60_000
    assert (
        read_stored_table(spark, tmp_path, collection="C", project="hot")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 1
    )


def test_arrays_are_serialized_as_json_in_csv(spark, tmp_path):
    Table(spark, str(tmp_path), "csv").write(
        make_df(spark, "name string, branches array<string>", [(" a\nb", ["x,y"])])
    )
    assert to_multiset(read_stored_table(spark, tmp_path, "csv")) == to_multiset(
        [(" a\nb", '["x,y"]')]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="no table .*git_refs.parquet"):
        Estate(spark, str(tmp_path)).table("git_refs")
