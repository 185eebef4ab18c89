"""Tests for writing tables with a large number of partition directories."""

from pyspark.sql import DataFrameWriter

from migration_lens.sources import tables
from migration_lens.sources.tables import (
    BY_PROJECT,
    FORMAT_OPTIONS,
    PartitionLayout,
    Table,
)
from tests.support import to_multiset, make_df, session_settings


def test_direct_task_writes_match_spark_csv_writer_output(spark, tmp_path, monkeypatch):
    texts = [
        "plain",
        "",
        None,
        " padded ",
        'a "quote"',
        "a,b",
        "two\nlines",
        "cr\r",
        "#first",
        "back\\slash",
        "é😀",
    ]
    rows = [
        (sheet, index, text)
        for sheet in ("a/b", "c", None)
        for index, text in enumerate(texts)
    ]
    df = make_df(spark, "sheet string, id int, text string", rows)
    layout = PartitionLayout(("sheet",), ("id",), continuous=True)
    headers = {"text": "Text, (v1.0)", "id": "No."}
    original_save = DataFrameWriter.save
    saved_formats = []

    def spy_save(writer, path=None, file_format=None):
        saved_formats.append(file_format)
        original_save(writer, path, file_format)

    def write_and_read_files(name):
        assert (
            Table(spark, str(tmp_path / name), "csv")
            .write(df, layout, headers)
            .exists()
        )
        return [
            (file.parent.name, file.read_bytes())
            for file in sorted((tmp_path / name).rglob("*.csv"))
        ]

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    monkeypatch.setitem(FORMAT_OPTIONS["csv"], "maxRecordsPerFile", "4")
    direct_write_files = write_and_read_files("tasks")
    assert "csv" not in saved_formats and len(direct_write_files) == 9
    monkeypatch.setattr(tables, "is_open_to_tasks", lambda *_: False)
    assert write_and_read_files("spark") == direct_write_files
    assert "csv" in saved_formats


def test_small_partition_is_written_as_one_file_regardless_of_task_count(
    spark, tmp_path
):
    df = spark.range(300).selectExpr(
        "string(id % 3) AS collection", "string(id) AS project"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = Table(spark, str(tmp_path)).write(df, BY_PROJECT)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert to_multiset(table.read()) == to_multiset(df)
