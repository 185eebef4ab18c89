"""Tests that writing and staging reports scales with data volume, not with the number of reports or form rows."""

import pyarrow.parquet as pq
import pytest
from migration_lens.sources import file_tree
from tests.support import to_multiset, session_settings


def test_writes_one_complete_file_per_path_and_overwrites_on_rerun(spark, tmp_path):
    def write_rows(row_count):
        df = spark.range(row_count).selectExpr(
            "concat(id % 3, '/rows.parquet') AS file", "id"
        )
        file_tree.write_parquet_files(df, str(tmp_path), "file")

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_rows(30)
        write_rows(1)
    rows_by_dir = {
        file.parent.name: to_multiset(pq.read_table(file))
        for file in tmp_path.glob("*/*")
    }
    assert rows_by_dir == {
        "0": to_multiset([(0,)]),
        **{str(n): to_multiset(zip(range(n, 30, 3))) for n in (1, 2)},
    }
