"""Helpers for building small test estates and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from migration_lens import definitions
from migration_lens.sources import forms
from migration_lens.sources.schemas import LANDING_SCHEMAS
from migration_lens.sources.tables import Table

SCHEMAS = {
    **LANDING_SCHEMAS,
    "form_rows": ", ".join(
        f"{name} {data_type}" for name, data_type in forms.SCHEMA.items()
    ),
}


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table((dict(zip(column_names, row)) for row in rows), schema)
    )


def write_estate(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_table(
    spark: SparkSession,
    folder: Path,
    file_format: str = "parquet",
    **partition_spec: str,
) -> DataFrame:
    return Table(spark, str(folder), file_format).read(**partition_spec)


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of plain tuples for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return Counter(map(_to_hashable, result))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against an estate's tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition and return the result."""
    return sql(folder, definitions.build_sql_statement(name))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle in the final physical plan."""
    return get_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


def get_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Return the value of ``metric`` for each ``node_name`` node in the final physical plan."""

    def collect_metrics(node: object) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if node.nodeName().strip() == node_name
            else []
        )
        return node_metrics + [
            value
            for i in range(node.children().size())
            for value in collect_metrics(node.children().apply(i))
        ]

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan().executedPlan())


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.5f}".replace("-0.00000", "0.00000")
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
