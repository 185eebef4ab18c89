"""Write a job's output tables and the reports produced by discovery runs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.functions.dates import clock_text, format_duration
from migration_lens.scratch import get_file_system, create_scratch_folder
from migration_lens.session import run_concurrently
from migration_lens.sources.keyed import KeyedTable
from migration_lens.sources.tables import HeaderMapping, PartitionLayout, Table

RUN_ID_FORMAT = "%Y%m%d%H%M%S"
OWNER_MARKER_PREFIX = "_report-of-"


@dataclass(frozen=True)
class Sheet:
    """A DataFrame to write, with its partition layout, display headers and file format."""

    rows: DataFrame
    layout: PartitionLayout | None = None
    headings: HeaderMapping | None = None
    file_format: str = "parquet"


class Output:
    """A folder of output tables. Defaults to a scratch folder that lasts for the lifetime of the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = create_scratch_folder(spark) if folder is None else str(folder)

    def table(self, name: str, file_format: str = "parquet") -> Table:
        return Table(self.spark, f"{self.folder}/{name}", file_format)

    def keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys)

    def write(self, **tables: DataFrame | Sheet) -> dict[str, Table]:
        """Overwrite several tables concurrently."""
        sheets = {
            name: data if isinstance(data, Sheet) else Sheet(data)
            for name, data in tables.items()
        }
        return run_concurrently(
            self.spark,
            {name: partial(self._write, name, sheet) for name, sheet in sheets.items()},
        )

    def publish(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Overwrite one table and read it back from storage."""
        return self._write(name, Sheet(df, layout)).read()

    def _write(self, name: str, sheet: Sheet) -> Table:
        return self.table(name, sheet.file_format).write(sheet.rows, sheet.layout)


class Report(Output):
    """The sheets from a single run of ``job``, stored in a folder named ``yyyyMMddHHmmss``.

    Restarting with the same run id skips completed sheets and writes the rest. If ``csv`` is set,
    each sheet with headers is also exported under ``csv/`` for use in spreadsheet applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        folder: str | None = None,
        run_id: str | None = None,
        csv: bool = False,
    ):
        self.started = datetime.now(UTC)
        self.run_id = run_id or self.started.strftime(RUN_ID_FORMAT)
        if not re.fullmatch(r"[0-9]{14}", self.run_id):
            raise InputError(f"a run id has the form yyyyMMddHHmmss, not {run_id!r}")
        super().__init__(spark, folder)
        self.folder = f"{self.folder}/{self.run_id}"
        self.csv = csv
        self._claim(job)

    def summary(
        self,
        df: DataFrame,
        keys: Sequence[str],
        title: Column,
        purpose: Column,
        given: Column | None = None,
    ) -> DataFrame:
        """Return ``(label, value)`` rows of report metadata and run details so far for each row of ``df``."""
        start_time = F.lit(self.started)
        now = F.lit(datetime.now(UTC))
        metadata = {
            "Report Title": title,
            "Purpose of the report": purpose,
            "Run Date": clock_text(now),
            "Run Duration": format_duration(start_time, now),
            "Run By": F.lit(self.spark.sparkContext.sparkUser()),
            **({} if given is None else {"Input": given}),
        }
        wide_df = df.select(
            *keys, *[value.alias(label) for label, value in metadata.items()]
        )
        return wide_df.unpivot(list(keys), None, "label", "value")

    def write_sheets(
        self, name: str, df: DataFrame, layout: PartitionLayout, headers: HeaderMapping
    ) -> None:
        """Write one CSV sheet per partition of ``layout``, unless the table already exists."""
        table = self.table(name, "csv")
        if not table.exists():
            table.write(df, layout, headers)

    def _claim(self, job: str) -> None:
        """Mark the run folder as owned by ``job``, since jobs use the same sheet names for different data."""
        fs, folder = get_file_system(self.spark, self.folder)
        fs.mkdirs(folder)
        names = (entry.getPath().getName() for entry in fs.listStatus(folder))
        owners = {
            name.removeprefix(OWNER_MARKER_PREFIX)
            for name in names
            if name.startswith(OWNER_MARKER_PREFIX)
        }
        if owners - {job}:
            raise InputError(
                f"{self.folder} holds a {min(owners - {job})} report; choose another output or run id"
            )
        fs.createNewFile(
            get_file_system(self.spark, f"{self.folder}/{OWNER_MARKER_PREFIX}{job}")[1]
        )

    def _write(self, name: str, sheet: Sheet) -> Table:
        table = self.table(name, sheet.file_format)
        if not table.exists():
            table.write(sheet.rows, sheet.layout)
        if self.csv and sheet.headings:
            csv_table = self.table(f"csv/{name}", "csv")
            if not csv_table.exists():
                csv_table.write(table.read(), headings=sheet.headings)
        return table
