"""Versioned output tables.

A table is a directory of numbered versions: ``v000001``, ``v000002`` and so on. A version is committed once
it has a ``_SUCCESS`` marker. Versions are never overwritten, so a job can read a table while writing its next
version, and a failed run leaves the last committed version current.

Each version of a keyed table (see ``keyed``) contains only the key buckets that changed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.functions.json_values import UNLIMITED_LENGTH_OPTIONS
from migration_lens.functions.text import folder_label
from migration_lens.scratch import get_file_system, list_folder
from migration_lens.sources.file_tree import is_open_to_tasks, write_csv_folders

HeaderMapping = Mapping[str, str]

LABEL_NAME = "_label"
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
VERSION_PATTERN = re.compile(r"v\d{6,}")
BUCKET_FOLDER_PATTERN = re.compile(r"key_bucket=\d+-of-(\d+)")

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "mode": "FAILFAST",
        "ignoreNullFields": "true",
        **UNLIMITED_LENGTH_OPTIONS,
    },
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Stay within the row limit of spreadsheet applications.
        "maxRecordsPerFile": "1000000",
    },
}


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning and sort order that allow reading one project or repository without a full scan.

    Each value of the ``folders`` columns gets a partition directory named ``<column>_label=<label>``. Files
    are sorted by ``sorted_by`` so that Parquet statistics enable data skipping; partitioning on those
    columns would create millions of small files. If ``continuous`` is set, rows are also ordered across a
    partition's files, for users who read them sequentially. Range partitioning needs an extra sampling pass,
    so in that case the input should come from a materialized table.
    """

    folders: tuple[str, ...]
    sorted_by: tuple[str, ...] = ()
    continuous: bool = False

    @property
    def labels(self) -> list[str]:
        return [name + LABEL_NAME for name in self.folders]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition, label and sort rows for writing. A large repository can still span several tasks."""
        if self.continuous:
            hashable_columns = [
                name
                for name, dtype in rows.dtypes
                if not re.search("map<|variant", dtype)
            ]
            partitioned_df = rows.repartitionByRange(
                *self.folders, *self.sorted_by, F.xxhash64(*hashable_columns)
            )
        else:
            # Split only large partitions. With finer keys, every task would write a file to every directory.
            partitioned_df = rows.hint("rebalance", *self.folders)
        labelled_df = partitioned_df.withColumns(
            dict(zip(self.labels, map(folder_label, self.folders)))
        )
        return labelled_df.sortWithinPartitions(*self.labels, *self.sorted_by)


BY_COLLECTION = PartitionLayout(("collection",))
BY_PROJECT = PartitionLayout(("collection",), ("project",))
BY_REPOSITORY = PartitionLayout(("collection",), ("project", "repo"))


class Table:
    """A versioned table that reads from its latest committed version."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = None

    def exists(self) -> bool:
        return bool(self.live_folders())

    def live_folders(self) -> list[str]:
        """Return the path of the latest committed version, or the latest committed path of each key bucket."""
        bucket_paths, num_buckets = {}, None
        for version in self._versions():
            names = list_folder(self.spark, version)
            if SUCCESS_MARKER not in names:
                continue
            for match in filter(None, map(BUCKET_FOLDER_PATTERN.fullmatch, names)):
                if (num_buckets := num_buckets or match[1]) == match[1]:
                    bucket_paths.setdefault(match[0], f"{version}/{match[0]}")
            if num_buckets is None or len(bucket_paths) == int(num_buckets):
                return sorted(bucket_paths.values()) or [version]
        if bucket_paths:
            raise InputError(f"the table {self.path} has lost some of its key buckets")
        return []

    def superseded_folders(self) -> list[str]:
        """Return the paths of older versions and key buckets that the table no longer needs."""
        live_paths = set(self.live_folders())
        superseded_paths = []
        is_older = False
        live_parent_paths = {folder.rpartition("/")[0] for folder in live_paths}
        for version in self._versions():
            if version in live_parent_paths:
                buckets = filter(
                    BUCKET_FOLDER_PATTERN.fullmatch, list_folder(self.spark, version)
                )
                superseded_paths += sorted(
                    {f"{version}/{bucket}" for bucket in buckets} - live_paths
                )
            elif is_older:
                superseded_paths.append(version)
            is_older = is_older or version in live_paths or version in live_parent_paths
        return superseded_paths

    def next_folder(self) -> str:
        latest_version = next(
            iter(list_versions_newest_first(list_folder(self.spark, self.path))), "v0"
        )
        return f"{self.path}/v{int(latest_version[1:]) + 1:06d}"

    def write(
        self,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        headings: HeaderMapping | None = None,
    ) -> "Table":
        """Replace the table's contents with a new version. For CSV, arrays, maps and structs are serialized as JSON.

        If ``headings`` is given, only the mapped columns are written, in mapping order and under the mapped names.
        """
        if self.file_format == "csv":
            rows = rows.withColumns(
                {
                    name: F.to_json(name)
                    for name, dtype in rows.dtypes
                    if dtype.endswith(">")
                }
            )
        folder = self.next_folder()
        partition_columns = layout.labels if layout else []
        output_df = layout.arrange(rows) if layout else rows
        if headings:
            output_df = output_df.select(*headings, *partition_columns).toDF(
                *headings.values(), *partition_columns
            )
        if (
            partition_columns
            and self.file_format == "csv"
            and is_open_to_tasks(self.spark, folder)
        ):
            # One CSV per project or branch creates too many directories for the driver to commit sequentially.
            write_csv_folders(
                output_df, folder, partition_columns, FORMAT_OPTIONS["csv"]
            )
            fs, marker_path = get_file_system(self.spark, f"{folder}/{SUCCESS_MARKER}")
            fs.createNewFile(marker_path)
        else:
            writer = output_df.write.partitionBy(partition_columns).option(
                SUCCESS_MARKER_OPTION, "true"
            )
            writer.options(**FORMAT_OPTIONS[self.file_format]).save(
                folder, self.file_format
            )
        self.schema = output_df.drop(*partition_columns).schema
        if layout and not any(
            f"{LABEL_NAME}=" in name for name in list_folder(self.spark, folder)
        ):
            # An empty partitioned write leaves no file to infer the schema from, so rewrite it unpartitioned.
            return self.write(rows.limit(0), headings=headings)
        return self

    def read(self, **filters: object) -> DataFrame:
        """Read the table, applying optional equality filters such as ``collection=..., project=...``."""
        return self._read(self.live_folders(), **filters)

    def _read(self, folders: list[str], /, **filters: object) -> DataFrame:
        if not folders:
            raise InputError(f"no table has been written to {self.path}")
        reader = self.spark.read.options(**FORMAT_OPTIONS[self.file_format])
        df = reader.load(folders, self.file_format, self.schema)
        partition_columns = [name for name in df.columns if name.endswith(LABEL_NAME)]
        for column, value in filters.items():
            df = df.filter(F.col(column) == value)
            if column + LABEL_NAME in partition_columns:
                df = df.filter(F.col(column + LABEL_NAME) == folder_label(F.lit(value)))
        return df.drop(*partition_columns)

    def _versions(self) -> list[str]:
        """Return the paths of all versions, including uncommitted ones, newest first."""
        return [
            f"{self.path}/{name}"
            for name in list_versions_newest_first(list_folder(self.spark, self.path))
        ]


def list_versions_newest_first(names: list[str]) -> list[str]:
    """Return the version names in a table's directory listing, newest first."""
    return sorted(
        filter(VERSION_PATTERN.fullmatch, names),
        key=lambda name: int(name[1:]),
        reverse=True,
    )
