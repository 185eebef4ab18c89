"""Parquet tables that support upserts by key.

Rows are hash-partitioned into buckets by key. A write replaces only the affected buckets, like Spark's dynamic
partition overwrite, but in a new table version. Writes are therefore atomic and never delete files from earlier
runs. Readers scan plain Parquet, with no merge on read.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.functions.cells import LOSSLESS_JSON_OPTIONS
from migration_lens.operators.joins import lookup_join
from migration_lens.scratch import Workspace, get_file_system, list_folder
from migration_lens.sources.tables import (
    BUCKET_FOLDER_PATTERN,
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTION,
    Table,
)

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 128 << 20
# Bucket names are collected on the driver, so cap their number; very large tables get larger buckets instead.
MAX_BUCKETS = 1 << 15


class KeyedTable(Table):
    """A bucketed table with any number of rows per value of ``keys``. Key comparison is null-safe.

    The bucket count is chosen so that each holds about ``bucket_bytes``. The table is rebucketed once it
    needs more than twice its current count. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.bucket_bytes = bucket_bytes
        self._written: set[str] = set()

    def read(self, **filters: object) -> DataFrame:
        """Read the rows that match ``filters``, if any. Filtering on the full key scans a single bucket."""
        if not filters.keys() >= set(self.keys):
            return super().read(**filters)
        key_df = self.spark.sql("SELECT 1").select(
            *[F.lit(filters[name]).alias(name) for name in self.keys]
        )
        return self._read(list(self._buckets_of(key_df).values()), **filters)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, scanning only their buckets. ``keys`` is evaluated twice."""
        return self._join(self._scan(self._buckets_of(keys)), keys, "semi")

    def upsert(self, df: DataFrame, scope: DataFrame | None = None) -> "KeyedTable":
        """Replace all existing rows for the keys in ``df`` with the rows of ``df``.

        Rows for the keys in ``scope`` are deleted even if ``df`` has no replacements. Unchanged buckets
        are not rewritten, so repeating a call writes nothing.
        """
        if self._create(df):
            return self
        with Workspace(self.spark) as workspace:
            df = workspace.hold(df)
            keys = (
                df
                if scope is None
                else workspace.hold(df.select(self.keys).union(scope.select(self.keys)))
            )
            if changed := self._differing(self.rows_of(keys), df):
                count = len(self.live_folders())
                retained_df = self._join(self._scan(changed), keys, "anti")
                self._write(
                    retained_df.unionByName(
                        df.filter(self._bucket(count).isin(*changed))
                    ),
                    list(changed),
                    count,
                )
                self._grow()
        return self

    def delete(self, keys: DataFrame) -> "KeyedTable":
        """Delete all rows that match ``keys``."""
        return self.upsert(self.read().limit(0), keys)

    def add_absent(self, df: DataFrame) -> "KeyedTable":
        """Insert the rows of ``df`` whose keys are not yet in the table."""
        return self.upsert(self._join(df, self.read(), "anti") if self.exists() else df)

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> "KeyedTable":
        """Apply ``reduce_fn`` to ``df`` combined with the existing rows for its keys, and upsert the result.

        If ``reduce_fn`` is insensitive to order and duplicates, the table does not depend on how rows arrive.
        """
        if not self.exists():
            return self.upsert(reduce_fn(df))
        with Workspace(self.spark) as workspace:
            df = workspace.hold(reduce_fn(df))
            return self.upsert(reduce_fn(self.rows_of(df).unionByName(df)))

    def release_superseded(self) -> None:
        """Delete the superseded folders written by this instance, leaving those from other runs untouched."""
        for folder in self.superseded_folders():
            if not self._written.isdisjoint({folder, folder.rpartition("/")[0]}):
                fs, hadoop_path = get_file_system(self.spark, folder)
                fs.delete(hadoop_path, True)
                self._written.discard(folder)

    def _create(self, df: DataFrame) -> bool:
        """Create the table if missing and return True; otherwise validate its schema and layout and return False."""
        if not (folders := self.live_folders()):
            # The data size is unknown until written, so start with one bucket and rebucket if needed.
            self._write(df, ["0-of-1"], 1)
            self._grow()
            self.release_superseded()
            return True
        existing_df = self._read(folders)
        if dict(existing_df.dtypes) != dict(
            df.dtypes
        ) or not BUCKET_FOLDER_PATTERN.fullmatch(folders[0].rpartition("/")[2]):
            raise InputError(
                f"{self.path} holds a table of another kind; choose another output folder"
            )
        self.schema = existing_df.schema
        return False

    def _grow(self) -> None:
        folders = [
            get_file_system(self.spark, folder) for folder in self.live_folders()
        ]
        total_bytes = sum(
            fs.getContentSummary(hadoop_path).getLength() for fs, hadoop_path in folders
        )
        if (
            count := min(MAX_BUCKETS, math.ceil(total_bytes / self.bucket_bytes))
        ) > 2 * len(folders):
            self._write(
                self.read(),
                [f"{bucket_id}-of-{count}" for bucket_id in range(count)],
                count,
            )

    def _write(self, df: DataFrame, buckets: list[str], count: int) -> None:
        """Write the next table version with a folder for each of ``buckets``, including empty ones."""
        version_path = self.next_folder()
        folders = {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets}
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket(count))
        rebalanced_df = (
            bucketed_df.hint("rebalance", BUCKET_COLUMN) if count > 1 else bucketed_df
        )
        writer = rebalanced_df.sortWithinPartitions(
            BUCKET_COLUMN, *self.keys
        ).write.partitionBy(BUCKET_COLUMN)
        writer.option(SUCCESS_MARKER_OPTION, "false").parquet(version_path)
        self._written.add(version_path)
        self.schema = df.schema
        empty_folders = folders.difference(list_folder(self.spark, version_path))
        if empty_folders == folders:
            # Readers need at least one file to infer the schema.
            df.limit(0).write.parquet(f"{version_path}/{empty_folders.pop()}")
        fs, marker_path = get_file_system(
            self.spark, f"{version_path}/{SUCCESS_MARKER}"
        )
        for folder in empty_folders:
            fs.mkdirs(get_file_system(self.spark, f"{version_path}/{folder}")[1])
        fs.createNewFile(marker_path)

    def _differing(self, old_df: DataFrame, new_df: DataFrame) -> dict[str, str]:
        """Return the buckets in which two DataFrames differ, comparing the sums of their 64-bit row hashes."""
        row_hash = F.xxhash64(
            F.to_json(F.struct(*new_df.columns), LOSSLESS_JSON_OPTIONS)
        ).cast("decimal(28)")
        bucket = self._bucket(len(self.live_folders())).alias(BUCKET_COLUMN)
        hash_df = new_df.select(bucket, row_hash.alias("digest")).union(
            old_df.select(bucket, -row_hash)
        )
        return self._folders(
            hash_df.groupBy(BUCKET_COLUMN)
            .agg(F.sum("digest").alias("balance"))
            .filter("balance != 0")
        )

    def _buckets_of(self, keys: DataFrame) -> dict[str, str]:
        if len(live_buckets := self._live_buckets()) <= 1:
            return live_buckets
        return self._folders(
            keys.select(self._bucket(len(live_buckets)).alias(BUCKET_COLUMN)).distinct()
        )

    def _live_buckets(self) -> dict[str, str]:
        return {folder.rpartition("=")[2]: folder for folder in self.live_folders()}

    def _folders(self, df: DataFrame) -> dict[str, str]:
        """Map each bucket in ``df`` to its live folder. The buckets should already be distinct."""
        live_buckets = self._live_buckets()
        return {
            row[BUCKET_COLUMN]: live_buckets[row[BUCKET_COLUMN]]
            for row in df.select(BUCKET_COLUMN).collect()
        }

    def _scan(self, buckets: dict[str, str]) -> DataFrame:
        return self._read(list(buckets.values())) if buckets else self.read().limit(0)

    def _bucket(self, count: int) -> Column:
        bucket_id = F.pmod(
            F.xxhash64(*[F.col(name).cast("string") for name in self.keys]),
            F.lit(count),
        )
        return F.concat(bucket_id.cast("string"), F.lit(f"-of-{count}"))

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_key = F.struct(*self.keys).alias("_key")
        return lookup_join(
            df.select("*", join_key), keys.select(join_key).distinct(), ["_key"], how
        ).drop("_key")
