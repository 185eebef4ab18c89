"""Write DataFrame rows as files on shared storage and read them back.

Spark's file sources skip names that start with '.' or '_' and reject some that contain ':', all of which
occur in source code. Tasks therefore access the same storage through Arrow's file systems.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.functions.cells import cell
from migration_lens.functions.paths import ancestors, parent_folder
from migration_lens.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    union_all,
)
from migration_lens.scratch import get_file_system, materialize

MAX_PATH_BYTES = 1024
MAX_NAME_BYTES = 200
UNSAFE_NAMES = ("", ".", "..")
ENTRIES_PER_WALK = 20_000
BYTES_PER_BATCH = 32 * 2**20
WRITE_BUFFER_BYTES = 1 << 16

Batches = Iterator[pa.RecordBatch]


def validate_file_paths(
    df: DataFrame, tree_keys: Sequence[str], path_col: str
) -> DataFrame:
    """Add an ``obstacle`` column with the reason a path is not a valid file in its tree, or null if it is valid."""
    checked_df = df.withColumn("obstacle", _get_invalid_path_reason(F.col(path_col)))
    parents_df = (
        checked_df.filter("obstacle IS NULL")
        .select(*tree_keys, parent_folder(path_col).alias("holder"))
        .distinct()
    )
    folders_df = parents_df.select(
        *tree_keys,
        F.explode(ancestors("holder")).alias(path_col),
        F.lit("also a folder").alias("clash"),
    )
    joined_df = lookup_join(
        checked_df, folders_df.distinct(), [*tree_keys, path_col], "left"
    )
    return joined_df.withColumn("obstacle", F.coalesce("obstacle", "clash")).drop(
        "clash"
    )


def write_tree(df: DataFrame, folder: str) -> str:
    """Write ``(path, content)`` rows as files under ``<folder>/files`` and return that root.

    Each file is staged and then moved into place, so a retried task never leaves a partial file.
    Each task has its own staging folder, because file systems serialize concurrent changes to one folder.
    """
    uri = _resolve_folder_uri(df.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        arrow_fs, base_path = pafs.FileSystem.from_uri(uri)
        staging_folder = f"{base_path}/_incoming/{uuid.uuid4().hex}"
        arrow_fs.create_dir(staging_folder)
        temp_path = f"{staging_folder}/file"
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                destination = _join_path(f"{base_path}/files", path)
                arrow_fs.create_dir(destination.rpartition("/")[0])
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content)
                arrow_fs.move(temp_path, destination)
            yield pa.record_batch({"written": [batch.num_rows]})
        arrow_fs.delete_dir(staging_folder)

    fs, root = get_file_system(df.sparkSession, f"{folder}/files")
    fs.mkdirs(root)
    repartitioned_df = df.select("path", "content").repartition(
        get_shuffle_partitions(df), "path"
    )
    repartitioned_df.mapInArrow(write_partition, "written bigint").write.format(
        "noop"
    ).mode("append").save()
    fs.createNewFile(get_file_system(df.sparkSession, f"{folder}/_SUCCESS")[1])
    return f"{folder}/files"


def write_parquet_files(df: DataFrame, root: str, path_col: str) -> None:
    """Write one Parquet file under ``root`` for each distinct value of ``path_col``, named by that value.

    Spark's partitioned write commits folders sequentially on the driver, which takes far longer than writing
    the rows when there are many small partitions. Here each task commits its own files.
    """

    def write_group(tree_writer: _TreeWriter, path: str, batches: Batches) -> None:
        first = next(batches)
        with tree_writer.new_file(path) as stream, pq.ParquetWriter(
            stream, first.schema, store_schema=False
        ) as writer:
            writer.write_batch(first)
            for batch in batches:
                writer.write_batch(batch)

    repartitioned_df = df.withColumnRenamed(path_col, "_path").repartition(
        get_shuffle_partitions(df), "_path"
    )
    _write_grouped_by_path(
        repartitioned_df.sortWithinPartitions("_path"), root, write_group
    )


def write_csv_folders(
    df: DataFrame, root: str, partition_cols: Sequence[str], options: dict[str, str]
) -> None:
    """Write CSV files with headers like ``partitionBy(partition_cols)``, but have each task commit its own files.

    Each Spark partition must be sorted by ``partition_cols``, whose values must be safe as folder names.
    """
    spark = df.sparkSession
    max_records = int(options["maxRecordsPerFile"])
    data_cols = [name for name in df.columns if name not in partition_cols]
    header = (
        spark.sql("SELECT 1")
        .select(F.to_csv(F.struct(*map(F.lit, data_cols)), options))
        .first()[0]
        .encode()
    )

    def write_group(tree_writer: _TreeWriter, folder: str, batches: Batches) -> None:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        for index, first in enumerate(lines):
            with tree_writer.new_file(
                f"{folder}/part-{TaskContext.get().partitionId():05d}-c{index:03d}.csv"
            ) as stream:
                stream.writelines(
                    line + b"\n"
                    for line in chain([header, first], islice(lines, max_records - 1))
                    if line
                )

    partition_path = F.concat_ws(
        "/", *[F.concat(F.lit(f"{name}="), cell(name)) for name in partition_cols]
    )
    csv_line = F.to_csv(F.struct(*map(cell, data_cols)), options).cast("binary")
    _write_grouped_by_path(
        df.select(partition_path.alias("_path"), csv_line.alias("line")),
        root,
        write_group,
    )


def is_open_to_tasks(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow supports the file system that ``folder`` is on."""
    try:
        pafs.FileSystem.from_uri(_resolve_folder_uri(spark, folder))
    except (pa.ArrowException, OSError):
        return False
    return True


def scan_tree(
    spark: SparkSession, root: str, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """Recursively read every file under ``root`` as a ``(path, content)`` row.

    A task walks a folder until it has seen ``entries_per_walk`` entries, then returns the unvisited
    folders, so that listing a large tree is distributed across many tasks.
    """
    uri = _resolve_folder_uri(spark, root)
    max_batch_bytes = BYTES_PER_BATCH

    def list_paths(batches: Batches) -> Batches:
        arrow_fs, base_path = pafs.FileSystem.from_uri(uri)
        for start_folder in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            pending_folders = [start_folder]
            files = []
            entry_count = 0
            while pending_folders and entry_count < entries_per_walk:
                folder = pending_folders.pop()
                for entry in arrow_fs.get_file_info(
                    pafs.FileSelector(f"{base_path}/{folder}")
                ):
                    entry_count += 1
                    if entry.is_file:
                        files.append(folder + entry.base_name)
                    else:
                        pending_folders.append(f"{folder}{entry.base_name}/")
            yield pa.record_batch(
                {"path": pa.array(files + pending_folders, pa.string())}
            )

    def read_files(batches: Batches) -> Batches:
        arrow_fs, base_path = pafs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with arrow_fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                buffer.append({"path": path, "content": stream.read()})
            buffered_bytes += len(path) + len(buffer[-1]["content"])
            if buffered_bytes >= max_batch_bytes:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    is_folder = F.col("path").endswith("/")
    path_dfs = [
        materialize(
            spark.sql("SELECT '' AS path").mapInArrow(list_paths, "path string")
        )
    ]
    num_partitions = get_shuffle_partitions(path_dfs[0])
    while not (pending_df := path_dfs[-1].filter(is_folder)).isEmpty():
        path_dfs.append(
            materialize(
                pending_df.repartition(num_partitions, "path").mapInArrow(
                    list_paths, "path string"
                )
            )
        )
    return (
        union_all(path_dfs)
        .filter(~is_folder)
        .repartition(num_partitions, "path")
        .mapInArrow(read_files, "path string, content binary")
    )


class _TreeWriter:
    """Writes files under a root folder from within a Spark task."""

    def __init__(self, uri: str):
        self._storage, self._base = pafs.FileSystem.from_uri(uri)
        self._hidden = f".{uuid.uuid4().hex}"

    @contextmanager
    def new_file(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is renamed to ``path`` once fully written."""
        destination = _join_path(self._base, path)
        folder = destination.rpartition("/")[0]
        temp_path = f"{folder}/{self._hidden}"
        self._storage.create_dir(folder)
        with self._storage.open_output_stream(
            temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        self._storage.move(temp_path, destination)


def _write_grouped_by_path(
    df: DataFrame, root: str, write_group: Callable[[_TreeWriter, str, Batches], None]
) -> None:
    """Stream each group of consecutive rows with the same ``_path`` to ``write_group``, dropping that column."""
    uri = _resolve_folder_uri(df.sparkSession, root)

    def split_by_path(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["_path"])
            data_batch = batch.drop_columns(["_path"])
            run_ends = path_runs.run_ends.to_pylist()
            for path, start, end in zip(
                path_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield path, data_batch.slice(start, end - start)

    def write_partition(batches: Batches) -> Batches:
        tree_writer, group_count = _TreeWriter(uri), 0
        for path, group in groupby(split_by_path(batches), itemgetter(0)):
            write_group(tree_writer, path, map(itemgetter(1), group))
            group_count += 1
        yield pa.record_batch({"written": [group_count]})

    df.mapInArrow(write_partition, "written bigint").write.format("noop").mode(
        "append"
    ).save()


def _join_path(root: str, path: str) -> str:
    if not set(UNSAFE_NAMES).isdisjoint(path.split("/")):
        raise ValueError(f"{path!r} does not stay inside the tree")
    return f"{root}/{path}"


def _get_invalid_path_reason(path: Column) -> Column:
    segments = F.split(path, "/")
    return (
        F.when(path.rlike(r"[\x00-\x1F]"), "control character")
        .when(F.octet_length(path) > MAX_PATH_BYTES, "path too long")
        .when(F.arrays_overlap(segments, F.lit(list(UNSAFE_NAMES))), "unsafe name")
        .when(
            F.exists(
                segments, lambda segment: F.octet_length(segment) > MAX_NAME_BYTES
            ),
            "name too long",
        )
    )


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, using the scheme that Arrow expects."""
    fs, hadoop_path = get_file_system(spark, folder)
    scheme, _, remainder = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{remainder}"
