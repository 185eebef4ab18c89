"""Manage scratch folders and materialized tables on the cluster's shared storage."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from migration_lens.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors.

    A checkpoint directory must be configured except in local mode, which falls back to the system temp
    directory and leaves no files behind.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/migration-lens-{uuid.uuid4().hex}"
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it supports column
    pruning and gives the planner accurate size statistics.
    """
    return Workspace(df.sparkSession).hold(df)


class Workspace:
    """Track materialized tables so their storage can be released when they are no longer needed.

    When used as a context manager, it deletes all its tables on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def hold(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new scratch folder and read it back using this workspace's session."""
        folder = create_scratch_folder(self.spark)
        df.write.parquet(f"{folder}/rows")
        materialized_df = self.spark.read.schema(df.schema).parquet(f"{folder}/rows")
        self._folders[materialized_df] = folder
        return materialized_df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing any of ``dfs`` returned by ``hold``. They must not be read afterwards."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                fs, hadoop_path = get_file_system(self.spark, folder)
                fs.cancelDeleteOnExit(hadoop_path)
                fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.free(*self._folders)
