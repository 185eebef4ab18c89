"""Configure the Spark session and run independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time spent building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job that writes several sheets exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
DEFAULT_CONFIG = {
    # JSON allows duplicate keys, but Spark's variant parser rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions at twice the median size, instead of the default five times and 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the library's jobs."""
    builder = SparkSession.builder.appName("migration_lens").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's defaults without overriding values set by the cluster or the caller."""
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently, so one job's stragglers overlap with another job's tasks.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
