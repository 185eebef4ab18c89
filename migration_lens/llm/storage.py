"""Spark settings and intermediate tables for full-text jobs, whose shuffles can be as large as the corpus."""

from pyspark.sql import SparkSession

from migration_lens.llm.batches import SLICE_BYTES
from migration_lens.scratch import Workspace

LOW_FOOTPRINT_SETTINGS = {
    # Without this, shuffle files remain until the next GC, so executors need disk space for all stages at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Default batch sizes assume short rows. With full texts, each buffer from scan to Python would hold tens of MB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def apply_low_footprint_settings(spark: SparkSession) -> None:
    """Apply any ``LOW_FOOTPRINT_SETTINGS`` not already set. They are never reverted, because evaluation is lazy."""
    for name, value in LOW_FOOTPRINT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


class LowFootprintWorkspace(Workspace):
    """A workspace that applies ``LOW_FOOTPRINT_SETTINGS`` to its session."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        apply_low_footprint_settings(spark)
