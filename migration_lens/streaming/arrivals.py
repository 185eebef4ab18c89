"""Read a landing table as a file stream and write the results to a job's output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from migration_lens.errors import InputError
from migration_lens.scratch import exists, list_folder
from migration_lens.sources.estate import Estate
from migration_lens.sources.output import Output
from migration_lens.sources.schemas import LANDING_SCHEMAS

# By default Spark ignores files over a week older than the newest one, which copied or moved files often are.
MAX_FILE_AGE = "365000d"
POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamSpec:
    """The transformation and sink of one streaming query.

    Attributes:
        rows: Transforms the input stream. Spark manages the state of any aggregation or deduplication in it.
        upsert: Writes each micro-batch of new or updated results. Must be idempotent, because the last batch is
            replayed after a failure. If omitted, Spark's file sink appends the results exactly once.
    """

    rows: Callable[[DataFrame], DataFrame]
    upsert: Callable[[DataFrame], object] | None = None

    def writer(self, stream_df: DataFrame, path: str) -> DataStreamWriter:
        writer = self.rows(stream_df).writeStream
        if self.upsert is None:
            return writer.format("parquet").option("path", path)
        return writer.outputMode("update").foreachBatch(
            lambda batch, _: self.upsert(batch)
        )


def run_streams(
    estate: Estate,
    table: str,
    out: Output,
    files_per_batch: int | None,
    every: str | None,
    **specs: StreamSpec,
) -> None:
    """Run ``specs``, keyed by output table name, over the unprocessed files of a landing table.

    Returns once all available files are processed. With a trigger interval such as ``every="1 minute"``, it
    runs until the queries are stopped. If one query fails, all are stopped. An upsert query that received no
    rows writes an empty batch so that the job's tables exist.
    """
    checkpoint_path = _resolve_checkpoint_path(out, table)
    reader = estate.spark.readStream.schema(LANDING_SCHEMAS[table]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    stream_df = reader.parquet(f"{estate.folder}/{{{table}.parquet}}")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = {}
    try:
        for name, spec in specs.items():
            writer = spec.writer(stream_df, f"{out.folder}/{name}").trigger(**trigger)
            queries[name] = writer.option(
                "checkpointLocation", f"{checkpoint_path}/{name}"
            ).start()
        active_queries = list(queries.values())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries.values():
            query.stop()
    for name, spec in specs.items():
        if spec.upsert and not any(
            progress.numInputRows for progress in queries[name].recentProgress
        ):
            spec.upsert(spec.rows(estate.table(table).limit(0)))


def _resolve_checkpoint_path(out: Output, table: str) -> str:
    """Return the checkpoint path, raising if the output directory is non-empty but has no checkpoint.

    A new checkpoint would start with empty state while the tables already contain earlier batches.
    """
    checkpoint_path = f"{out.folder}/checkpoint/{table}"
    if not exists(out.spark, checkpoint_path) and list_folder(out.spark, out.folder):
        raise InputError(
            f"{out.folder} is not empty and holds no checkpoint of this stream"
        )
    return checkpoint_path
