import pyarrow as pa
from pyspark.sql import functions as F

from migration_lens.llm.batches import SLICE_BYTES
from migration_lens.llm.queries import read_corpus_table
from migration_lens.llm.storage import LOW_FOOTPRINT_SETTINGS, LowFootprintWorkspace
from tests.support import session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 100_000


def get_max_batch_size(spark):
    texts_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    with LowFootprintWorkspace(spark) as workspace:
        return workspace.hold(batch_sizes_df).agg(F.max("n")).first()[0]


def test_workspace_limits_arrow_batch_size(spark):
    assert get_max_batch_size(spark) < SLICE_BYTES + 2 * TEXT_BYTES


def test_explicit_session_config_takes_precedence(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        assert get_max_batch_size(spark) >= 200 * TEXT_BYTES
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64m"


def test_read_corpus_table_applies_low_footprint_settings(spark, corpus):
    for key in LOW_FOOTPRINT_SETTINGS:
        spark.conf.unset(key)
    read_corpus_table(spark, corpus, "documents")
    assert {
        key: spark.conf.get(key) for key in LOW_FOOTPRINT_SETTINGS
    } == LOW_FOOTPRINT_SETTINGS
