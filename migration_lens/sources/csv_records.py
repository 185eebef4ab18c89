"""Split CSV files of any size into records, including blank ones.

Files are read as text lines so Spark can split them across tasks. Counting quotes is not enough to detect
multiline fields, because a quote opens a quoted field only at the start of the field (not in ``5" disk``).
Each line is therefore evaluated from both parser states, inside and outside quotes. A line preserves the
state, toggles it, or resets it to a fixed value, so the state follows from the last reset and the number
of toggles since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.operators.sequence import get_counter_block, with_window_columns
from migration_lens.scratch import Workspace, materialize

LINE_PATTERN = r"([^\r\n]*+(?:\r\n?|\n))"
TRAILING_NEWLINE_PATTERN = r"(?:\r\n?|\n)\z"
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records as ``(file_path, place, record)``, where ``place`` is the zero-based index within the file.

    Line breaks inside quoted fields are preserved exactly. An unterminated quote does not merge lines.
    """
    with Workspace(spark) as workspace:
        lines_df = workspace.hold(
            _flag_record_starts(workspace, workspace.hold(_read_lines(spark, path)))
        )
        numbered_df = _scan(lines_df, totals={"place": F.col("starts").cast("int")})
        records_df = numbered_df.groupBy("file_path", "place").agg(
            F.sort_array(F.collect_list(F.struct("position", "line"))).alias("lines")
        )
        record = F.regexp_replace(
            F.array_join("lines.line", ""), TRAILING_NEWLINE_PATTERN, ""
        )
        return materialize(
            records_df.select(
                "file_path", (F.col("place") - 1).alias("place"), record.alias("record")
            )
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its terminator, its ``position`` in the file, and a ``block`` key for adjacent lines."""
    # Without an explicit lineSep, the reader also strips carriage returns, which may be part of a field.
    text_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    split_lines = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(LINE_PATTERN)
    )
    return text_df.select("*", F.posexplode(split_lines).alias("part", "line")).select(
        "file_path",
        F.struct("file_block_start", get_counter_block("id").alias("run")).alias(
            "block"
        ),
        F.struct("file_block_start", "id", "part").alias("position"),
        "line",
    )


def _flag_record_starts(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Add a ``starts`` column that flags the first line of each record."""
    opens_quote = F.col("line").rlike(UNCLOSED_QUOTE_PATTERN)
    stays_in_quotes = F.concat(F.lit('"'), "line").rlike(UNCLOSED_QUOTE_PATTERN)
    transitions_df = lines_df.withColumns(
        {"opens": opens_quote.cast("int"), "stays_open": stays_in_quotes.cast("int")}
    )
    toggle_counts_df = workspace.hold(
        _scan(transitions_df, totals={"swaps": F.expr("int(opens > stays_open)")})
    )
    quote_state_df = _scan(
        toggle_counts_df,
        previous={"settled": F.expr("IF(opens = stays_open, opens + swaps, NULL)")},
    )
    in_quotes = F.expr(
        "(coalesce(settled, 0) + swaps - int(opens > stays_open)) % 2 = 1"
    )
    last_quote_df = (
        lines_df.filter(F.col("line").contains('"'))
        .groupBy("file_path")
        .agg(F.max("position").alias("last_quote"))
    )
    is_continuation = in_quotes & (F.col("position") <= F.col("last_quote"))
    return quote_state_df.join(last_quote_df, "file_path", "left").select(
        *lines_df.columns, (~is_continuation).alias("starts")
    )


def _scan(lines_df: DataFrame, **window_columns: dict) -> DataFrame:
    return with_window_columns(
        lines_df, ["file_path"], ["position"], block=F.col("block"), **window_columns
    )
