"""Column statistics for laying out a report sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

PADDING = 2
MAX_WIDTH = 30


def profile_columns(df: DataFrame, max_width: int = MAX_WIDTH) -> DataFrame:
    """Return one row per column, in a single pass: null count, max length, display width, number- and date-like counts."""
    renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    profiles = [
        _build_column_profile(field, name)
        for field, name in zip(renamed_df.schema, df.columns)
    ]
    content_width = F.greatest("max_length", F.length("column_name"))
    return (
        renamed_df.agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("width", F.least(content_width + PADDING, F.lit(max_width)))
        .select(
            "column_name",
            "null_count",
            "max_length",
            "width",
            "number_like",
            "date_like",
        )
    )


def _build_column_profile(field: StructField, name: str) -> Column:
    string_expr = f"CAST({field.name} AS STRING)"
    if isinstance(field.dataType, IntegralType):
        number_like = f"{field.name} IS NOT NULL"
        date_like = "false"
    else:
        number_like = rf"{string_expr} RLIKE '^-?[0-9]+\\z'"
        date_like = f"contains({string_expr}, '-') AND contains({string_expr}, ':')"
    return F.struct(
        F.lit(name).alias("column_name"),
        F.expr(f"count_if({field.name} IS NULL) AS null_count"),
        F.expr(f"coalesce(max(length({string_expr})), 0) AS max_length"),
        F.expr(f"count_if({number_like}) AS number_like"),
        F.expr(f"count_if({date_like}) AS date_like"),
    )
