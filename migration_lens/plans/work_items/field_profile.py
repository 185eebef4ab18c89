"""Profile work item fields: usage statistics and type inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.dates import instant
from migration_lens.functions.fields import TYPE, field
from migration_lens.functions.text import is_non_empty, fill_null
from migration_lens.keys import PROJECT_KEY
from migration_lens.labels import NOT_AVAILABLE
from migration_lens.operators.joins import lookup_join
from migration_lens.sources.estate import Estate

# Bit flag for each column type, in order of preference. TEXT is the fallback for any value.
TYPE_BITS = {"BIGINT": 1, "FLOAT": 2, "BOOLEAN": 4, "TIMESTAMP": 8}


def infer_column_types(estate: Estate) -> DataFrame:
    """Infer the narrowest database type that fits all values of each field, per project."""
    items_df = estate.current_items(
        fits=F.transform_values(
            "fields", lambda _, value: _get_compatible_type_bits(value)
        )
    )
    item_counts_df = (
        estate.current_items().groupBy(*PROJECT_KEY).agg(F.count("*").alias("items"))
    )
    field_stats_df = (
        items_df.select(*PROJECT_KEY, F.explode("fits").alias("field", "fits"))
        .groupBy(*PROJECT_KEY, "field")
        .agg(F.bit_and("fits").alias("fits"), F.count("fits").alias("value_count"))
    )
    when_clauses = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in TYPE_BITS.items()
    )
    return lookup_join(field_stats_df, item_counts_df, PROJECT_KEY).selectExpr(
        *PROJECT_KEY,
        "field",
        f"CASE {when_clauses} ELSE 'TEXT' END AS column_type",
        "value_count",
        "value_count < items AS nullable",
    )


def compute_field_usage(estate: Estate) -> DataFrame:
    """Compute each field's fill rate, distinct count, maximum length and most frequent value per work item type."""
    type_key = ["collection", "work_item_type"]
    item_type = fill_null(field(TYPE), NOT_AVAILABLE)
    item_counts_df = (
        estate.current_items(work_item_type=item_type)
        .groupBy(*type_key)
        .agg(F.count("*").alias("items"))
    )
    usage_df = (
        estate.current_items("fields", work_item_type=item_type)
        .select(*type_key, F.explode("fields").alias("field", "value"))
        .filter("value != ''")
        .groupBy(*type_key, "field", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy(*type_key, "field")
        .agg(
            F.sum("uses").alias("filled"),
            F.count("*").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            F.expr("min(struct(-uses, value)).value AS top_value"),
        )
    )
    return lookup_join(usage_df, item_counts_df, type_key).selectExpr(
        *type_key,
        "field",
        "filled",
        "filled / items AS fill_rate",
        "distinct_values",
        "max_length",
        "top_value",
    )


def _get_compatible_type_bits(value: Column) -> Column:
    """Return a bitmask of the types compatible with a value, or null if the value is blank."""
    return (
        F.when(
            value.rlike(r"^-?[0-9]{1,18}\z"), TYPE_BITS["BIGINT"] | TYPE_BITS["FLOAT"]
        )
        .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), TYPE_BITS["FLOAT"])
        .when(value.rlike(r"(?i)^(true|false)\z"), TYPE_BITS["BOOLEAN"])
        .when(instant(value).isNotNull(), TYPE_BITS["TIMESTAMP"])
        .when(is_non_empty(value), 0)
    )
