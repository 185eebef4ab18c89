"""Column helpers for sheets whose schema is only known at read time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

# By default, ``to_json`` drops microseconds and uses the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def cell(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def to_canonical_string(field: StructField) -> Column:
    """Serialize a column to a lossless string so that values can be compared across types. Nulls are preserved.

    Whole numbers serialize identically as integers and floats. Timestamps use UTC, binary values Base64, and nested
    values JSON. The entries of a top-level map are sorted by key.
    """
    value = cell(field.name)
    match field.dataType.typeName():
        case "float" | "double" | "decimal":
            long_value = value.try_cast("bigint")
            return F.when(long_value == value, long_value.cast("string")).otherwise(
                value.cast("string")
            )
        case "timestamp" | "timestamp_ntz" | "binary":
            return F.when(
                value.isNotNull(),
                F.btrim(F.to_json(F.array(value), LOSSLESS_JSON_OPTIONS), F.lit('["]')),
            )
        case "map":
            keys = F.sort_array(F.map_keys(value))
            return F.to_json(
                F.map_from_arrays(keys, F.transform(keys, lambda key: value[key])),
                LOSSLESS_JSON_OPTIONS,
            )
        case "array" | "struct":
            return F.to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast("string")
