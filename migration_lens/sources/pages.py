"""Parse raw API response pages: JSON envelopes of the form ``{"count": n, "value": [...]}``.

A page is valid if its status is 200 and its body is a single complete JSON object whose ``value`` is an
array. The objects in that array are its elements. No data is extracted from invalid pages.

Pages have no size limit, but each element is parsed as a variant (max 128 MiB); a larger one invalidates its page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.json_values import (
    is_object,
    get_json_field,
    get_variant_field,
)
from migration_lens.sources.schemas import RESOURCE_SCHEMAS

LISTING_KEY = ("collection", "project", "resource")


def parse_page_entries() -> Column:
    """Parse a page's ``value`` as an array of variants, or return null if the page is invalid."""
    return F.when(
        F.col("status") == 200, get_json_field("body", "value", "array<variant>")
    )


def is_valid_page() -> Column:
    return parse_page_entries().isNotNull()


def entries(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per ``entry``, including non-objects, with its 0-based ``position``."""
    return pages.select(
        *LISTING_KEY,
        "page_id",
        F.posexplode(parse_page_entries()).alias("position", "entry")
    )


def extract_typed_fields(resource: str) -> list[Column]:
    """Extract the fields in a resource's schema from the variant column ``entry``."""
    entry = F.col("entry")
    return [
        get_variant_field(entry, f.name, f.dataType).alias(f.name)
        for f in RESOURCE_SCHEMAS[resource]
    ]


def listed(pages: DataFrame, resource: str) -> DataFrame:
    """Return a resource's elements with their schema fields as columns, including duplicates."""
    elements_df = entries(pages.filter(F.col("resource") == resource)).filter(
        is_object("entry")
    )
    return elements_df.select(
        "collection", "project", "page_id", "position", *extract_typed_fields(resource)
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages with all their columns and a failure ``reason``."""
    reason = (
        F.when(F.col("status").isNull(), "no answer")
        .when(F.col("status") != 200, F.concat(F.lit("status "), "status"))
        .when(
            get_json_field("body", "value", "string").isNull(),
            "no complete JSON object with a value",
        )
        .when(
            get_json_field("body", "value", "array<string>").isNull(),
            "value is no array",
        )
        .otherwise("an element is too large")
    )
    return pages.filter(~is_valid_page()).withColumn("reason", reason)
