"""Extract and deduplicate the entities in raw API pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.json_values import as_string, is_object
from migration_lens.functions.text import empty_to_null, fill_null, lookup_value
from migration_lens.keys import PAGE_ORDER
from migration_lens.sources import pages
from migration_lens.sources.pages import LISTING_KEY
from migration_lens.sources.schemas import RESOURCE_SCHEMAS

FALLBACK_KEY = "name"


def extract_keyed_entries(api_pages: DataFrame) -> DataFrame:
    """Return each array entry of the valid pages as a JSON string, with its key or the ``reason`` it has none."""
    entry = F.col("entry")
    key_paths = {
        resource: f"$.{fields[0].name}" for resource, fields in RESOURCE_SCHEMAS.items()
    }
    key_path = fill_null(lookup_value("resource", key_paths), f"$.{FALLBACK_KEY}")
    key = empty_to_null(as_string(F.try_variant_get(entry, key_path, "variant")))
    missing_key_reason = F.when(is_object(entry), "no key").otherwise("not an object")
    return (
        pages.entries(api_pages)
        .withColumn("element_key", key)
        .select(
            *LISTING_KEY,
            "element_key",
            as_string(F.try_variant_get(entry, "$.name", "variant")).alias("name"),
            *PAGE_ORDER,
            F.to_json(entry).alias("element"),
            F.when(F.isnull("element_key"), missing_key_reason).alias("reason"),
        )
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first ``extract_keyed_entries`` row per listing and key, with the key's occurrence count."""
    first_entry = F.min_by(
        F.struct("name", *PAGE_ORDER, "element"), F.struct(*PAGE_ORDER)
    )
    return (
        entries.filter("element_key IS NOT NULL")
        .groupBy(*LISTING_KEY, "element_key")
        .agg(first_entry.alias("first"), F.count("*").alias("sightings"))
        .select(*LISTING_KEY, "element_key", "first.*", "sightings")
    )


def parse_elements(deduplicated_entries: DataFrame, resource: str) -> DataFrame:
    """Parse one resource's ``deduplicate_entries`` rows into one column per schema field."""
    resource_entries = deduplicated_entries.filter(
        F.col("resource") == resource
    ).withColumn("entry", F.parse_json("element"))
    return resource_entries.select(
        "collection",
        "project",
        *pages.extract_typed_fields(resource),
        *PAGE_ORDER,
        "sightings",
    )
