"""Detect pages that were never ingested, which leave reports on their listing silently incomplete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.keys import BRANCH_KEY, PROJECT_KEY, REPOSITORY_KEY
from migration_lens.operators.joins import union_all
from migration_lens.operators.sequence import get_counter_block, with_window_columns
from migration_lens.sources.estate import Estate

# Maps each paginated table to the key columns that identify a listing.
LISTING_KEYS = {
    "git_refs": REPOSITORY_KEY,
    "git_commits": BRANCH_KEY,
    "git_items": BRANCH_KEY,
    "tfvc_items": PROJECT_KEY,
    "tfvc_changesets": PROJECT_KEY,
}


def find_missing_pages(estate: Estate) -> DataFrame:
    """Count the pages missing before each listing's last ingested page, and report the first missing one."""
    ingested_pages = union_all(
        estate.table(name).select(F.lit(name).alias("table_name"), *listing_key, "page")
        for name, listing_key in LISTING_KEYS.items()
    )
    pages = ingested_pages.distinct().select(
        F.struct("table_name", *BRANCH_KEY).alias("listing"), "page"
    )
    ordered_pages = with_window_columns(
        pages,
        ["listing"],
        ["page"],
        block=get_counter_block("page"),
        previous={"before": F.col("page")},
    )
    expected_page = F.coalesce(F.col("before") + 1, F.lit(0))
    gap_size = F.col("page") - expected_page
    return ordered_pages.groupBy(
        *[f"listing.{name}" for name in ("table_name", *BRANCH_KEY)]
    ).agg(
        F.count("*").alias("landed_pages"),
        F.sum(gap_size).alias("missing_pages"),
        F.min(F.when(gap_size > 0, expected_page)).alias("first_missing_page"),
    )
