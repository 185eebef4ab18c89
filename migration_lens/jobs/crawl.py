"""Jobs that process the raw API response pages of a crawl."""

from pyspark.sql import DataFrame, SparkSession

from migration_lens.plans.crawl import elements, health
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Output, Sheet
from migration_lens.sources.pages import bad_pages
from migration_lens.sources.schemas import RESOURCE_SCHEMAS
from migration_lens.sources.tables import PartitionLayout

RESOURCE_LAYOUT = PartitionLayout(("resource",), sorted_by=("collection", "project"))


def page_landing_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse raw pages into one typed table per resource, and quarantine unparseable pages and entries.

    Returns the deduplicated elements. Elements of resources without a declared schema are kept as JSON
    text in the ``elements`` table.
    """
    api_pages_df = Estate.open(spark, source).table("api_pages")
    writer = Output(spark, output)
    entries_df = materialize(elements.extract_keyed_entries(api_pages_df))
    elements_table = writer.write(
        elements=Sheet(elements.deduplicate_entries(entries_df), RESOURCE_LAYOUT),
        quarantined_pages=bad_pages(api_pages_df),
        quarantined_entries=entries_df.filter("reason IS NOT NULL").drop(
            "element_key", "name"
        ),
    )["elements"]
    writer.write(
        **{
            name: elements.parse_elements(elements_table.read(resource=name), name)
            for name in RESOURCE_SCHEMAS
        }
    )
    return elements_table.read().drop("element")


def page_chain_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Audit the continuation token chain of every paginated listing, and write the crawl's resume points."""
    tokens_df = health.get_token_states(Estate.open(spark, source))
    tables = Output(spark, output).write(
        audit=health.audit_token_chains(tokens_df),
        resume_points=health.find_resume_points(tokens_df),
    )
    return tables["audit"].read()


def fetch_time_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Regress response time on response size per resource, and write the coefficients."""
    return Output(spark, output).publish(
        "coefficients", health.fit_response_times(Estate.open(spark, source))
    )
