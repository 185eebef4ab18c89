"""Crawl health checks: completeness, request outcomes and response times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.dates import clock_text, format_duration, truncate_to_hour
from migration_lens.functions.json_values import is_object
from migration_lens.keys import PROJECT_KEY
from migration_lens.operators.graphs import propagate_min_label
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate
from migration_lens.sources.pages import LISTING_KEY, is_valid_page, parse_page_entries

FIRST_PAGE_TOKEN = ""
HOUR_KEY = ("collection", "resource", "hour_start")


def get_token_states(estate: Estate) -> DataFrame:
    """Return, per listing and token, whether the pagination chain ``reached`` it and its count of valid ``pages``.

    Every listing's chain starts at ``FIRST_PAGE_TOKEN``.
    """
    pages = materialize(
        estate.table("api_pages").select(
            F.struct(*LISTING_KEY).alias("scope"),
            F.coalesce("page_token", F.lit(FIRST_PAGE_TOKEN)).alias("source"),
            F.col("next_token").alias("target"),
            F.col("page_id").alias("position"),
            is_valid_page().alias("good"),
        )
    )
    start_tokens = pages.select(
        "scope", F.lit(FIRST_PAGE_TOKEN).alias("vertex"), F.lit(0).alias("label")
    )
    reachable_tokens = propagate_min_label(
        pages.filter("good AND target != ''").drop("good"), start_tokens
    )
    return (
        union_all(
            [
                reachable_tokens,
                pages.filter("good").selectExpr("scope", "source AS vertex", "good"),
            ]
        )
        .groupBy(
            *[f"scope.{name}" for name in LISTING_KEY], F.col("vertex").alias("token")
        )
        .agg(F.expr("count(label) > 0 AS reached"), F.count("good").alias("pages"))
    )


def audit_token_chains(token_states: DataFrame) -> DataFrame:
    """Check whether each listing's valid pages form complete pagination chains, given ``get_token_states`` output."""
    return (
        token_states.groupBy(*LISTING_KEY)
        .agg(
            F.expr("sum(IF(reached, pages, 0)) AS reached_pages"),
            F.expr("sum(IF(reached, 0, pages)) AS stranded_pages"),
            F.count_if(
                (F.col("pages") == 0) & (F.col("token") != FIRST_PAGE_TOKEN)
            ).alias("open_tokens"),
        )
        .withColumn(
            "complete",
            F.expr("reached_pages > 0 AND stranded_pages = 0 AND open_tokens = 0"),
        )
    )


def find_resume_points(token_states: DataFrame) -> DataFrame:
    """Return the outstanding requests, given ``get_token_states`` output. A null token means the first page."""
    return token_states.filter("pages = 0").select(
        *LISTING_KEY, F.nullif("token", F.lit(FIRST_PAGE_TOKEN)).alias("page_token")
    )


def compute_page_metrics(api_pages: DataFrame) -> DataFrame:
    """Compute each page's contribution to the hourly metrics."""
    object_count = F.array_size(F.filter(parse_page_entries(), is_object))
    return api_pages.withColumns(
        {"hour_start": truncate_to_hour("fetched_at"), "objects": object_count}
    ).selectExpr(
        *HOUR_KEY,
        "1L AS page_count",
        "bigint(objects IS NOT NULL) AS good",
        "bigint(status <=> 200 AND objects IS NULL) AS malformed",
        "bigint(NOT status <=> 200) AS failed",
        "coalesce(objects, 0L) AS element_count",
    )


def hourly_figures(api_pages: DataFrame) -> DataFrame:
    """Sum the ``compute_page_metrics`` output by hour. Accepts a batch or streaming DataFrame."""
    metrics = compute_page_metrics(api_pages)
    return metrics.groupBy(*HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in metrics.columns if name not in HOUR_KEY]
    )


def summarize_crawl_run(estate: Estate) -> DataFrame:
    """Return each project's crawl end time, duration and request count as label/value rows."""
    runs = (
        estate.table("api_pages")
        .filter("project IS NOT NULL")
        .groupBy(*PROJECT_KEY)
        .agg(
            F.min("fetched_at").alias("started"),
            F.max("fetched_at").alias("ended"),
            F.count("*").alias("requests"),
        )
    )
    return runs.select(
        *PROJECT_KEY,
        F.format_string("Project %s Report.", "project").alias("Report Title"),
        clock_text("ended").alias("Run Date"),
        format_duration("started", "ended").alias("Run Duration"),
        F.col("requests").cast("string").alias("Requests"),
    ).unpivot(list(PROJECT_KEY), None, "label", "value")


def fit_response_times(estate: Estate) -> DataFrame:
    """Fit a linear regression of response time on body size (in thousands of characters) per resource.

    The RMSE is computed in a second pass, because deriving it from variances loses precision for a close fit.
    """
    successful_pages = estate.table("api_pages").filter(
        "status = 200 AND body IS NOT NULL AND elapsed_ms IS NOT NULL"
    )
    points = materialize(
        successful_pages.selectExpr(
            "resource", "length(body) / 1000 AS x", "double(elapsed_ms) AS y"
        )
    )
    slope = F.expr("IF(min(x) = max(x), 0D, regr_slope(y, x))")
    coefficients = points.groupBy("resource").agg(
        (F.avg("y") - slope * F.avg("x")).alias("base_ms"), slope.alias("ms_per_kchar")
    )
    return (
        lookup_join(points, coefficients, ["resource"])
        .groupBy("resource")
        .agg(
            F.count("*").alias("page_count"),
            F.max("base_ms").alias("base_ms"),
            F.max("ms_per_kchar").alias("ms_per_kchar"),
            F.expr("sqrt(avg(pow(y - base_ms - ms_per_kchar * x, 2))) AS rmse_ms"),
        )
    )
