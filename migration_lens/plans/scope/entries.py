"""Migration pairs and server addresses derived from the form rows alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions import paths
from migration_lens.keys import REPOSITORY_KEY, TARGET_REPOSITORY_KEY
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.sources.estate import Estate
from migration_lens.sources.forms import URL_COLUMNS, get_migration_entries

MIGRATION_FORMS = ("git_migration", "tfvc_migration", "workitem_migration")


def migration_pairs(estate: Estate) -> DataFrame:
    """Return one source-target pair per form and source, flagging conflicting entries and shared targets."""
    form_rows = estate.table("form_rows")
    entries = union_all(
        get_migration_entries(form_rows, form).withColumn("form", F.lit(form))
        for form in MIGRATION_FORMS
    )
    target = F.struct(*TARGET_REPOSITORY_KEY)
    pairs = entries.groupBy("form", *REPOSITORY_KEY).agg(
        F.min("row_id").alias("row_id"),
        F.min_by(target, "row_id").alias("target"),
        F.count("*").alias("entries"),
        (F.min(target) != F.max(target)).alias("contradicted"),
    )
    target_usage = pairs.groupBy("form", "target").agg(
        (F.count("*") > 1).alias("shared_target")
    )
    return lookup_join(pairs, target_usage, ["form", "target"]).select(
        "row_id",
        "form",
        *REPOSITORY_KEY,
        "target.*",
        "entries",
        "contradicted",
        "shared_target"
    )


def parse_server_addresses(
    estate: Estate, hosted_domain: str = paths.HOSTED_DOMAIN
) -> DataFrame:
    """Parse each distinct URL in the form rows into its components and count its occurrences."""
    form_rows = estate.table("form_rows")
    url_cols = [
        paths.normalize_url(col_name)
        for col_name in URL_COLUMNS
        if col_name in form_rows.columns
    ]
    urls = form_rows.select(F.explode(F.array(*url_cols)).alias("url")).filter(
        "url != ''"
    )
    bare_url = paths.strip_scheme("url")
    return (
        urls.groupBy("url")
        .agg(F.count("*").alias("mentions"))
        .select(
            "url",
            bare_url.alias("bare_url"),
            F.substring_index(bare_url, "/", 1).alias("host"),
            F.get(F.split(bare_url, "/"), 1).alias("first_segment"),
            paths.parent_path("url").alias("instance"),
            paths.last_segment("url").alias("collection"),
            paths.server_kind("url", hosted_domain).alias("kind"),
            "mentions",
        )
    )
