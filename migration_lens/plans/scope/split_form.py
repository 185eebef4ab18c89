"""Classify the lines of a migration form that is split into source and target sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.paths import build_git_remote_url, project_root
from migration_lens.sources.forms import first_entries, get_migration_entries


def classify_form_lines(form_rows: DataFrame, form: str) -> DataFrame:
    """Classify each line as rejected, a new pair or a duplicate, and add its source and target addresses."""
    if form == "git_migration":
        source = build_git_remote_url("http", "server_url", "project", "repo")
        target = build_git_remote_url(
            "https", "target_url", "target_project", "target_repo"
        )
    else:
        source = project_root("project")
        target = project_root("target_project")
    entries = get_migration_entries(form_rows, form).select(
        "row_id",
        "collection",
        "target_collection",
        source.alias("source_address"),
        target.alias("target_address"),
    )
    pairs = first_entries(form_rows, form).select(
        "row_id", F.lit(True).alias("is_pair")
    )
    lines = (
        form_rows.select("form", "row_id")
        .join(entries, "row_id", "left")
        .join(pairs, "row_id", "left")
    )
    return lines.selectExpr(
        "form",
        "row_id AS line",
        "CASE WHEN collection IS NULL THEN 'rejected' WHEN is_pair THEN 'pair' ELSE 'repeat' END AS status",
        *entries.columns[1:],
    )
