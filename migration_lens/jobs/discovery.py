"""Discovery reports that inventory the collections, repositories and projects listed in the scope forms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.functions.paths import HOSTED_DOMAIN, server_kind
from migration_lens.functions.text import fill_null
from migration_lens.jobs import headings
from migration_lens.keys import PROJECT_KEY, REPOSITORY_KEY
from migration_lens.labels import EMPTY_CELL, ROOT_SUFFIX, TFVC_REPOSITORY
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.plans.git import sheets as git_sheets
from migration_lens.plans.scope import expansion
from migration_lens.plans.tfvc import sheets as tfvc_sheets
from migration_lens.plans.work_items import sheets as item_sheets
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Report, Sheet
from migration_lens.sources.pages import bad_pages
from migration_lens.sources.tables import (
    BY_COLLECTION,
    BY_PROJECT,
    BY_REPOSITORY,
    PartitionLayout,
)

PROJECT_SHEET_LAYOUT = PartitionLayout(
    ("collection", "project_name"), ("repository_name", "branch_name"), continuous=True
)
BRANCH_SHEET_LAYOUT = PartitionLayout(
    (*PROJECT_KEY, "branch"), ("file_path",), continuous=True
)


def collection_discovery_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write a branch inventory per collection, with one sheet per project, and return its rows."""
    estate = Estate.open(spark, source)
    report = Report(spark, "collection", output, run_id)
    listings_df = estate.table("api_pages").filter(
        "resource IN ('projects', 'repositories', 'tfvc_branches')"
    )
    collections_df = estate.accepted("collection_scope").select("collection").distinct()
    inventory_df = report.write(
        inventory=expansion.build_collection_inventory(estate),
        rejected_form_rows=estate.rejected("collection_scope"),
        bad_pages=lookup_join(
            bad_pages(listings_df), collections_df, ["collection"], "semi"
        ),
    )["inventory"].read()
    report.write_sheets(
        "collections", inventory_df, PROJECT_SHEET_LAYOUT, headings.INVENTORY_HEADERS
    )
    return inventory_df


def git_discovery_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_id: str | None = None,
    csv: bool = False,
    hosted_domain: str = HOSTED_DOMAIN,
) -> DataFrame:
    """Write the files, commits and tags of each repository in scope, and return its row counts and total bytes.

    The summary labels a server as an organization if its URL contains ``hosted_domain``.
    """
    estate = Estate.open(spark, source)
    report = Report(spark, "git", output, run_id, csv)
    scope = _write_scope(report, estate, "git_scope", expansion.git_scope(estate))

    def filter_to_scoped_branches(df: DataFrame) -> DataFrame:
        branches_df = scope.select(
            F.struct(*REPOSITORY_KEY).alias("repository"),
            F.explode_outer("branches").alias("wanted"),
        )
        join_condition = (F.struct(*REPOSITORY_KEY) == F.col("repository")) & F.expr(
            "wanted IS NULL OR wanted = branch"
        )
        return df.join(branches_df, join_condition, "semi")

    # Keep commits from all branches, because commit counts and tags apply to the whole repository.
    scoped_estate = estate.within(
        scope.select(*REPOSITORY_KEY), "git_commits", "git_refs"
    )
    scoped_estate = scoped_estate.replace(
        git_items=filter_to_scoped_branches(estate.table("git_items"))
    )
    sheets = {
        name: build_sheet(scoped_estate)
        for name, build_sheet in git_sheets.REPORT_SHEETS.items()
    }
    sheets["commits"] = filter_to_scoped_branches(sheets["commits"])
    tables = report.write(
        **{
            name: Sheet(df, BY_REPOSITORY, headings.GIT_HEADERS[name])
            for name, df in sheets.items()
        }
    )

    summary_df = report.summary(
        scope,
        REPOSITORY_KEY,
        title=F.format_string("Project %s Git Report.", "project"),
        purpose=F.format_string(
            "The files, commits and tags of repository %s in project %s of %s %s.",
            "repo",
            "project",
            server_kind("server_url", hosted_domain),
            "collection",
        ),
        given=F.format_string(
            "Server URL: %s, Project Name: %s, Repository Name: %s",
            "server_url",
            "project",
            "repo",
        ),
    )
    report.write(summary=summary_df)
    return _sum_by_key(
        REPOSITORY_KEY,
        scope.select(*REPOSITORY_KEY),
        tables["source_code"]
        .read()
        .selectExpr(
            *REPOSITORY_KEY, "1 AS source_code_rows", "size_bytes AS total_bytes"
        ),
        tables["commits"].read().selectExpr(*REPOSITORY_KEY, "1 AS commit_rows"),
        tables["tags"].read().selectExpr(*REPOSITORY_KEY, "1 AS tag_rows"),
    ).select(
        *REPOSITORY_KEY, "source_code_rows", "commit_rows", "tag_rows", "total_bytes"
    )


def tfvc_discovery_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_id: str | None = None,
    csv: bool = False,
    boundary: bool = False,
) -> DataFrame:
    """Write the branches, files, changesets and shelvesets of each project in scope, and return their counts.

    With ``boundary``, branch paths match only at folder boundaries, so ``Main`` does not match ``Main2``.
    """
    estate = Estate.open(spark, source)
    report = Report(spark, "tfvc", output, run_id, csv)
    scope = _write_project_scope(report, estate, "tfvc_scope")
    projects_df = scope.select(*PROJECT_KEY)
    scoped_estate = estate.within(
        projects_df, "api_pages", "tfvc_items", "tfvc_changesets"
    )
    sliced_items_df = materialize(
        tfvc_sheets.assign_items_to_slices(scoped_estate, boundary)
    )
    branches_df = tfvc_sheets.summary(scoped_estate, sliced_items_df).withColumn(
        "repo", F.lit(TFVC_REPOSITORY)
    )
    shelvesets_df = tfvc_sheets.build_shelvesets_sheet(
        estate.within(projects_df.select("collection").distinct(), "api_pages")
    )
    tables = report.write(
        TFVC=Sheet(branches_df, BY_PROJECT, headings.TFVC_BRANCH_HEADERS),
        all_files=Sheet(
            tfvc_sheets.build_files_sheet(scoped_estate, sliced_items_df),
            BY_PROJECT,
            headings.TFVC_FILE_HEADERS,
        ),
        all_changesets=Sheet(
            tfvc_sheets.build_changesets_sheet(scoped_estate),
            BY_PROJECT,
            headings.TFVC_CHANGESET_HEADERS,
        ),
        shelvesets=Sheet(shelvesets_df, BY_COLLECTION, headings.TFVC_SHELVESET_HEADERS),
    )
    files_df = tables["all_files"].read()
    report.write_sheets(
        "branches",
        _format_branch_sheets(files_df),
        BRANCH_SHEET_LAYOUT,
        headings.TFVC_FILE_HEADERS,
    )

    summary_df = report.summary(
        projects_df,
        PROJECT_KEY,
        title=F.format_string("Project %s TFVC Report.", "project"),
        purpose=F.format_string(
            "The branches, files, changesets and shelvesets of project %s.", "project"
        ),
    )
    report.write(Summary=summary_df)
    totals_df = _sum_by_key(
        PROJECT_KEY,
        projects_df,
        tables["TFVC"].read().selectExpr(*PROJECT_KEY, "1 AS summary_rows"),
        files_df.selectExpr(
            *PROJECT_KEY, "1 AS file_rows", "size_bytes AS total_bytes"
        ),
        tables["all_changesets"].read().selectExpr(*PROJECT_KEY, "1 AS changeset_rows"),
    )
    shelveset_counts_df = tables["shelvesets"].read().groupBy("collection").count()
    return lookup_join(
        totals_df, shelveset_counts_df, ["collection"], "left"
    ).selectExpr(
        *PROJECT_KEY,
        "summary_rows",
        "file_rows",
        "changeset_rows",
        "coalesce(count, 0) AS shelveset_rows",
        "total_bytes"
    )


def work_item_discovery_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_id: str | None = None,
    csv: bool = False,
    hosted_domain: str = HOSTED_DOMAIN,
) -> DataFrame:
    """Write the work items of each project in scope, and return their counts by type.

    The summary labels a server as an organization if its URL contains ``hosted_domain``.
    """
    estate = Estate.open(spark, source)
    report = Report(spark, "work-item", output, run_id, csv)
    scope = _write_project_scope(report, estate, "workitem_scope")
    sheet_df = item_sheets.items(estate, scope.select(*PROJECT_KEY))
    items_df = report.write(
        work_items=Sheet(sheet_df, BY_PROJECT, headings.WORK_ITEM_HEADERS)
    )["work_items"].read()

    projects_with_items_df = items_df.select(*PROJECT_KEY).distinct()
    summary_df = report.summary(
        scope.join(projects_with_items_df, list(PROJECT_KEY), "semi"),
        PROJECT_KEY,
        title=F.format_string("Project %s work items Report.", "project"),
        purpose=F.format_string(
            "The work items of project %s of %s %s.",
            "project",
            server_kind("server_url", hosted_domain),
            "collection",
        ),
    )
    return report.write(
        Summary=summary_df,
        Count=Sheet(
            item_sheets.count_by_type(items_df),
            headings=headings.WORK_ITEM_COUNT_HEADERS,
        ),
        projects_without_items=scope.join(
            projects_with_items_df, list(PROJECT_KEY), "anti"
        ),
    )["Count"].read()


def _write_scope(
    report: Report, estate: Estate, form: str, scope: DataFrame
) -> DataFrame:
    """Write the run's scope, joined with each row's server URL, and the form's rejected rows. Return the scope."""
    server_urls_df = estate.accepted(form).selectExpr(
        "row_id AS first_row_id", "server_url"
    )
    tables = report.write(
        scope=lookup_join(scope, server_urls_df, ["first_row_id"]),
        rejected_form_rows=estate.rejected(form),
    )
    return tables["scope"].read()


def _write_project_scope(report: Report, estate: Estate, form: str) -> DataFrame:
    return _write_scope(
        report, estate, form, expansion.project_scope(estate, [form])
    ).filter("project IS NOT NULL")


def _format_branch_sheets(files_df: DataFrame) -> DataFrame:
    """Format file rows as strings keyed by full branch path, with a placeholder for null, empty and zero values."""
    display_columns = [
        fill_null(
            F.nullif(name, F.lit(0 if dtype == "bigint" else "")).cast("string"),
            EMPTY_CELL,
        ).alias(name)
        for name, dtype in files_df.select(*headings.TFVC_FILE_HEADERS).dtypes
    ]
    branch = F.concat_ws("", "branch_path", F.when(F.col("is_root"), ROOT_SUFFIX))
    return files_df.select("collection", branch.alias("branch"), *display_columns)


def _sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum all non-key columns per key, defaulting missing totals to 0."""
    union_df = union_all(dfs)
    return union_df.groupBy(*keys).agg(
        *[
            fill_null(F.sum(name), 0).alias(name)
            for name in union_df.columns
            if name not in keys
        ]
    )
