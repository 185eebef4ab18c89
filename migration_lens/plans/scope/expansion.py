"""Expand form rows into the projects, repositories and branches they select. A blank cell is a wildcard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.paths import project_root
from migration_lens.functions.text import empty_to_null, remove_substring
from migration_lens.keys import PAGE_ORDER, PROJECT_KEY, REPOSITORY_KEY
from migration_lens.labels import (
    BRANCH_REF_PREFIX,
    ROOT_SUFFIX,
    TFVC_REPOSITORY,
    UNNAMED_BRANCH,
)
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.sources.estate import Estate

PROJECT_FORMS = ("tfvc_scope", "workitem_scope")
# Join key between Git form rows and repositories. An empty string is a wildcard.
SELECTOR_KEY = ("collection", "wanted_project", "wanted_repo")


def get_projects_by_lowercase_name(estate: Estate) -> DataFrame:
    """Return ``(collection, folded, project)``, mapping each lowercase project name to its first listed spelling."""
    named_projects = estate.listed("projects").filter("name != ''")
    normalized = named_projects.selectExpr(
        "collection", "lower(name) AS folded", "name AS project", *PAGE_ORDER
    )
    return first_row(normalized, ["collection", "folded"], PAGE_ORDER).drop(*PAGE_ORDER)


def project_scope(estate: Estate, forms: Sequence[str] = PROJECT_FORMS) -> DataFrame:
    """Return the distinct projects requested by each form. ``project`` is null for unmatched names."""
    projects = get_projects_by_lowercase_name(estate)
    form_rows = union_all(
        estate.accepted(form).withColumn("form", F.lit(form)) for form in forms
    )
    requests = first_row(
        form_rows.selectExpr(
            "form",
            "collection",
            "lower(project_name) AS folded",
            "project_name",
            "row_id",
        ),
        ["form", "collection", "folded"],
        ["row_id"],
    )
    by_name = requests.filter("folded IS NOT NULL").join(
        projects, ["collection", "folded"], "left"
    )
    by_wildcard = lookup_join(
        projects, requests.filter("folded IS NULL").drop("folded"), ["collection"]
    )
    return first_row(
        by_name.unionByName(by_wildcard), ["form", "collection", "folded"], ["row_id"]
    ).selectExpr(
        "form",
        "collection",
        "coalesce(project_name, project) AS requested_name",
        "project",
        "row_id AS first_row_id",
    )


def git_scope(estate: Estate) -> DataFrame:
    """Return the repositories selected by the Git form. An empty ``branches`` array means all branches."""
    selectors = (
        _get_git_selectors(estate)
        .groupBy(*SELECTOR_KEY)
        .agg(
            F.collect_set("wanted_branch").alias("branches"),
            F.min("row_id").alias("row_id"),
        )
    )
    return (
        lookup_join(_explode_repository_selectors(estate), selectors, SELECTOR_KEY)
        .groupBy(*REPOSITORY_KEY)
        .agg(
            F.sort_array(F.max("branches")).alias("branches"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_unmatched_git_rows(estate: Estate) -> DataFrame:
    """Return the accepted Git form rows that match no repository."""
    unmatched = lookup_join(
        _get_git_selectors(estate),
        _explode_repository_selectors(estate).select(*SELECTOR_KEY).distinct(),
        SELECTOR_KEY,
        "anti",
    )
    return unmatched.select(*estate.accepted("git_scope").columns)


def nest_git_scope(scope: DataFrame) -> DataFrame:
    """Return one document per repository, nested by collection, projects, repositories and branches."""
    repositories_expr = "array(struct(repo AS name, branches))"
    return scope.selectExpr(
        "collection",
        f"array(struct(project AS name, {repositories_expr} AS repositories)) AS projects",
    )


def build_collection_inventory(estate: Estate) -> DataFrame:
    """List every Git branch, TFVC root and TFVC branch in the collections selected by the collection form."""
    collections = estate.accepted("collection_scope").select("collection").distinct()
    all_projects = (
        estate.listed("projects")
        .filter("name != ''")
        .selectExpr("collection", "name AS project")
    )
    projects = lookup_join(all_projects, collections, ["collection"], "semi").distinct()

    repositories = (
        estate.listed("repositories")
        .selectExpr(*PROJECT_KEY, "name AS repo")
        .distinct()
    )
    branch_refs = (
        estate.table("git_refs")
        .filter(F.col("name").startswith(BRANCH_REF_PREFIX))
        .select(*REPOSITORY_KEY, "name")
    )
    git_branches = lookup_join(
        branch_refs.distinct(), repositories, REPOSITORY_KEY, "semi"
    ).select(
        *REPOSITORY_KEY,
        remove_substring("name", BRANCH_REF_PREFIX).alias("branch_name"),
    )

    tfvc_roots = estate.tfvc_projects.withColumn(
        "branch_name", F.concat(project_root("project"), F.lit(ROOT_SUFFIX))
    )
    branch_name = F.coalesce(
        empty_to_null("name"), empty_to_null("path"), F.lit(UNNAMED_BRANCH)
    )
    tfvc_branches = tfvc_roots.unionByName(
        estate.tfvc_branches.select(*PROJECT_KEY, branch_name.alias("branch_name"))
    )

    all_branches = git_branches.unionByName(
        tfvc_branches.withColumn("repo", F.lit(TFVC_REPOSITORY))
    )
    return lookup_join(all_branches, projects, PROJECT_KEY, "semi").selectExpr(
        "collection",
        "project AS project_name",
        "repo AS repository_name",
        "branch_name",
    )


def _get_git_selectors(estate: Estate) -> DataFrame:
    """Add selector columns to the accepted Git form rows. A cell is ignored if any preceding cell is blank."""
    return estate.accepted("git_scope").selectExpr(
        "*",
        "coalesce(lower(project_name), '') AS wanted_project",
        "IF(project_name IS NULL, '', coalesce(repo_name, '')) AS wanted_repo",
        "IF(project_name IS NULL OR repo_name IS NULL, NULL, branch_name) AS wanted_branch",
    )


def _explode_repository_selectors(estate: Estate) -> DataFrame:
    """Explode each listed repository into its collection-, project- and repository-level selectors."""
    repositories = estate.listed("repositories").filter(
        "project IS NOT NULL AND name != ''"
    )
    return repositories.selectExpr(
        *PROJECT_KEY,
        "name AS repo",
        "stack(3, '', '', lower(project), '', lower(project), name) AS (wanted_project, wanted_repo)",
    )
