"""Commit history analysis for files, branches and releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.dates import instant
from migration_lens.keys import (
    BRANCH_KEY,
    LISTING_ORDER,
    PAGE_ORDER,
    PROJECT_KEY,
    REPOSITORY_KEY,
)
from migration_lens.labels import BRANCH_REF_PREFIX
from migration_lens.operators.dedup import first_row
from migration_lens.operators.graphs import propagate_min_label
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.git.sheets import COMMIT_KEY, get_tag_refs
from migration_lens.sources.estate import Estate


def get_last_commit_per_file(estate: Estate) -> DataFrame:
    """Return the latest commit that modified each file on each branch."""
    file_key = [*BRANCH_KEY, "path"]
    file_changes = (
        estate.branch_commits.withColumn(
            "path", F.explode(F.array_distinct("changed_paths"))
        )
        .groupBy(*file_key)
        .agg(
            F.min_by(F.struct("commit_id", "author"), F.struct(*LISTING_ORDER)).alias(
                "last"
            ),
            F.count("*").alias("touches"),
        )
    )
    return estate.git_files.join(file_changes, file_key, "left").selectExpr(
        *file_key,
        "last.commit_id",
        "last.author.name AS author",
        "last.author.date AS last_modified",
        "coalesce(touches, 0) AS branch_commit_count",
    )


def compute_branch_divergence(estate: Estate) -> DataFrame:
    """Count how many commits each branch is ahead of and behind its repository's default branch.

    Both counts are derived from the number of shared commits, which avoids replicating the default branch's
    history for every branch.
    """
    default_branches = first_row(
        estate.listed("repositories"), [*PROJECT_KEY, "name"], PAGE_ORDER
    ).select(
        *PROJECT_KEY,
        F.expr("name AS repo"),
        F.regexp_replace("defaultBranch", f"^{BRANCH_REF_PREFIX}", "").alias("branch"),
    )
    raw_commits = (
        estate.table("git_commits")
        .filter("commit_id != ''")
        .select(*BRANCH_KEY, "commit_id")
    )
    trunk_commits = (
        lookup_join(raw_commits, default_branches, BRANCH_KEY, "semi")
        .distinct()
        .withColumnRenamed("branch", "default_branch")
    )
    trunk_counts = trunk_commits.groupBy(*REPOSITORY_KEY, "default_branch").agg(
        F.count("*").alias("trunk_commits")
    )
    branch_stats = (
        lookup_join(estate.branch_commits, trunk_commits, COMMIT_KEY, "left")
        .groupBy(*BRANCH_KEY)
        .agg(
            F.count("*").alias("commits"),
            F.count("default_branch").alias("shared"),
            F.max(instant("author.date")).alias("last_activity"),
        )
    )
    return lookup_join(branch_stats, trunk_counts, REPOSITORY_KEY).selectExpr(
        *BRANCH_KEY,
        "default_branch",
        "commits - shared AS ahead",
        "trunk_commits - shared AS behind",
        "commits = shared AS merged",
        "last_activity",
    )


def find_first_release(estate: Estate) -> DataFrame:
    """For each commit, find the earliest annotated tag on it or on any of its descendants."""
    scope = F.struct(*REPOSITORY_KEY).alias("scope")
    commits = estate.repository_commits
    parent_edges = commits.select(
        scope,
        F.col("commit_id").alias("source"),
        F.explode(F.array_compact("parents")).alias("target"),
        F.struct(*LISTING_ORDER).alias("position"),
    )
    release_micros = F.unix_micros(instant("annotation.tagged_by.date")).alias("micros")
    releases = (
        get_tag_refs(estate)
        .select(
            scope,
            F.col("annotation.tagged_object_id").alias("vertex"),
            F.struct(release_micros, "name").alias("label"),
        )
        .filter("vertex IS NOT NULL AND label.micros IS NOT NULL")
    )
    released_commits = propagate_min_label(parent_edges, releases).selectExpr(
        "scope.*",
        "vertex AS commit_id",
        "label.name AS tag_name",
        "timestamp_micros(label.micros) AS released_at",
    )
    known_commits = (
        estate.table("git_commits")
        .filter("commit_id != ''")
        .select(*COMMIT_KEY)
        .distinct()
    )
    return known_commits.join(released_commits, list(COMMIT_KEY), "left")
