"""Build the sheets of the Git report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.dates import format_datetime
from migration_lens.functions.paths import last_segment, count_slashes
from migration_lens.functions.text import fill_null, remove_substring
from migration_lens.keys import BRANCH_KEY, LISTING_ORDER, REPOSITORY_KEY
from migration_lens.labels import NOT_TAGGED, TAG_REF_PREFIX
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.short_keys import key_number, packed_id
from migration_lens.scratch import materialize
from migration_lens.sources.estate import IS_GIT_FOLDER, Estate, first_seen

COMMIT_KEY = (*REPOSITORY_KEY, "commit_id")


def source_code(estate: Estate) -> DataFrame:
    """List every file and folder of every branch that has commits.

    The date, author and comment come from the branch's latest commit; see ``history.get_last_commit_per_file``
    for per-file history.

    Items are shuffled once per lookup, and duplicates are detected by hash. To keep the shuffles small, items carry
    a numeric surrogate key for their repository and drop their object id after the first lookup. The join with the
    latest commit restores the names.
    """
    raw_items = estate.table("git_items")
    raw_commits = estate.table("git_commits").filter("commit_id != ''")
    repository_id = key_number(
        REPOSITORY_KEY, raw_items, estate.table("git_commits")
    ).alias("repository")
    content_id = packed_id("object_id").alias("content")
    latest_commits = first_row(raw_commits, BRANCH_KEY, LISTING_ORDER).select(
        repository_id, *BRANCH_KEY, "commit_id", "comment", "author"
    )
    commit_counts = (
        raw_commits.groupBy(repository_id, packed_id("commit_id"))
        .agg(F.collect_set("changed_paths").alias("sightings"))
        .select(
            "repository",
            F.explode(F.array_distinct(F.flatten("sightings"))).alias("path"),
        )
        .groupBy("repository", "path")
        .agg(F.count("*").alias("commit_count"))
    )
    blob_sizes = (
        estate.table("git_blobs")
        .groupBy(content_id)
        .agg(F.max("size").alias("size_bytes"))
    )
    projected_items = raw_items.select(
        repository_id,
        "branch",
        "path",
        content_id,
        F.expr(f"{IS_GIT_FOLDER} AS is_folder"),
        *LISTING_ORDER,
    )
    if estate.is_given("git_items"):
        projected_items = materialize(projected_items)
    items = first_seen(projected_items, ["repository", "branch"], "path", sift=True)
    # A sort-merge join clusters a file's rows from all branches, so the repeated path compresses well in the next shuffle.
    items = lookup_join(items, blob_sizes.hint("merge"), ["content"], "left")
    # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast millions of rows.
    items = lookup_join(
        items, commit_counts.hint("merge"), ["repository", "path"], "left"
    )
    # A sort-merge join clusters rows by branch, so repeated values compress well when the sheet is written.
    return lookup_join(
        items, latest_commits.hint("merge"), ["repository", "branch"]
    ).select(
        *BRANCH_KEY,
        last_segment("path").alias("file_name"),
        F.expr("IF(is_folder, 'Folder', 'File') AS file_type"),
        (count_slashes("path") - 1).alias("folder_level"),
        "path",
        F.expr("IF(is_folder, 0, coalesce(size_bytes, 0)) AS size_bytes"),
        F.expr("author.date AS last_modified"),
        F.expr("author.name AS author"),
        F.expr("comment AS comments"),
        "commit_id",
        F.expr("IF(is_folder, 0, coalesce(commit_count, 0)) AS commit_count"),
    )


def commits(estate: Estate) -> DataFrame:
    """List the commits of every branch."""
    return estate.branch_commits.selectExpr(
        *BRANCH_KEY,
        "commit_id",
        "comment AS commit_message",
        "author.name AS author",
        "author.date AS commit_date",
    )


def tags(estate: Estate) -> DataFrame:
    """List the annotated tags of known commits. The ``author`` column holds the tagger."""
    tagged_commit_id = F.col("annotation.tagged_object_id").alias("commit_id")
    # Few commits are tagged, so filter out the rest before deduplicating.
    tagged_estate = estate.within(
        estate.table("git_refs").select(*REPOSITORY_KEY, tagged_commit_id).distinct(),
        "git_commits",
    )
    commit_messages = tagged_estate.repository_commits.select(*COMMIT_KEY, "comment")
    return lookup_join(
        get_tag_refs(estate).select("*", tagged_commit_id), commit_messages, COMMIT_KEY
    ).select(
        *REPOSITORY_KEY,
        F.expr("name AS ref_name"),
        remove_substring("name", TAG_REF_PREFIX).alias("tag_name"),
        F.expr("object_id AS tag_id"),
        F.expr("annotation.message AS tag_message"),
        "commit_id",
        F.expr("comment AS commit_message"),
        F.expr("annotation.tagged_by.name AS author"),
        format_datetime("annotation.tagged_by.date").alias("date_time"),
    )


def get_distinct_commits(estate: Estate, all_tags: bool = False) -> DataFrame:
    """Return each commit once per repository with its last listed tag, or once per tag if ``all_tags`` is set."""
    tag_refs = get_tag_refs(estate).withColumn(
        "commit_id", F.coalesce("peeled_object_id", "object_id")
    )
    last_tags = tag_refs.groupBy(*COMMIT_KEY).agg(
        F.max_by("name", F.struct(*LISTING_ORDER)).alias("tag")
    )
    commits_with_tags = estate.repository_commits.join(
        last_tags, list(COMMIT_KEY), "left"
    )
    if all_tags:
        # Unlike a left join, an inner join can be split to handle skew when a commit has very many tags.
        commit_tag_pairs = lookup_join(
            tag_refs.select(*COMMIT_KEY, F.expr("name AS tag")),
            estate.repository_commits,
            COMMIT_KEY,
        )
        commits_with_tags = commits_with_tags.filter("tag IS NULL").unionByName(
            commit_tag_pairs
        )
    return commits_with_tags.select(
        *COMMIT_KEY,
        F.expr("author.name AS author"),
        F.expr("comment AS commit_message"),
        F.expr("author.date AS commit_date"),
        fill_null("tag", NOT_TAGGED).alias("tag_name"),
    )


def get_tag_refs(estate: Estate) -> DataFrame:
    return estate.git_refs.filter(F.col("name").startswith(TAG_REF_PREFIX))


REPORT_SHEETS = {"source_code": source_code, "commits": commits, "tags": tags}
