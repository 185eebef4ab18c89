"""Streaming jobs. Each returns the contents of its main table after the stream stops.

Append-only tables are written by Spark's file sink. The rest are keyed tables, updated with merges that are
idempotent and independent of arrival order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.content import is_removal, byte_length
from migration_lens.functions.dates import instant
from migration_lens.functions.fields import display_name, field
from migration_lens.functions.json_values import is_object
from migration_lens.functions.paths import replace_path_root
from migration_lens.keys import (
    BRANCH_KEY,
    LISTING_ORDER,
    PROJECT_KEY,
    REPOSITORY_KEY,
    TARGET_PROJECT_KEY,
    WORK_ITEM_KEY,
)
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.crawl import health
from migration_lens.plans.reconciliation import contents
from migration_lens.plans.reconciliation.sides import pair_roles
from migration_lens.plans.work_items.history import REVISION
from migration_lens.plans.work_items.mapped import with_target_user
from migration_lens.scratch import Workspace, materialize
from migration_lens.sources import pages
from migration_lens.sources.estate import Estate, Source, first_seen
from migration_lens.sources.keyed import KeyedTable
from migration_lens.sources.output import Output
from migration_lens.streaming.arrivals import StreamSpec, run_streams

PATH_KEY = ("collection", "path")


def stream_page_landing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest elements from incoming API pages, quarantine bad pages, and maintain hourly crawl metrics."""
    estate = Estate.open(spark, source)
    out = Output(spark, output)
    metrics_table = out.keyed("hourly_figures", health.HOUR_KEY)
    specs = {
        "hourly_figures": StreamSpec(
            health.hourly_figures, partial(_upsert_batch, metrics_table)
        ),
        "elements": StreamSpec(_serialize_page_elements),
        "quarantined_pages": StreamSpec(pages.bad_pages),
    }
    run_streams(estate, "api_pages", out, files_per_batch, every, **specs)
    return metrics_table.read()


def stream_commit_inventory(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate each branch's commits across overlapping pages and aggregate them per repository."""
    estate = Estate.open(spark, source)
    out = Output(spark, output)
    date_ranges_table = out.keyed("commit_spans", REPOSITORY_KEY)
    specs = {
        "branch_commits": StreamSpec(_deduplicate_commits),
        "commit_spans": StreamSpec(
            _aggregate_commit_date_ranges, partial(_upsert_batch, date_ranges_table)
        ),
    }
    run_streams(estate, "git_commits", out, files_per_batch, every, **specs)
    schema = _deduplicate_commits(estate.table("git_commits")).schema
    commits_by_repo = (
        spark.read.schema(schema)
        .parquet(f"{out.folder}/branch_commits")
        .groupBy(*REPOSITORY_KEY)
    )
    counts_df = commits_by_repo.agg(
        F.count_distinct("commit_id").alias("commit_count"),
        F.count_distinct("branch").alias("branch_count"),
        F.count("branch").alias("branch_commit_count"),
    )
    return counts_df.join(date_ranges_table.read(), list(REPOSITORY_KEY))


def stream_tfvc_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest content per path. Deletes are kept as tombstones so late changes cannot undo them."""
    estate = Estate.open(spark, source)
    out = Output(spark, output)
    snapshot_table = out.keyed("snapshot", PATH_KEY)
    get_latest_changes = partial(
        first_row, keys=PATH_KEY, order=[F.desc("changeset_id"), F.desc("ordinal")]
    )
    spec = StreamSpec(
        _get_effective_changes,
        partial(_merge_batch, snapshot_table, get_latest_changes),
    )
    run_streams(estate, "tfvc_changes", out, files_per_batch, every, snapshot=spec)
    return snapshot_table.read().select(
        "collection",
        "path",
        "changeset_id",
        "deleted",
        byte_length("content").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def stream_work_item_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the highest revision received for each work item of a paired project into the target table."""
    estate = Estate.open(spark, source)
    out = Output(spark, output)
    pairs_df = estate.pairs("workitem_migration").select(
        *PROJECT_KEY, *TARGET_PROJECT_KEY
    )
    target_table = out.keyed("target_items", WORK_ITEM_KEY)
    revisions_table = out.keyed("revisions_seen", WORK_ITEM_KEY)
    get_latest_revisions = partial(first_row, keys=WORK_ITEM_KEY, order=[F.desc("rev")])

    def apply_revisions(batch: DataFrame) -> None:
        # Run joins in the job's own session, where adaptive query execution can handle a skewed project.
        with Workspace(spark) as workspace:
            paired_df = lookup_join(
                workspace.hold(batch.distinct()), pairs_df, PROJECT_KEY
            )
            _merge_batch(
                target_table,
                get_latest_revisions,
                _map_to_target_items(paired_df, estate.user_map),
            )
            _merge_batch(
                revisions_table,
                lambda revisions: revisions.distinct(),
                paired_df.select(*REVISION),
            )

    run_streams(
        estate,
        "work_item_revisions",
        out,
        files_per_batch,
        every,
        target_items=StreamSpec(_select_revision_columns, apply_revisions),
    )
    counts_df = (
        revisions_table.read()
        .groupBy(*WORK_ITEM_KEY)
        .agg(F.count("*").alias("revisions_seen"))
    )
    return target_table.read().join(counts_df, list(WORK_ITEM_KEY))


def stream_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the reconciliation status of each repository pair as source and target refs arrive."""
    estate, out = Estate.open(spark, source), Output(spark, output)
    pairs_df = materialize(estate.pairs("git_migration"))
    refs_table, status_table, is_initialized = (
        out.keyed("refs", REPOSITORY_KEY),
        out.keyed("status", REPOSITORY_KEY),
        False,
    )

    def update_status(batch: DataFrame) -> None:
        """Compare all pairs on a run's first batch, since the migration form may have changed, then only affected pairs."""
        nonlocal is_initialized
        with Workspace(spark) as workspace:
            batch = workspace.hold(batch)
            _merge_batch(
                refs_table,
                partial(first_seen, listing=REPOSITORY_KEY, key="name"),
                batch,
            )
            status_table.release_superseded()
            if is_initialized:
                affected_pairs_df = workspace.hold(
                    contents.filter_pairs_by_repositories(
                        pairs_df, batch.select(*REPOSITORY_KEY).distinct()
                    )
                )
                status_table.upsert(
                    contents.git_refs(
                        refs_table.rows_of(
                            pair_roles(affected_pairs_df, REPOSITORY_KEY)
                        ),
                        affected_pairs_df,
                    )
                )
            else:
                status_table.upsert(
                    contents.git_refs(refs_table.read(), pairs_df),
                    scope=status_table.read() if status_table.exists() else None,
                )
                is_initialized = True

    spec = StreamSpec(
        lambda stream_df: stream_df.select(
            *REPOSITORY_KEY, "name", *LISTING_ORDER, "object_id"
        ),
        update_status,
    )
    run_streams(estate, "git_refs", out, files_per_batch, every, status=spec)
    return status_table.read()


def _upsert_batch(table: KeyedTable, batch: DataFrame) -> None:
    # Clean up superseded data one batch late to give in-flight readers time to finish.
    table.release_superseded()
    table.upsert(batch)


def _merge_batch(
    table: KeyedTable, reduce: Callable[[DataFrame], DataFrame], batch: DataFrame
) -> None:
    table.release_superseded()
    table.merge(batch, reduce)


def _deduplicate_commits(git_commits: DataFrame) -> DataFrame:
    return (
        git_commits.filter("commit_id != ''")
        .select(*BRANCH_KEY, "commit_id")
        .dropDuplicates()
    )


def _aggregate_commit_date_ranges(git_commits: DataFrame) -> DataFrame:
    authored_at = instant("author.date")
    commits_by_repo = git_commits.filter("commit_id != ''").groupBy(*REPOSITORY_KEY)
    return commits_by_repo.agg(
        F.min(authored_at).alias("first_commit_at"),
        F.max(authored_at).alias("last_commit_at"),
    )


def _get_effective_changes(tfvc_changes: DataFrame) -> DataFrame:
    changes_df = tfvc_changes.withColumn("deleted", is_removal("change_type")).filter(
        "deleted OR content IS NOT NULL"
    )
    return changes_df.selectExpr(
        *PATH_KEY,
        "changeset_id",
        "ordinal",
        "deleted",
        "IF(deleted, NULL, content) AS content",
    )


def _select_revision_columns(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        *REVISION,
        "project",
        "work_item_type",
        field(fields.TITLE).alias("title"),
        field(fields.STATE).alias("state"),
        field(fields.AREA_PATH).alias("area_path"),
        display_name(field(fields.ASSIGNED_TO)).alias("source_user"),
    )


def _serialize_page_elements(api_pages: DataFrame) -> DataFrame:
    objects_df = pages.entries(api_pages).filter(is_object("entry"))
    return objects_df.withColumn("element", F.to_json("entry")).drop("entry")


def _map_to_target_items(revisions: DataFrame, user_map: DataFrame) -> DataFrame:
    return with_target_user(revisions, user_map).select(
        *REVISION,
        *TARGET_PROJECT_KEY,
        "work_item_type",
        "title",
        "state",
        replace_path_root("area_path", "target_project").alias("area_path"),
        F.expr("target_user AS assignee"),
    )
