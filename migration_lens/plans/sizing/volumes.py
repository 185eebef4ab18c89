"""Exact volumes per project, and approximate metrics where an exact result would require shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.text import empty_to_null, fill_null
from migration_lens.keys import PROJECT_KEY, REPOSITORY_KEY
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.sources.estate import Estate

MEASURES = (
    "git_files",
    "git_stored_bytes",
    "git_commit_count",
    "tfvc_item_count",
    "tfvc_bytes",
    "changeset_count",
    "work_item_count",
)
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_volumes(estate: Estate) -> DataFrame:
    """Compute Git, TFVC and work item volumes per project, per collection and in total."""

    def aggregate_by_project(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy(*PROJECT_KEY).agg(*map(F.expr, agg_exprs))

    blobs = estate.git_files.groupBy(*REPOSITORY_KEY, "object_id").agg(
        F.count("*").alias("files")
    )
    project_volumes = union_all(
        [
            aggregate_by_project(
                lookup_join(blobs, estate.blob_sizes, ["object_id"], "left"),
                "sum(files) AS git_files",
                "sum(size_bytes) AS git_stored_bytes",
            ),
            aggregate_by_project(
                estate.table("git_commits"),
                "count(DISTINCT repo, nullif(commit_id, '')) AS git_commit_count",
            ),
            aggregate_by_project(
                estate.tfvc_items,
                "count(*) AS tfvc_item_count",
                "sum(size) AS tfvc_bytes",
            ),
            aggregate_by_project(
                estate.table("tfvc_changesets"),
                "count(DISTINCT changeset_id) AS changeset_count",
            ),
            aggregate_by_project(estate.current_items(), "count(*) AS work_item_count"),
            # Include a project even if none of its rows contributes to a measure.
            *[
                estate.table(name).select(*PROJECT_KEY).distinct()
                for name in ("git_items", "tfvc_items", "work_items")
            ],
        ]
    )
    rollup_rows = project_volumes.selectExpr(
        "stack(3, 'project', collection, project, 'collection', collection, NULL, 'total', NULL, NULL)"
        " AS (level, collection, project)",
        *MEASURES,
    )
    sums = [fill_null(F.sum(name), 0).alias(name) for name in MEASURES]
    return _ensure_total_row(rollup_rows).groupBy("level", *PROJECT_KEY).agg(*sums)


def estimate_distinct_counts(estate: Estate) -> DataFrame:
    """Estimate the number of distinct file contents, commits and authors per collection and in total.

    The total merges the per-collection HyperLogLog sketches, so each table is scanned once.
    """

    def build_sketches(df: DataFrame, **exprs: str) -> DataFrame:
        return df.groupBy("collection").agg(
            *[
                F.hll_sketch_agg(empty_to_null(F.expr(expr)), SKETCH_BITS).alias(name)
                for name, expr in exprs.items()
            ]
        )

    count_cols = ("content_count", "commit_count", "author_count")
    rollup_rows = union_all(
        [
            build_sketches(
                estate.table("git_items"),
                content_count="IF(git_object_type = 'blob', object_id, NULL)",
            ),
            build_sketches(
                estate.table("git_commits"),
                commit_count="commit_id",
                author_count="author.name",
            ),
        ]
    ).selectExpr(
        "stack(2, 'collection', collection, 'total', NULL) AS (level, collection)",
        *count_cols,
    )
    estimates = [
        fill_null(F.hll_sketch_estimate(F.hll_union_agg(name, True)), 0).alias(name)
        for name in count_cols
    ]
    return _ensure_total_row(rollup_rows).groupBy("level", "collection").agg(*estimates)


def estimate_file_size_quantiles(estate: Estate) -> DataFrame:
    """Estimate quantiles of the known file sizes per version control system and collection."""
    git_files = lookup_join(estate.git_files, estate.blob_sizes, ["object_id"])
    tfvc_files = estate.tfvc_items.filter("NOT is_folder AND size IS NOT NULL")
    sizes = git_files.selectExpr(
        "'git' AS vcs", "collection", "size_bytes"
    ).unionByName(
        tfvc_files.selectExpr("'tfvc' AS vcs", "collection", "size AS size_bytes")
    )
    quantiles = F.percentile_approx(
        "size_bytes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sizes.groupBy("vcs", "collection").agg(
        F.count("*").alias("file_count"),
        F.max("size_bytes").alias("max_bytes"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def _ensure_total_row(rollup_rows: DataFrame) -> DataFrame:
    """Append a placeholder row so that even an empty estate produces a total."""
    return union_all(
        [rollup_rows, rollup_rows.sparkSession.sql("SELECT 'total' AS level")]
    )
