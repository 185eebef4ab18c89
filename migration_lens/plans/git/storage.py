"""Repository storage analysis: largest files, folder sizes and duplicated content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.paths import ancestors, parent_folder
from migration_lens.functions.text import fill_null
from migration_lens.keys import BRANCH_KEY, REPOSITORY_KEY
from migration_lens.operators.dedup import get_top_n_per_key
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.similarity import find_similar_sets
from migration_lens.sources.estate import Estate


def find_largest_files(estate: Estate, count: int = 10) -> DataFrame:
    """Return the ``count`` largest distinct blobs in each repository."""
    blobs = estate.git_files.groupBy(*REPOSITORY_KEY, "object_id").agg(
        F.min("path").alias("path"), F.count_distinct("branch").alias("branch_count")
    )
    blobs_with_size = lookup_join(blobs, estate.blob_sizes, ["object_id"])
    return get_top_n_per_key(
        blobs_with_size,
        REPOSITORY_KEY,
        [F.desc("size_bytes"), "object_id"],
        count,
        "size_rank",
    ).select(
        *REPOSITORY_KEY, "size_rank", "object_id", "size_bytes", "path", "branch_count"
    )


def compute_folder_sizes(estate: Estate) -> DataFrame:
    """Compute the recursive file count and size of each folder on each branch.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    size = fill_null("size_bytes", 0)
    parent_totals = (
        lookup_join(estate.git_files, estate.blob_sizes, ["object_id"], "left")
        .groupBy(*BRANCH_KEY, parent_folder("path").alias("holder"))
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("bytes"),
            F.max(size).alias("largest"),
        )
    )
    folders = F.array_union(
        F.array(F.lit("/")), F.array_remove(ancestors("holder"), "")
    )
    return (
        parent_totals.withColumn("folder", F.explode(folders))
        .groupBy(*BRANCH_KEY, "folder")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("largest").alias("largest_bytes"),
        )
    )


def find_forks(estate: Estate, threshold: float = 0.8) -> DataFrame:
    """Find all repository pairs whose sets of blobs have a Jaccard similarity of at least ``threshold``."""
    blobs = (
        estate.git_files.filter("object_id != ''")
        .select(*REPOSITORY_KEY, "object_id")
        .distinct()
    )
    members = blobs.select(
        F.struct(*REPOSITORY_KEY).alias("owner"), F.col("object_id").alias("member")
    )
    return find_similar_sets(members, threshold).selectExpr(
        *[
            f"owner_{side}.{name} AS {name}_{side}"
            for side in "ab"
            for name in REPOSITORY_KEY
        ],
        "shared AS shared_objects",
        "similarity",
    )
