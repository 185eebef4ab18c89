"""Build the sheets of the TFVC report.

Each project is reported in slices: one per branch, plus a root slice for items outside all branches.
An item belongs to every branch whose path is a string prefix of its own, so ``Main`` also matches
``Main2``. With ``boundary`` set, the prefix must end at a path separator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.paths import (
    last_segment,
    is_within_folder,
    project_root,
    relative_to,
)
from migration_lens.functions.text import empty_to_null, fill_null, sheet_name
from migration_lens.keys import PAGE_ORDER, PROJECT_KEY
from migration_lens.labels import NO_COMMENT, NOT_AVAILABLE, ROOT_SUFFIX, UNNAMED_BRANCH
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join, union_all, with_prefixes
from migration_lens.operators.sequence import get_counter_block, with_row_number
from migration_lens.sources.estate import Estate

SLICE_KEY = (*PROJECT_KEY, "is_root", "branch_path")


def assign_items_to_slices(estate: Estate, boundary: bool = False) -> DataFrame:
    """Return one row per item and slice that it belongs to."""
    items = _with_branches(estate, _get_slices(estate), boundary, "inner")
    return _fill_root_branch_path(
        items.withColumn("branch_path", F.explode_outer("prefixes")).drop("prefixes")
    )


def summary(estate: Estate, slice_items: DataFrame) -> DataFrame:
    """Count the items, files and folders in each slice, including empty slices."""
    slices = union_all(
        [
            _fill_root_branch_path(_get_slices(estate)),
            slice_items.select(*SLICE_KEY, "is_folder"),
        ]
    )
    return slices.groupBy(*SLICE_KEY).agg(
        _get_slice_name().alias("branch_name"),
        F.expr("count(is_folder) AS item_count"),
        F.expr("count_if(NOT is_folder) AS file_count"),
        F.expr("count_if(is_folder) AS folder_count"),
    )


def build_files_sheet(estate: Estate, slice_items: DataFrame) -> DataFrame:
    """List the items in each slice with their latest changeset, excluding the project root folder."""
    latest_changesets = (
        estate.table("tfvc_changes")
        .groupBy("collection", "path")
        .agg(F.max("changeset_id").alias("changeset_id"))
    )
    changeset_details = estate.tfvc_changesets.select(
        *PROJECT_KEY, "changeset_id", "created_date", "author", "comment"
    )
    items = slice_items.filter(F.col("path") != project_root("project"))
    items = lookup_join(items, latest_changesets, ["collection", "path"], "left")
    return lookup_join(
        items, changeset_details, [*PROJECT_KEY, "changeset_id"], "left"
    ).select(
        *SLICE_KEY,
        F.expr("path AS file_path"),
        F.regexp_extract("path", "(?s)^[^/]*/[^/]*/(.*)/", 1).alias("project_folder"),
        last_segment("path").alias("file_name"),
        F.expr("IF(is_folder, 'Folder', 'File') AS file_type"),
        F.expr("size AS size_bytes"),
        fill_null("created_date", NOT_AVAILABLE).alias("last_modified"),
        fill_null("author.display_name", NOT_AVAILABLE).alias("author"),
        fill_null("comment", NO_COMMENT).alias("comment"),
        "changeset_id",
    )


def build_changesets_sheet(estate: Estate, limit: int | None = None) -> DataFrame:
    """Rank each project's changesets from newest to oldest, keeping at most ``limit`` per project if given."""
    sort_key = F.bitwise_not("changeset_id")
    ranked = with_row_number(
        estate.tfvc_changesets,
        PROJECT_KEY,
        [sort_key],
        "recency",
        get_counter_block(sort_key),
    ).select(
        *PROJECT_KEY,
        "changeset_id",
        F.expr("author.display_name AS author"),
        F.expr("created_date AS time_date"),
        fill_null("comment", NO_COMMENT).alias("comment"),
        "recency",
    )
    return ranked if limit is None else ranked.filter(F.col("recency") <= limit)


def build_shelvesets_sheet(estate: Estate) -> DataFrame:
    """List each collection's shelvesets, splitting ``id`` on the first ';' into the name and owner ID."""
    id_parts = F.split("id", ";", 2)
    return first_row(
        estate.listed("shelvesets").filter("id != ''"), ["collection", "id"], PAGE_ORDER
    ).select(
        "collection",
        "id",
        F.get(id_parts, 0).alias("shelveset_name"),
        F.get(id_parts, 1).alias("shelveset_id"),
        F.expr("owner.displayName AS author"),
        F.expr("createdDate AS created_date"),
        fill_null("comment", NO_COMMENT).alias("comment"),
    )


def find_sheet_name_collisions(estate: Estate) -> DataFrame:
    """Find sheet names shared by multiple branches of the same project."""
    return (
        _get_branches(estate)
        .groupBy(
            *PROJECT_KEY, sheet_name(last_segment("branch_path")).alias("sheet_name")
        )
        .agg(
            F.count("*").alias("branch_count"),
            F.sort_array(F.collect_list("branch_path")).alias("branch_paths"),
        )
        .filter("branch_count > 1")
    )


def find_owning_branch(estate: Estate) -> DataFrame:
    """Return each item with the innermost branch that contains it."""
    items = _with_branches(estate, _get_branches(estate), boundary=True).withColumn(
        "branch_path", F.array_max("prefixes")
    )
    return items.select(
        *PROJECT_KEY,
        "path",
        "branch_path",
        relative_to("path", "branch_path").alias("relative_path"),
        F.size("prefixes").alias("branch_count"),
    )


def _get_slice_name() -> Column:
    """Return a slice's sheet name. The name is for display only; the branch path is the key."""
    root_name = F.concat("project", F.lit(ROOT_SUFFIX))
    return sheet_name(
        F.when(F.col("is_root"), root_name).otherwise(last_segment("branch_path"))
    )


def _get_branches(estate: Estate) -> DataFrame:
    return (
        estate.tfvc_branches.filter("path != ''")
        .selectExpr(*PROJECT_KEY, "path AS branch_path")
        .distinct()
    )


def _get_slices(estate: Estate) -> DataFrame:
    """Return each project's branches, plus its root slice with a null ``branch_path``."""
    path = F.when(
        F.isnotnull("branch"), fill_null(empty_to_null("branch.path"), UNNAMED_BRANCH)
    )
    return estate.tfvc_listings.select(
        *PROJECT_KEY, path.alias("branch_path")
    ).distinct()


def _fill_root_branch_path(df: DataFrame) -> DataFrame:
    branch_path = F.coalesce("branch_path", project_root("project"))
    return df.withColumns(
        {"is_root": F.isnull("branch_path"), "branch_path": branch_path}
    )


def _with_branches(
    estate: Estate, branches: DataFrame, boundary: bool, how: str = "left"
) -> DataFrame:
    items = estate.tfvc_items.select(*PROJECT_KEY, "path", "is_folder", "size")
    joined = with_prefixes(items, branches, PROJECT_KEY, "path", "branch_path", how)
    if not boundary:
        return joined
    return joined.withColumn(
        "prefixes",
        F.filter("prefixes", lambda branch: is_within_folder("path", branch)),
    )
