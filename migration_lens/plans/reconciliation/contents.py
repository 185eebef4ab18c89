"""Row-level reconciliation, which catches differences that matching counts would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.paths import project_root
from migration_lens.keys import BRANCH_KEY, LISTING_ORDER, PROJECT_KEY, REPOSITORY_KEY
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.reconciliation.sides import both_sides, pair_roles, verdict
from migration_lens.plans.work_items.copies import SOURCE_ITEM, copies
from migration_lens.sources.estate import IS_GIT_FOLDER, IS_TFVC_FOLDER, Estate

COMPARED_FIELDS = (
    fields.CREATED_DATE,
    fields.STATE,
    fields.TAGS,
    fields.TITLE,
    fields.TYPE,
)


def git_files(estate: Estate) -> DataFrame:
    """Return the files that are missing, extra or changed on the target, per branch."""
    items = (
        estate.table("git_items")
        .filter("path != ''")
        .withColumn("is_folder", F.expr(IS_GIT_FOLDER))
    )
    paired_items = both_sides(
        items,
        estate.pairs("git_migration"),
        REPOSITORY_KEY,
        ["branch", "path"],
        ["object_id", "is_folder"],
    )
    mismatch_label = F.when(
        ~F.equal_null("source.object_id", "target.object_id"), "changed"
    )
    return _find_file_differences(paired_items, "object_id", mismatch_label)


def git_commits(estate: Estate) -> DataFrame:
    """Count the commits that exist only on the source or only on the target, per branch."""
    commits = estate.table("git_commits").filter(
        "branch IS NOT NULL AND commit_id != ''"
    )
    return (
        both_sides(
            commits,
            estate.pairs("git_migration"),
            REPOSITORY_KEY,
            ["branch", "commit_id"],
            LISTING_ORDER,
        )
        .groupBy(*BRANCH_KEY)
        .agg(
            F.expr("count(source) AS source_commits"),
            F.expr("count(target) AS target_commits"),
            F.expr("count_if(target IS NULL) AS missing"),
            F.expr("count_if(source IS NULL) AS extra"),
            F.expr(
                "min_by(commit_id, source) FILTER (WHERE target IS NULL) AS newest_missing"
            ),
        )
        .withColumn("status", verdict(F.expr("missing + extra = 0")))
    )


def git_refs(refs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the source, target and matching refs of each repository pair."""
    counts = (
        both_sides(
            refs.filter("name != ''"), pairs, REPOSITORY_KEY, ["name"], ["object_id"]
        )
        .groupBy(*REPOSITORY_KEY)
        .agg(
            F.expr("count(source) AS source_refs"),
            F.expr("count(target) AS target_refs"),
            F.expr("count_if(source = target) AS equal_refs"),
        )
    )
    status = verdict(
        matched=F.expr("source_refs = equal_refs AND target_refs = equal_refs"),
        empty=F.expr("source_refs + target_refs = 0"),
    )
    return (
        pairs.select(*REPOSITORY_KEY)
        .join(counts, list(REPOSITORY_KEY), "left")
        .fillna(0)
        .withColumn("status", status)
    )


def filter_pairs_by_repositories(
    pairs: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Keep the Git pairs whose source or target is in ``repositories``."""
    join_keys = list(REPOSITORY_KEY)
    return pairs.join(
        pair_roles(pairs, join_keys)
        .join(repositories, join_keys, "semi")
        .select("pair.*"),
        join_keys,
        "semi",
    )


def compare_tfvc_files(estate: Estate) -> DataFrame:
    """Return the files that are missing or extra on the target, or whose size differs or is unknown."""
    root = F.concat(project_root("project"), F.lit("/"))
    items = (
        estate.table("tfvc_items")
        .filter(F.startswith("path", root))
        .withColumns(
            {
                "relative_path": F.substr("path", F.length(root) + 1),
                "is_folder": F.expr(IS_TFVC_FOLDER),
            }
        )
    )
    paired_items = both_sides(
        items,
        estate.pairs("tfvc_migration"),
        PROJECT_KEY,
        ["relative_path"],
        ["size", "is_folder"],
    )
    size_differs = F.col("source.size") != F.col("target.size")
    return _find_file_differences(
        paired_items,
        "size",
        F.when(size_differs.isNull(), "unknown size").when(size_differs, "size"),
    )


def work_items(
    estate: Estate, compared_fields: tuple[str, ...] = COMPARED_FIELDS
) -> DataFrame:
    """Return each source item's copy count and the fields in which its first copy differs."""
    field_names = sorted(compared_fields)
    field_values = F.array(*map(fields.field, field_names))
    pairs = estate.pairs("workitem_migration").select(*PROJECT_KEY)
    items = lookup_join(
        estate.current_items(own=field_values), pairs, PROJECT_KEY, "semi"
    )
    differing_fields = F.filter(
        F.lit(field_names),
        lambda _, index: F.isnotnull("target_id")
        & ~F.equal_null(F.get("own", index), F.get("copied", index)),
    )
    return (
        items.join(copies(estate, copied=field_values), SOURCE_ITEM, "left")
        .withColumn("differing", differing_fields)
        .selectExpr(
            *SOURCE_ITEM,
            "coalesce(copy_count, 0) AS copy_count",
            "target_id",
            "differing",
            """CASE WHEN copy_count IS NULL THEN 'missing' WHEN copy_count > 1 THEN 'duplicated'
                    WHEN size(differing) > 0 THEN 'different' ELSE 'same' END AS status""",
        )
    )


def _find_file_differences(
    paired_items: DataFrame, value_field: str, mismatch_label: Column
) -> DataFrame:
    """Return the ``both_sides`` rows that differ, with each side's ``value_field``. Folders are treated as absent."""
    files = paired_items.withColumns(
        {
            side: F.expr(f"IF({side}.is_folder, NULL, {side})")
            for side in ("source", "target")
        }
    )
    in_source = F.isnotnull("source")
    in_target = F.isnotnull("target")
    difference = (
        F.when(in_source & in_target, mismatch_label)
        .when(in_source, "missing")
        .when(in_target, "extra")
    )
    value_columns = {
        f"{side}_{value_field}": F.col(side)[value_field]
        for side in ("source", "target")
    }
    compared_files = files.withColumns({"difference": difference, **value_columns})
    return compared_files.filter("difference IS NOT NULL").drop("source", "target")
