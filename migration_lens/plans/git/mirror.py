"""Compute the ref changes that make each target repository a mirror of its source."""

from pyspark.sql import DataFrame

from migration_lens.functions.paths import build_git_remote_url
from migration_lens.keys import REPOSITORY_KEY
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.reconciliation.sides import both_sides, pair_roles
from migration_lens.sources.estate import Estate

PAIR_REF_KEY = [*REPOSITORY_KEY, "ref_name"]


def compute_ref_changes(estate: Estate) -> DataFrame:
    """Return one action per pair and ref. Sources without refs are skipped, so a failed fetch cannot wipe a target."""
    refs = estate.table("git_refs").filter("name != ''")
    pairs = estate.pairs("git_migration")
    fetched_pairs = pairs.join(
        refs.select(*REPOSITORY_KEY).distinct(), list(REPOSITORY_KEY), "semi"
    )
    remote_url = build_git_remote_url(
        "https", "target_url", "target_project", "target_repo"
    )
    paired_refs = both_sides(refs, pairs, REPOSITORY_KEY, ["name"], ["object_id"])
    return lookup_join(
        paired_refs,
        fetched_pairs.select(*REPOSITORY_KEY, remote_url.alias("target_remote")),
        REPOSITORY_KEY,
    ).selectExpr(
        *REPOSITORY_KEY,
        "name AS ref_name",
        """CASE WHEN target IS NULL THEN 'create' WHEN source IS NULL THEN 'delete'
                WHEN source.object_id <=> target.object_id THEN 'keep' ELSE 'update' END AS action""",
        "source.object_id AS source_object_id",
        "target.object_id AS target_object_id",
        "target_remote",
    )


def target_refs(estate: Estate) -> DataFrame:
    """Return the refs of each pair's target repository, keyed by the source repository."""
    targets = pair_roles(estate.pairs("git_migration"), REPOSITORY_KEY).filter(
        "NOT is_source"
    )
    return lookup_join(estate.git_refs, targets, REPOSITORY_KEY).selectExpr(
        "pair.*", "name AS ref_name", "object_id"
    )


def apply_ref_changes(refs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the ``compute_ref_changes`` output to the ``target_refs`` output. This is idempotent."""
    upserts = changes.filter("action != 'delete'").selectExpr(
        *PAIR_REF_KEY, "source_object_id AS object_id"
    )
    return refs.join(changes, PAIR_REF_KEY, "anti").unionByName(upserts)
