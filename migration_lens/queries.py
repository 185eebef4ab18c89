"""Read-only queries over an estate.

Each query takes a Spark session and a ``source`` folder or estate, and returns a DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from migration_lens.functions.paths import HOSTED_DOMAIN
from migration_lens.mapping import Selection, Settings, load_mapping
from migration_lens.mapping.selection import BUILTIN_SELECTIONS
from migration_lens.operators.profile import profile_columns
from migration_lens.plans.crawl import gaps, health
from migration_lens.plans.git import history as git_history
from migration_lens.plans.git import sheets as git_sheets
from migration_lens.plans.git import storage
from migration_lens.plans.reconciliation import contents, histories
from migration_lens.plans.scope import entries, expansion
from migration_lens.plans.sizing import volumes
from migration_lens.plans.tfvc import history as tfvc_history
from migration_lens.plans.tfvc import replay
from migration_lens.plans.tfvc import sheets as tfvc_sheets
from migration_lens.plans.work_items import field_profile, mapped
from migration_lens.plans.work_items import sheets as item_sheets
from migration_lens.plans.work_items.rule_usage import compute_rule_usage
from migration_lens.sources.estate import Estate, Source


def project_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct projects requested in the TFVC and work item forms, keeping the first spelling of each."""
    return expansion.project_scope(Estate.open(spark, source))


def migration_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one source-to-target pair per project or repository, with conflicts flagged."""
    return entries.migration_pairs(Estate.open(spark, source))


def server_inventory(
    spark: SparkSession, source: Source, hosted_domain: str = HOSTED_DOMAIN
) -> DataFrame:
    """Parse the server addresses in the forms into host, instance and collection."""
    return entries.parse_server_addresses(Estate.open(spark, source), hosted_domain)


def run_summary_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's crawl end time and duration as label/value rows."""
    return health.summarize_crawl_run(Estate.open(spark, source))


def listing_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find ingested listings with missing pages, which should be refetched before relying on a report."""
    return gaps.find_missing_pages(Estate.open(spark, source))


def git_source_code_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """List the files and folders of each branch, with size, commit count and the branch's latest commit."""
    return git_sheets.source_code(Estate.open(spark, source))


def git_commits_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """List the commits of each branch, deduplicated across overlapping pages."""
    return git_sheets.commits(Estate.open(spark, source))


def git_tags_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """List annotated tags with their message, tagger, timestamp and commit."""
    return git_sheets.tags(Estate.open(spark, source))


def git_all_commits_sheet(
    spark: SparkSession, source: Source, all_tags: bool = False
) -> DataFrame:
    """List the distinct commits of each repository, with the tag that points to each.

    If a commit has multiple tags, the last one listed is used. Set ``all_tags`` to return one row per tag.
    """
    return git_sheets.get_distinct_commits(Estate.open(spark, source), all_tags)


def sheet_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the nulls, lengths and display widths of each column in the Git source code sheet."""
    return profile_columns(git_source_code_sheet(spark, source))


def git_file_last_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last commit that modified each file on each branch."""
    return git_history.get_last_commit_per_file(Estate.open(spark, source))


def git_branch_divergence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how far each branch is ahead of and behind the default branch, to find merged and stale branches."""
    return git_history.compute_branch_divergence(Estate.open(spark, source))


def git_commit_first_release(spark: SparkSession, source: Source) -> DataFrame:
    """Find the earliest annotated tag that contains each commit."""
    return git_history.find_first_release(Estate.open(spark, source))


def git_largest_files(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Find the largest blobs in each repository, since oversized files can cause a push to be rejected."""
    return storage.find_largest_files(Estate.open(spark, source), count)


def git_folder_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up file counts and bytes by folder to show where a repository could be split."""
    return storage.compute_folder_sizes(Estate.open(spark, source))


def forked_repositories(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate repositories to avoid migrating the same content twice."""
    return storage.find_forks(Estate.open(spark, source), threshold)


def tfvc_summary_sheet(
    spark: SparkSession, source: Source, boundary: bool = False
) -> DataFrame:
    """Count the items in each TFVC branch and those outside any branch."""
    estate = Estate.open(spark, source)
    return tfvc_sheets.summary(
        estate, tfvc_sheets.assign_items_to_slices(estate, boundary)
    )


def tfvc_files_sheet(
    spark: SparkSession, source: Source, boundary: bool = False
) -> DataFrame:
    """List the items in each TFVC branch with their latest changeset."""
    estate = Estate.open(spark, source)
    return tfvc_sheets.build_files_sheet(
        estate, tfvc_sheets.assign_items_to_slices(estate, boundary)
    )


def tfvc_changesets_sheet(
    spark: SparkSession, source: Source, newest: int | None = None
) -> DataFrame:
    """List the changesets of each project, ranked newest first."""
    return tfvc_sheets.build_changesets_sheet(Estate.open(spark, source), newest)


def tfvc_shelvesets_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """List the shelvesets in each collection."""
    return tfvc_sheets.build_shelvesets_sheet(Estate.open(spark, source))


def sheet_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find TFVC branches whose sheet names would collide in a workbook."""
    return tfvc_sheets.find_sheet_name_collisions(Estate.open(spark, source))


def tfvc_item_owning_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Match each TFVC item to the innermost branch that contains it."""
    return tfvc_sheets.find_owning_branch(Estate.open(spark, source))


def tfvc_skipped_deletes(
    spark: SparkSession, source: Source, boundary: bool = False
) -> DataFrame:
    """Find the deletes that a migration cannot apply to the target, with the reason for each."""
    estate = Estate.open(spark, source)
    return replay.skipped_deletes(
        replay.with_target_version(
            estate, replay.aggregate_changes_by_path(estate, boundary)
        )
    )


def tfvc_path_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validity range of each file version, so the tree can be queried as of any changeset."""
    return tfvc_history.build_path_versions(Estate.open(spark, source))


def tfvc_file_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each renamed or branched file to its original path, which a snapshot migration does not preserve."""
    return tfvc_history.trace_file_lineage(Estate.open(spark, source))


def work_items_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return one human-readable row per work item, with its plain-text description, users and latest comment."""
    return item_sheets.items(Estate.open(spark, source))


def work_item_comment_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return all work item comments as plain text."""
    return item_sheets.extract_comment_text(Estate.open(spark, source))


def work_item_id_batches(
    spark: SparkSession, source: Source, size: int = item_sheets.IDS_PER_REQUEST
) -> DataFrame:
    """Split each project's work item IDs into batches for fetching."""
    return item_sheets.build_id_batches(Estate.open(spark, source), size)


def work_item_selection(
    spark: SparkSession,
    source: Source,
    selections: Mapping[str, Selection] = BUILTIN_SELECTIONS,
) -> DataFrame:
    """Return the work items matching each selection, ranked per project with the most recently changed first."""
    return item_sheets.select_items(Estate.open(spark, source), selections)


def field_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer a database column type for each work item field, per project."""
    return field_profile.infer_column_types(Estate.open(spark, source))


def work_item_field_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Profile field usage per work item type, as a basis for writing field maps."""
    return field_profile.compute_field_usage(Estate.open(spark, source))


def field_copy_maps(
    spark: SparkSession, source: Source, settings: Settings = "copy_fields"
) -> DataFrame:
    """Preview the effect of field-to-field copies and skipped fields on each item."""
    return mapped.get_copied_fields(
        Estate.open(spark, source), load_mapping(spark, settings)
    )


def field_value_maps(
    spark: SparkSession, source: Source, settings: Settings = "translate_values"
) -> DataFrame:
    """Preview the effect of value maps, the type map and conditional maps on each item."""
    return mapped.get_translated_values(
        Estate.open(spark, source), load_mapping(spark, settings)
    )


def field_tag_maps(
    spark: SparkSession, source: Source, settings: Settings = "keep_as_tags"
) -> DataFrame:
    """Preview the tags used to preserve values that have no corresponding target field."""
    return mapped.tags(Estate.open(spark, source), load_mapping(spark, settings))


def field_text_maps(
    spark: SparkSession, source: Source, settings: Settings = "rewrite_text"
) -> DataFrame:
    """Preview the effect of regex replacements and field merges on each item."""
    return mapped.get_rewritten_text(
        Estate.open(spark, source), load_mapping(spark, settings)
    )


def field_string_clean(
    spark: SparkSession, source: Source, settings: Settings = "migration"
) -> DataFrame:
    """Find the field values that lose characters or are truncated during migration."""
    return mapped.find_cleaning_losses(
        Estate.open(spark, source), load_mapping(spark, settings)
    )


def mapping_rule_usage(
    spark: SparkSession, source: Source, settings: Settings = "full_mapping"
) -> DataFrame:
    """Count the source items affected by each rule of a mapping document, to identify unused rules."""
    return compute_rule_usage(Estate.open(spark, source), load_mapping(spark, settings))


def node_path_map(
    spark: SparkSession, source: Source, settings: Settings = "reorganize_nodes"
) -> DataFrame:
    """Map each area and iteration path in use to its target path, and flag whether it passes the filters."""
    paths_df = mapped.map_node_paths(
        Estate.open(spark, source), load_mapping(spark, settings)
    )
    return paths_df.select(
        "collection", "project", "kind", "source_path", "target_path", "included"
    )


def reconcile_git_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find the files that differ between each source repository and its target."""
    return contents.git_files(Estate.open(spark, source))


def reconcile_git_commits(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the full commit history of each branch exists in the target."""
    return contents.git_commits(Estate.open(spark, source))


def reconcile_tfvc_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find the TFVC files that are missing, extra or a different size in the target."""
    return contents.compare_tfvc_files(Estate.open(spark, source))


def reconcile_work_items(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each work item was migrated exactly once and unchanged."""
    return contents.work_items(Estate.open(spark, source))


def reconcile_work_item_revisions(
    spark: SparkSession, source: Source, settings: Settings = "unchanged"
) -> DataFrame:
    """Reconcile the source and target revisions of each copied item, using the mapping in ``settings``."""
    mapping = load_mapping(spark, settings)
    estate = Estate.open(spark, source)
    return histories.classify_revisions(
        estate, mapping, histories.get_copied_items(estate)
    )


def estate_sizing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Git, TFVC and work item volumes per project, per collection and in total."""
    return volumes.compute_volumes(Estate.open(spark, source))


def approx_estate_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct counts of file contents, commits and authors per collection and in total."""
    return volumes.estimate_distinct_counts(Estate.open(spark, source))


def approx_file_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate file size quantiles per collection for both Git and TFVC."""
    return volumes.estimate_file_size_quantiles(Estate.open(spark, source))
