"""Data processing jobs for Git repository migration."""

from pyspark.sql import DataFrame, SparkSession

from migration_lens.plans.git import mirror
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Output, Sheet
from migration_lens.sources.tables import BY_REPOSITORY


def git_mirror_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the ref changes needed to mirror each source repository, and write the resulting target refs."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    changes_df = writer.write(
        ref_changes=Sheet(mirror.compute_ref_changes(estate), BY_REPOSITORY),
        rejected_form_rows=estate.rejected("git_migration"),
    )["ref_changes"].read()
    writer.write(
        target_refs=Sheet(
            mirror.apply_ref_changes(mirror.target_refs(estate), changes_df),
            BY_REPOSITORY,
        )
    )
    return changes_df
