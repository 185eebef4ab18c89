"""Jobs that validate the input forms and resolve the migration scope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.plans.scope import expansion, processes, split_form
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.forms import (
    checked_rows,
    first_entries,
    read_split_form,
    rejected_rows,
)
from migration_lens.sources.output import Output, Sheet

DISPLAY_COLUMNS = (
    "server_url",
    "project_name",
    "repo_name",
    "branch_name",
    "target_url",
    "target_project",
)


def form_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean and validate form rows, writing accepted rows and rejected rows (with reasons) to separate tables."""
    validated_df = checked_rows(Estate.open(spark, source).table("form_rows"))
    tables = Output(spark, output).write(
        accepted=validated_df.filter("status = 'accepted'"),
        rejected=validated_df.filter("status != 'accepted'"),
    )
    rows_df = tables["accepted"].read().unionByName(tables["rejected"].read())
    return rows_df.select("row_id", "form", "status", "missing", *DISPLAY_COLUMNS)


def two_sheet_form_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    kind: str = "git_migration",
) -> DataFrame:
    """Combine the source and target sheets of a Git or TFVC form into the ``pairs`` table, omitting access tokens.

    ``source`` is the directory containing both sheets. The migration jobs use ``pairs`` as their input form.
    Returns the outcome of each form line.
    """
    if kind not in ("git_migration", "tfvc_migration"):
        raise InputError("the kind of the form must be git_migration or tfvc_migration")
    form_df = materialize(
        read_split_form(spark, Estate.open(spark, source).folder, kind)
    )
    pairs_df = first_entries(form_df, kind).withColumnsRenamed(
        {"project": "project_name", "repo": "repo_name"}
    )
    Output(spark, output).write(
        pairs=pairs_df.withColumn("form", F.lit(kind)),
        rejected_lines=rejected_rows(form_df, kind).join(
            form_df.select("row_id", "lacking_sheet"), "row_id"
        ),
    )
    return split_form.classify_form_lines(form_df, kind)


def git_scope(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Expand the Git form into repositories and branches, written as a table and as nested JSON documents."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    scope_df = writer.write(
        scope=expansion.git_scope(estate),
        rows_selecting_nothing=expansion.find_unmatched_git_rows(estate),
    )["scope"].read()
    writer.write(
        scope_documents=Sheet(expansion.nest_git_scope(scope_df), file_format="json")
    )
    return scope_df


def project_process_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    collection: str | None = None,
    project: str | None = None,
) -> DataFrame:
    """Resolve the process of each project in the work-item form, or of a single specified project.

    Also writes the inherited processes to create for projects that use a built-in process.
    """
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    if (collection is None) != (project is None):
        raise InputError("name both a collection and a project, or neither")
    if project is None:
        requests_df = estate.accepted("workitem_migration").select(
            "row_id", "collection", "project_name"
        )
    else:
        requests_df = spark.sql(
            "SELECT 0L AS row_id, ? AS collection, ? AS project_name",
            [collection, project],
        )
    resolved_df = writer.publish(
        "project_processes", processes.resolve_project_processes(estate, requests_df)
    )
    writer.write(processes_to_create=processes.plan_inherited_processes(resolved_df))
    return resolved_df.select(
        "row_id",
        "collection",
        "project",
        "outcome",
        "process_type",
        "process_name",
        "reference_name",
    )


def migration_preflight_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Determine, for each work-item form row, whether to migrate its process and create its target project."""
    estate = Estate.open(spark, source)
    requests_df = estate.accepted("workitem_migration").withColumn(
        "target_project", F.coalesce("target_project", "project_name")
    )
    actions_df = processes.plan_preflight_actions(
        estate, materialize(processes.resolve_project_processes(estate, requests_df))
    )
    tables = Output(spark, output).write(
        actions=actions_df, rejected_form_rows=estate.rejected("workitem_migration")
    )
    return tables["actions"].read()
