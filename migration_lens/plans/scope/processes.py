"""Resolve each project's process and plan the setup required before migrating its work items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.text import process_reference_name
from migration_lens.keys import PAGE_ORDER, PROJECT_KEY, TARGET_PROJECT_KEY
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.scope.expansion import get_projects_by_lowercase_name
from migration_lens.sources.estate import Estate

TEMPLATE_PROPERTY = "System.ProcessTemplateType"
# Built-in processes are read-only, so a migration requires an inherited process.
SYSTEM_PROCESSES = ("Basic", "Agile", "Scrum", "CMMI")
INHERITED_SUFFIX = "-custom-template"


def resolve_project_processes(estate: Estate, requests: DataFrame) -> DataFrame:
    """Add the process to each ``(collection, project_name)`` row. ``outcome`` reports which lookup failed, if any."""
    templates = first_row(
        estate.listed("properties").filter(F.col("name") == TEMPLATE_PROPERTY),
        PROJECT_KEY,
        PAGE_ORDER,
    ).selectExpr(*PROJECT_KEY, "nullif(value, '') AS type_id")
    processes = first_row(
        estate.listed("processes").filter("name != ''"),
        ["collection", "typeId"],
        PAGE_ORDER,
    ).selectExpr("collection", "typeId AS type_id", "name AS process")

    resolved = requests.withColumn("folded", F.lower("project_name"))
    resolved = lookup_join(
        resolved,
        get_projects_by_lowercase_name(estate),
        ["collection", "folded"],
        "left",
    )
    resolved = lookup_join(resolved, templates, PROJECT_KEY, "left")
    resolved = lookup_join(resolved, processes, ["collection", "type_id"], "left")

    process = F.col("process")
    is_built_in = process.isin(*SYSTEM_PROCESSES)
    process_name = F.when(
        is_built_in, F.concat(process, F.lit(INHERITED_SUFFIX))
    ).otherwise(process)
    return resolved.withColumns(
        {
            "outcome": F.when(F.isnull("project"), "project not found")
            .when(F.isnull("type_id"), "template not found")
            .when(F.isnull(process), "process not found")
            .otherwise("found"),
            "process_type": F.when(is_built_in, "System").when(
                ~is_built_in, "Inherited/Custom"
            ),
            "process_name": process_name,
            "reference_name": process_reference_name(process_name),
        }
    ).drop("folded")


def plan_inherited_processes(processes: DataFrame) -> DataFrame:
    """Return the processes to create on the source, once per collection, from ``resolve_project_processes`` output."""
    grouped = processes.filter("process_type = 'System'").groupBy(
        "collection", "process_name", "reference_name"
    )
    return grouped.agg(F.min("type_id").alias("parent_type_id"))


def plan_preflight_actions(estate: Estate, processes: DataFrame) -> DataFrame:
    """Plan the process migration and project creation for each migration row from ``resolve_project_processes``.

    If several rows need the same process or project in a target collection, only the first is assigned the action.
    """
    process_key = ["target_collection", "process_name"]
    target_processes = first_row(
        estate.listed("processes"), ["collection", "name"], PAGE_ORDER
    ).selectExpr(
        "collection AS target_collection",
        "name AS process_name",
        "typeId AS template_id",
    )
    target_projects = estate.listed("projects").selectExpr(
        "collection AS target_collection", "name AS target_project"
    )

    def flag_first_missing(
        keys: list[str], existing: DataFrame, flag_col: str
    ) -> DataFrame:
        required = (
            processes.filter("process_name IS NOT NULL")
            .groupBy(*keys)
            .agg(F.min("row_id").alias("row_id"))
        )
        return required.join(existing, keys, "anti").select(
            "row_id", F.lit(True).alias(flag_col)
        )

    def choose_action(flag_col: str, action: str) -> Column:
        return (
            F.when(F.isnull("process_name"), "skip")
            .when(F.col(flag_col), action)
            .otherwise("exists")
        )

    return (
        lookup_join(processes, target_processes, process_key, "left")
        .join(
            flag_first_missing(process_key, target_processes, "moves_process"),
            "row_id",
            "left",
        )
        .join(
            flag_first_missing(
                list(TARGET_PROJECT_KEY), target_projects.distinct(), "creates_project"
            ),
            "row_id",
            "left",
        )
        .select(
            "row_id",
            *TARGET_PROJECT_KEY,
            "process_name",
            choose_action("moves_process", "migrate").alias("process_action"),
            choose_action("creates_project", "create").alias("project_action"),
            "template_id",
        )
    )
