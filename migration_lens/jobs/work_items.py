"""Jobs that map work items, repair their links, or update and delete them in place."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.fields import field
from migration_lens.keys import PROJECT_KEY, WORK_ITEM_KEY
from migration_lens.mapping import Settings, load_mapping
from migration_lens.operators.joins import union_all
from migration_lens.plans.work_items import attachments, edits, links, mapped, removal
from migration_lens.plans.work_items.links import TARGET_LINK
from migration_lens.scratch import materialize
from migration_lens.session import run_concurrently
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Output


def link_migration(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the links between migrated items, and insert the new ones into the ``target_links`` table."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    plan_df = writer.publish("link_plan", links.moved_links(estate))
    desired_links_df = (
        plan_df.filter("status = 'create'")
        .select(*TARGET_LINK)
        .unionByName(links.target_links(estate))
    )
    writer.keyed("target_links", TARGET_LINK).add_absent(desired_links_df)
    return plan_df.drop("target_collection")


def attachment_link_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rewrite attachment links in descriptions and comments to reference the files uploaded to the target.

    Embedded files that have not been uploaded yet are listed in ``uploads_due``.
    """
    writer = Output(spark, output)
    repaired_df = writer.publish(
        "repaired_texts", attachments.repaired_texts(Estate.open(spark, source))
    )
    writer.write(
        uploads_due=repaired_df.select(
            *PROJECT_KEY, F.explode("unresolved").alias("attachment_id")
        ).distinct()
    )
    count_exprs = "bigint(repaired)", "bigint(size(unresolved)) AS unresolved"
    return repaired_df.selectExpr(
        *WORK_ITEM_KEY,
        "kind",
        "coalesce(ordinal, 0) AS ordinal",
        "repaired_text",
        *count_exprs,
    )


def mapping_document_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = "full_mapping",
) -> DataFrame:
    """Apply a mapping document's field, type, node and user maps to all items, and return the main fields."""
    mapping = load_mapping(spark, settings)
    items_df = Output(spark, output).publish(
        "mapped_items", mapped.map_work_items(Estate.open(spark, source), mapping)
    )
    display_fields = {
        "work_item_type": fields.TYPE,
        "state": fields.STATE,
        "area_path": fields.AREA_PATH,
        "iteration_path": fields.ITERATION_PATH,
        "assigned_to": fields.ASSIGNED_TO,
        "tags": fields.TAGS,
    }
    return items_df.withColumns(
        {column: field(name) for column, name in display_fields.items()}
    ).drop("fields")


def user_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the user map to the identity fields, and write the unmapped users."""
    writer = Output(spark, output)
    users_df = writer.publish(
        "translated_users", mapped.map_users(Estate.open(spark, source))
    )
    writer.write(
        unmapped_users=users_df.filter("NOT mapped")
        .groupBy("source_user")
        .agg(F.count("*").alias("mentions"))
    )
    return users_df


def work_item_bulk_update_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = "convert_process",
    what_if: bool = False,
) -> DataFrame:
    """Convert the selected items in the ``current_items`` table to another process, and return them."""
    return _edit_in_place(spark, source, output, settings, what_if).select(
        "collection",
        "id",
        F.col("rev").alias("new_rev"),
        field(fields.STATE).alias("state"),
        field(fields.STACK_RANK).alias("stack_rank"),
        field(fields.STORY_POINTS).alias("story_points"),
        field(fields.TAGS).alias("tags"),
    )


def reflected_id_reset_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = "reset_marker",
    what_if: bool = False,
) -> DataFrame:
    """Remove the reflected ID from migrated items in the ``current_items`` table so they can be migrated again."""
    return _edit_in_place(spark, source, output, settings, what_if).select(
        *PROJECT_KEY,
        "id",
        F.col("replaced")[fields.REFLECTED_ID].alias("old_reflected_id"),
        F.sort_array(F.map_keys("fields")).alias("field_names"),
    )


def work_item_delete_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = "delete_rehearsal",
) -> DataFrame:
    """Delete the selected target items with their revisions and comments, so that a migration starts clean.

    Deletes apply to the job's own item, revision and comment tables, which are seeded from the estate, and are
    logged in ``deleted_items``. Returns every item originally in the target projects with its remaining row count.
    """
    mapping = load_mapping(spark, settings)
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    tables = {
        name: writer.keyed(name, ["collection", id_col])
        for name, (id_col, _) in removal.ITEM_TABLE_KEYS.items()
    }
    seed_dfs = {
        name: estate.table(name) for name, table in tables.items() if not table.exists()
    }
    run_concurrently(
        spark, {name: partial(tables[name].upsert, df) for name, df in seed_dfs.items()}
    )

    def with_row_counts(df: DataFrame) -> DataFrame:
        return removal.with_row_counts(
            df, {name: table.read() for name, table in tables.items()}
        )

    def delete_from(name: str) -> None:
        tables[name].delete(deleted_df.select(*WORK_ITEM_KEY).toDF(*tables[name].keys))

    items_df = materialize(
        removal.flag_items_for_deletion(
            estate.replace(work_items=tables["work_items"].read()), mapping
        )
    )
    count_exprs = (
        "work_item_revisions AS revisions_removed",
        "work_item_comments AS comments_removed",
    )
    to_delete_df = with_row_counts(items_df.filter("deleted")).selectExpr(
        *items_df.columns, *count_exprs
    )
    # Write the deletion log first, so that a restart can finish the logged deletes in every table.
    deleted_df = (
        writer.keyed("deleted_items", WORK_ITEM_KEY).add_absent(to_delete_df).read()
    )
    run_concurrently(spark, {name: partial(delete_from, name) for name in tables})
    original_df = union_all(
        [deleted_df, items_df.join(deleted_df, list(WORK_ITEM_KEY), "anti")]
    ).fillna(0)
    return with_row_counts(original_df).select(
        *deleted_df.columns, sum(map(F.col, tables)).alias("rows_left")
    )


def _edit_in_place(
    spark: SparkSession,
    source: Source,
    output: str | None,
    settings: Settings,
    what_if: bool,
) -> DataFrame:
    """Update the ``current_items`` table and return all items edited with these settings, including in earlier runs.

    ``what_if`` performs a dry run: it writes nothing and returns only the items with pending edits.
    """
    mapping = load_mapping(spark, settings)
    table = Output(spark, output).table("current_items")
    items_df = edits.get_editable_items(
        Estate.open(spark, source), table.read() if table.exists() else None
    )
    edited_df = edits.apply_pending_edits(
        edits.get_pending_items(items_df, mapping) if what_if else items_df, mapping
    )
    return edits.get_edited_items(
        edited_df if what_if else table.write(edited_df).read(), mapping
    )
