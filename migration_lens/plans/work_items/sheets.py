"""Build the work item report sheets, and order and batch items for fetching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.functions import fields
from migration_lens.functions.dates import descending_date_key
from migration_lens.functions.fields import display_name, field
from migration_lens.functions.markup import plain_text
from migration_lens.functions.text import fill_null
from migration_lens.keys import PROJECT_KEY, WORK_ITEM_KEY
from migration_lens.labels import NO_COMMENTS, NOT_AVAILABLE
from migration_lens.mapping.selection import BUILTIN_SELECTIONS, Selection
from migration_lens.operators.dedup import first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.operators.sequence import (
    get_counter_block,
    with_row_number,
    with_window_columns,
)
from migration_lens.sources.estate import Estate

COMMENT_KEY = ("collection", "work_item_id", "ordinal")
IDS_PER_REQUEST = 200


def items(estate: Estate, projects_df: DataFrame | None = None) -> DataFrame:
    """Return one human-readable row per work item, optionally filtered to the given projects.

    Only text that appears in the output is converted from HTML.
    """
    comments_df = estate.table("work_item_comments").select(
        "collection",
        F.expr("work_item_id AS id"),
        descending_date_key("created_date").alias("age"),
        "ordinal",
        "text",
    )
    latest_comments_df = first_row(comments_df, WORK_ITEM_KEY, ["age", "ordinal"])
    items_df = estate.current_items(
        title=fill_null(field(fields.TITLE), ""),
        work_item_type=fill_null(field(fields.TYPE), NOT_AVAILABLE),
        description=field(fields.DESCRIPTION),
        assignee=fill_null(display_name(field(fields.ASSIGNED_TO)), NOT_AVAILABLE),
        created_by=fill_null(display_name(field(fields.CREATED_BY)), NOT_AVAILABLE),
        created_date=fill_null(field(fields.CREATED_DATE), ""),
        state=fill_null(field(fields.STATE), NOT_AVAILABLE),
        links=fill_null(F.array_size("relations.rel"), 0),
        tags=fill_null(field(fields.TAGS), NOT_AVAILABLE),
    )
    if projects_df is not None:
        items_df = lookup_join(items_df, projects_df, PROJECT_KEY, "semi")
    return items_df.join(latest_comments_df, list(WORK_ITEM_KEY), "left").select(
        *PROJECT_KEY,
        "id",
        "title",
        "work_item_type",
        fill_null(plain_text("description"), NOT_AVAILABLE).alias("description"),
        "assignee",
        "created_by",
        fill_null(plain_text("text"), NO_COMMENTS).alias("comment"),
        "created_date",
        "state",
        "links",
        "tags",
    )


def count_by_type(sheet_df: DataFrame) -> DataFrame:
    return sheet_df.groupBy(*PROJECT_KEY, "work_item_type").agg(
        F.count("*").alias("item_count")
    )


def extract_comment_text(estate: Estate) -> DataFrame:
    """Deduplicate comments and convert them to plain text."""
    comments_df = (
        estate.table("work_item_comments").select(*COMMENT_KEY, "text").distinct()
    )
    return comments_df.select(*COMMENT_KEY, plain_text("text").alias("plain_text"))


def build_id_batches(estate: Estate, batch_size: int = IDS_PER_REQUEST) -> DataFrame:
    """Split each project's work item IDs into consecutive batches in ascending order."""
    numbered_df = with_row_number(
        estate.current_items(), PROJECT_KEY, ["id"], "number", get_counter_block("id")
    )
    return numbered_df.groupBy(
        *PROJECT_KEY, F.expr(f"(number - 1) DIV {batch_size} AS batch_no")
    ).agg(
        F.count("*").cast("int").alias("id_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.array_join(
            F.sort_array(F.collect_list("id")).cast("array<string>"), ","
        ).alias("id_list"),
    )


def select_items(
    estate: Estate, selections: Mapping[str, Selection] = BUILTIN_SELECTIONS
) -> DataFrame:
    """Return the items matching each selection, ranked per project with the most recently changed first.

    All selections share one sort: an item's position is the running count of selected items.
    """
    flags = {
        f"in_{index}": selection.condition()
        for index, selection in enumerate(selections.values())
    }
    items_df = estate.current_items(
        age=descending_date_key(field(fields.CHANGED_DATE)), **flags
    )
    running_counts_df = with_window_columns(
        items_df,
        PROJECT_KEY,
        ["age", "id"],
        totals={f"{flag}_so_far": F.col(flag).cast("int") for flag in flags},
    )
    positions = F.array(*[F.expr(f"IF({flag}, {flag}_so_far, NULL)") for flag in flags])
    exploded_positions = F.explode(
        F.map_from_arrays(F.lit(list(selections)), positions)
    ).alias("selection", "position")
    return (
        running_counts_df.select(*PROJECT_KEY, "id", exploded_positions)
        .filter("position IS NOT NULL")
        .select("selection", *PROJECT_KEY, "id", "position")
    )
