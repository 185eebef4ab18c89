"""Column expressions for work item fields and relations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.json_values import get_json_string_field
from migration_lens.functions.paths import last_segment
from migration_lens.functions.text import ColumnLike, as_column

# Server-side reference names of the fields that the jobs read.
TITLE = "System.Title"
TYPE = "System.WorkItemType"
STATE = "System.State"
AREA_PATH = "System.AreaPath"
ITERATION_PATH = "System.IterationPath"
DESCRIPTION = "System.Description"
DESCRIPTION_COPY = "System.Description2"
TAGS = "System.Tags"
CREATED_DATE = "System.CreatedDate"
CHANGED_DATE = "System.ChangedDate"
ASSIGNED_TO = "System.AssignedTo"
CHANGED_BY = "System.ChangedBy"
CREATED_BY = "System.CreatedBy"
CLOSED_DATE = "Microsoft.VSTS.Common.ClosedDate"
STACK_RANK = "Microsoft.VSTS.Common.StackRank"
STORY_POINTS = "Microsoft.VSTS.Scheduling.StoryPoints"
REFLECTED_ID = "Custom.ReflectedWorkItemId"
IDENTITY_FIELDS = (
    ASSIGNED_TO,
    CHANGED_BY,
    CREATED_BY,
    "Microsoft.VSTS.Common.ActivatedBy",
    "Microsoft.VSTS.Common.ResolvedBy",
    "Microsoft.VSTS.Common.ClosedBy",
)
NODE_FIELDS = {"area": AREA_PATH, "iteration": ITERATION_PATH}

# Server-side names of relation types.
ITEM_LINK_PREFIX = "System.LinkTypes."
PARENT_LINK = "System.LinkTypes.Hierarchy-Reverse"
ATTACHED_FILE = "AttachedFile"
ARTIFACT_LINK = "ArtifactLink"


def field(name: str) -> Column:
    """Return a value from the ``fields`` map, or null if the key is missing."""
    return F.col("fields")[name]


def update_fields(fields: Column, updates: dict[str, Column]) -> Column:
    """Upsert values into a field map. Null updates are ignored: they neither overwrite nor add a field."""
    if not updates:
        return fields
    update_map = F.create_map(
        *[part for name, value in updates.items() for part in (F.lit(name), value)]
    )
    non_null_updates = F.map_filter(update_map, lambda _, value: value.isNotNull())
    return F.map_zip_with(
        fields, non_null_updates, lambda _, old, new: F.coalesce(new, old)
    )


def diff_fields(before: ColumnLike, after: ColumnLike) -> Column:
    """Map each changed field to ``(old_value, new_value)``, treating missing fields as null."""
    pairs = F.map_zip_with(
        before,
        after,
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    return F.map_filter(
        pairs, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )


def display_name(identity: ColumnLike) -> Column:
    """Extract the display name from an identity, which servers return as either a JSON object or plain text."""
    identity = as_column(identity)
    return F.coalesce(
        F.when(identity.contains("{"), get_json_string_field(identity, "displayName")),
        identity,
    )


def extract_identities(field_names: tuple[str, ...] = IDENTITY_FIELDS) -> Column:
    """Map each identity field to its display name, omitting null and empty names."""
    identities = F.map_filter("fields", lambda name, _: name.isin(*field_names))
    display_names = F.transform_values(
        identities, lambda _, identity: display_name(identity)
    )
    return F.map_filter(display_names, lambda _, value: value != "")


def node_paths_by_kind() -> Column:
    """Map 'area' and 'iteration' to the work item's corresponding path."""
    return F.create_map(
        *[
            part
            for kind, name in NODE_FIELDS.items()
            for part in (F.lit(kind), field(name))
        ]
    )


def extract_item_links() -> Column:
    """Return the distinct ``(rel, linked_id)`` pairs of relations that link to other work items."""
    links = F.filter(
        "relations",
        lambda link: link["rel"].startswith(ITEM_LINK_PREFIX)
        & link["url"].rlike(r"/workItems/[0-9]{1,18}\z"),
    )
    return F.array_distinct(
        F.transform(
            links,
            lambda link: F.struct(
                link["rel"].alias("rel"),
                last_segment(link["url"]).cast("bigint").alias("linked_id"),
            ),
        )
    )
