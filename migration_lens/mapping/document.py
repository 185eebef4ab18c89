"""The top-level mapping config, applied to work items as a single projection."""

import operator
from collections import defaultdict
from dataclasses import dataclass, replace
from dataclasses import field as option
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.fields import (
    NODE_FIELDS,
    TAGS,
    TYPE,
    field,
    node_paths_by_kind,
    extract_identities,
    update_fields,
)
from migration_lens.functions.text import empty_to_null, lookup_value, trim
from migration_lens.keys import WORK_ITEM_KEY
from migration_lens.mapping.field_maps import (
    FieldMap,
    PathToTags,
    Skip,
    ToTag,
    enable_unix_lines,
)
from migration_lens.mapping.nodes import NodeMap, Replacement
from migration_lens.mapping.selection import Selection
from migration_lens.operators.joins import lookup_join

TAG_SEPARATOR = "; "
# The maximum attachment size that the hosted service accepts.
MAX_ATTACHMENT_BYTES = 480_000_000


@dataclass(frozen=True, kw_only=True)
class CleaningRules:
    """Regex replacements and truncation applied to every source value so that the target accepts it."""

    replacements: tuple[Replacement, ...] = ()
    max_length: int | None = None

    def __post_init__(self) -> None:
        if self.max_length is not None and self.max_length < 1:
            raise ValueError("max_length must be at least 1")

    def replace(self, value: Column) -> Column:
        for step in self.replacements:
            value = F.regexp_replace(
                value, enable_unix_lines(step.pattern), step.replacement
            )
        return value

    def cut(self, value: Column) -> Column:
        return (
            value if self.max_length is None else F.substring(value, 1, self.max_length)
        )


@dataclass(frozen=True, kw_only=True)
class Mapping:
    """Settings for a work-item job.

    Every map reads the input item, never the output of another map. If several maps set the same field, the
    last one takes precedence. Tags are appended in map order.

    Attributes:
        description: free-text description of the config; it has no effect.
        select: which items the job processes.
        clean: cleaning applied to every source value before any map reads it.
        field_maps: ordered rules for individual fields and tags.
        type_map: source work-item type -> target type; unmapped types are unchanged.
        areas, iterations: the rules and filters for area and iteration paths.
        user_fields: the identity fields to translate when a user map is supplied.
        repository_map: source repository name -> target name, for commit links.
        max_revisions: how many of an item's latest revisions to migrate; 0 means all.
        collapse_revisions: migrate only the latest revision.
        final_type: give every migrated revision the type of the item's latest revision.
        on_missing_node: what to do if an area or iteration path is missing in the target: ``stop`` the pair,
            ``skip`` the item or revision, ``create`` the node, or ``ignore`` it.
        all_nodes: with ``create``, also create source nodes that no item uses.
        links, attachments, repair_addresses: whether to migrate links and attachments with their items, and
            whether to rewrite embedded attachment URLs to point to the target. These and ``on_missing_node``
            use the job's defaults when unset.
        max_attachment_bytes: larger attachments are rejected.
        attach_history, migration_comment: whether a migrated item gets its full source history as an
            attachment, and a comment recording its origin. Both use the job's defaults when unset.
        skip_existing: skip items that already exist in the target. Only the second pass can disable this.
    """

    description: str = option(default="", repr=False, compare=False)
    select: Selection = Selection()
    clean: CleaningRules = CleaningRules()
    field_maps: tuple[FieldMap, ...] = ()
    type_map: dict[str, str] = option(default_factory=dict)
    areas: NodeMap = NodeMap()
    iterations: NodeMap = NodeMap()
    user_fields: tuple[str, ...] = ()
    repository_map: dict[str, str] = option(default_factory=dict)
    max_revisions: int = 0
    collapse_revisions: bool = False
    final_type: bool = True
    on_missing_node: str | None = None
    all_nodes: bool = option(default=False, repr=False)
    links: bool | None = None
    attachments: bool | None = None
    repair_addresses: bool | None = None
    max_attachment_bytes: int = MAX_ATTACHMENT_BYTES
    attach_history: bool | None = option(default=None, repr=False)
    migration_comment: bool | None = option(default=None, repr=False)
    skip_existing: bool | None = option(default=None, repr=False)

    def __post_init__(self) -> None:
        if min(self.max_revisions, self.max_attachment_bytes) < 0:
            raise ValueError(
                "max_revisions and max_attachment_bytes cannot be negative"
            )
        if self.on_missing_node not in (None, "stop", "skip", "create", "ignore"):
            raise ValueError("on_missing_node must be stop, skip, create or ignore")

    def with_defaults(self, **defaults: object) -> "Mapping":
        """Return a copy with unset options filled in from a job's ``defaults``."""
        return replace(
            self,
            **{
                name: value
                for name, value in defaults.items()
                if getattr(self, name) is None
            },
        )

    @property
    def node_maps(self) -> dict[str, NodeMap]:
        return {"area": self.areas, "iteration": self.iterations}

    @property
    def revision_limit(self) -> int:
        """The number of latest revisions to migrate per item; 0 means all."""
        return 1 if self.collapse_revisions else self.max_revisions

    @property
    def checks_nodes(self) -> bool:
        """Whether the migration validates that every path it writes exists in the target."""
        return self.on_missing_node in ("stop", "skip", "create")

    def selects(self) -> Column:
        """Return a predicate for items that match the selection and whose paths pass the node filters."""
        predicate = self.select.condition()
        for kind, node_map in self.node_maps.items():
            predicate &= node_map.includes(field(NODE_FIELDS[kind]))
        return predicate

    def target_type(self, source_type: Column) -> Column:
        return F.coalesce(lookup_value(source_type, self.type_map), source_type)

    def tags(self) -> Column:
        """Return the item's existing tags followed by the mapped tags, trimmed, non-empty and deduplicated."""
        mapped_tags = [F.when(rule.applies(), rule.tags()) for rule in self._tag_maps]
        tag_arrays = F.array_compact(F.array(F.split(field(TAGS), ";"), *mapped_tags))
        return F.array_distinct(
            F.filter(F.transform(F.flatten(tag_arrays), trim), lambda tag: tag != "")
        )

    def changes(self) -> dict[str, Column]:
        """Return the new value of each field set by a field or type map, or null where no map applies."""
        candidates = defaultdict(list)
        for rule in self.field_maps:
            for name, value in rule.values().items():
                candidates[name].insert(0, F.when(rule.applies(), value))
        if self.type_map:
            candidates[TYPE].insert(0, lookup_value(field(TYPE), self.type_map))
        if self._tag_maps:
            has_tag_rule = reduce(
                operator.or_, [rule.applies() for rule in self._tag_maps]
            )
            candidates[TAGS].insert(
                0, F.when(has_tag_rule, F.array_join(self.tags(), TAG_SEPARATOR))
            )
        return {name: F.coalesce(*values) for name, values in candidates.items()}

    def assigned(self, **field_names: str) -> dict[str, Column]:
        """Return the mapped value of each given field, keyed by column name, or null if no map sets it."""
        changes = self.changes()
        return {
            column: changes.get(name, F.lit(None).cast("string"))
            for column, name in field_names.items()
        }

    def values(self, **field_names: str) -> dict[str, Column]:
        """Like ``assigned``, but fall back to the item's existing value if no map sets the field."""
        return {
            column: F.coalesce(value, field(field_names[column]))
            for column, value in self.assigned(**field_names).items()
        }

    def without_skipped(self, fields: Column) -> Column:
        skipped = [
            F.when(rule.applies(), rule.target)
            for rule in self.field_maps
            if isinstance(rule, Skip)
        ]
        if not skipped:
            return fields
        return F.map_filter(
            fields,
            lambda name, _: ~F.array_contains(F.array_compact(F.array(*skipped)), name),
        )

    def apply(self, items: DataFrame, user_map: DataFrame | None = None) -> DataFrame:
        """Apply the mapping to the ``fields`` column. Items must be unique by collection, id and rev.

        Node maps apply only if the items have a ``target_project`` column. Only source values are cleaned,
        so target project and user names are preserved. Paths validated against the target's nodes are not
        cleaned either, since a cleaned path would refer to a different node.
        """
        should_map_users = bool(self.user_fields) and user_map is not None
        if should_map_users:
            items = self._with_target_users(items, user_map)
        items = items.withColumn("_checked_paths", node_paths_by_kind())
        if self.clean != CleaningRules():
            cleaned = F.transform_values(
                "fields", lambda _, value: self.clean.cut(self.clean.replace(value))
            )
            items = items.withColumn("fields", cleaned)
        changes = self.changes()
        if "target_project" in items.columns:
            for kind, name in NODE_FIELDS.items():
                source_path = (
                    empty_to_null(F.col("_checked_paths")[kind])
                    if self.checks_nodes
                    else field(name)
                )
                target_path = self.node_maps[kind].target_path(
                    source_path, F.col("target_project")
                )
                changes[name] = F.coalesce(changes.get(name, F.lit(None)), target_path)
        for name in self.user_fields if should_map_users else ():
            changes[name] = F.coalesce(
                F.col("_target_users")[name], changes.get(name, F.lit(None))
            )
        fields = self.without_skipped(update_fields(F.col("fields"), changes))
        return items.withColumn("fields", fields).drop(
            "_target_users", "_checked_paths"
        )

    @property
    def _tag_maps(self) -> list[ToTag | PathToTags]:
        return [
            rule for rule in self.field_maps if isinstance(rule, ToTag | PathToTags)
        ]

    def _with_target_users(self, items: DataFrame, user_map: DataFrame) -> DataFrame:
        join_keys = [*WORK_ITEM_KEY, "rev"]
        source_users = items.select(
            *join_keys,
            F.explode(extract_identities(self.user_fields)).alias(
                "field", "source_user"
            ),
        )
        users_by_field = F.map_from_entries(
            F.collect_list(F.struct("field", "target_user"))
        )
        target_users = (
            lookup_join(source_users, user_map, ["source_user"])
            .groupBy(*join_keys)
            .agg(users_by_field.alias("_target_users"))
        )
        return items.join(target_users, join_keys, "left")
