"""Measure which rules of a mapping document take effect on an estate.

A valid document can still contain rules that never fire: a rule with a misspelled field or type, one left over from
a template, or a node rule shadowed by an earlier one. These can only be detected against the data.
"""

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.fields import NODE_FIELDS, TYPE, field
from migration_lens.functions.text import fill_null, trim
from migration_lens.keys import PROJECT_KEY
from migration_lens.mapping import Mapping
from migration_lens.mapping.field_maps import (
    FIELD_MAP_CLASSES,
    FieldMap,
    PathToTags,
    Skip,
    ToTag,
    enable_unix_lines,
)
from migration_lens.operators.joins import lookup_join
from migration_lens.sources.estate import Estate

KIND_NAMES = {kind: name for name, kind in FIELD_MAP_CLASSES.items()}


def compute_rule_usage(estate: Estate, mapping: Mapping) -> DataFrame:
    """Count the selected source items and projects affected by each ``rule``, identified by its document path.

    A field map counts if it changes a field's value, skips an existing field, or produces a tag. A node rule
    counts if it is the first match. As in the mapping itself, rules are evaluated against cleaned values.
    """
    source_projects_df = estate.pairs("workitem_migration").select(*PROJECT_KEY)
    items_df = lookup_join(
        estate.current_items("fields", selected=mapping.selects()),
        source_projects_df,
        PROJECT_KEY,
        "semi",
    )
    cleaned_fields = F.transform_values(
        "fields", lambda _, value: mapping.clean.cut(mapping.clean.replace(value))
    )
    items_df = items_df.filter("selected").withColumns(
        {"raw": F.col("fields"), "fields": cleaned_fields}
    )

    rule_structs = [
        F.struct(
            F.lit(rule_path).alias("rule"),
            F.lit(kind).alias("kind"),
            has_effect.alias("acts"),
        )
        for rule_path, kind, has_effect in _iter_rules(mapping)
    ]
    by_project = items_df.select(
        *PROJECT_KEY, F.inline(F.array(*rule_structs))
    ).groupBy(*PROJECT_KEY, "rule", "kind")
    by_rule = by_project.agg(F.count_if("acts").alias("items")).groupBy("rule", "kind")
    return by_rule.agg(
        F.sum("items").alias("item_count"),
        F.expr("count_if(items > 0) AS project_count"),
    )


def _iter_rules(mapping: Mapping) -> Iterator[tuple[str, str, Column]]:
    yield "clean", "clean", F.map_values("raw") != F.map_values("fields")
    for source, target in mapping.type_map.items():
        yield f"type_map.{source}", "type", (field(TYPE) == source) & F.lit(
            source != target
        )
    for index, rule in enumerate(mapping.field_maps):
        yield f"field_maps[{index}]", KIND_NAMES[
            type(rule)
        ], rule.applies() & _has_effect(rule)
    for kind, node_map in mapping.node_maps.items():
        path = F.col("raw" if mapping.checks_nodes else "fields")[NODE_FIELDS[kind]]
        already_matched = F.lit(False)
        for index, rule in enumerate(node_map.rules):
            matches = fill_null(path.rlike(enable_unix_lines(rule.pattern)), False)
            yield f"{kind}s.rules[{index}]", kind, matches & ~already_matched
            already_matched |= matches


def _has_effect(rule: FieldMap) -> Column:
    if isinstance(rule, Skip):
        return F.map_contains_key("fields", rule.target)
    if isinstance(rule, ToTag | PathToTags):
        return F.exists(rule.tags(), lambda tag: trim(tag) != "")
    change_conditions = [
        value.isNotNull() & ~value.eqNullSafe(field(name))
        for name, value in rule.values().items()
    ]
    return reduce(operator.or_, change_conditions, F.lit(False))
