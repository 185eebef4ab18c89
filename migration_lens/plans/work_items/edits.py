"""Apply in-place edits to current work items.

The ``edits`` column records the values replaced by each mapping applied to an item. This keeps a restarted
job from applying a mapping twice and provides an audit trail. The ``source_rev`` column holds the revision
reported by the server, since an edit only increments ``rev`` locally.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.fields import diff_fields
from migration_lens.keys import WORK_ITEM_KEY
from migration_lens.mapping import Mapping
from migration_lens.operators.dedup import first_row
from migration_lens.sources.estate import Estate


def get_editable_items(
    estate: Estate, previously_edited: DataFrame | None = None
) -> DataFrame:
    """Return the current items, keeping earlier edits until the server reports a rev newer than the edited one."""
    empty_edits = F.create_map().cast("map<string, map<string, string>>")
    items = estate.table("work_items").withColumns(
        {"edits": empty_edits, "source_rev": F.col("rev")}
    )
    if previously_edited is not None:
        items = items.unionByName(previously_edited)
    return first_row(
        items, WORK_ITEM_KEY, [F.desc("source_rev"), F.size("edits").desc()]
    )


def get_pending_items(items: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the items that the mapping selects but has not yet edited."""
    return items.filter(_is_pending(mapping))


def apply_pending_edits(items: DataFrame, mapping: Mapping) -> DataFrame:
    """Apply the mapping to pending items and increment their ``rev``. Other items are returned unchanged."""
    mapping_hash = F.lit(_hash_mapping(mapping))
    flagged = items.withColumns(
        {"due": _is_pending(mapping), "before": F.col("fields")}
    )
    old_values = F.transform_values(
        diff_fields("before", "fields"), lambda _, change: change["old_value"]
    )
    is_pending = F.col("due")
    updated_cols = {
        "rev": F.expr("IF(due, rev + 1, rev)"),
        "fields": F.expr("IF(due, fields, before)"),
        "edits": F.when(
            is_pending, F.map_concat("edits", F.create_map(mapping_hash, old_values))
        ).otherwise(F.col("edits")),
    }
    return mapping.apply(flagged).withColumns(updated_cols).drop("due", "before")


def get_edited_items(items: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the items edited by the mapping, with their previous values in ``replaced``."""
    return items.withColumn("replaced", F.col("edits")[_hash_mapping(mapping)]).filter(
        "replaced IS NOT NULL"
    )


def _is_pending(mapping: Mapping) -> Column:
    return mapping.selects() & ~F.map_contains_key("edits", _hash_mapping(mapping))


def _hash_mapping(mapping: Mapping) -> str:
    return hashlib.sha256(repr(mapping).encode()).hexdigest()[:16]
