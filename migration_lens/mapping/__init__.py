"""Declarative rules for selecting work items and mapping them to the target."""

from migration_lens.mapping.document import Mapping
from migration_lens.mapping.loading import Settings, load_mapping
from migration_lens.mapping.selection import Selection

__all__ = ["Mapping", "Selection", "Settings", "load_mapping"]
