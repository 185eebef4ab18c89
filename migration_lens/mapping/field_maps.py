"""Field map types. Each builds column expressions over an item's input ``fields`` from its settings."""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.fields import AREA_PATH, TYPE, field
from migration_lens.functions.text import is_non_empty, fill_null, lookup_value

ALL_TYPES = "*"
PLACEHOLDER_PATTERN = re.compile(r"\{(\d+)\}")


@dataclass(frozen=True, kw_only=True)
class FieldMap:
    """Base class for rules that apply to work items whose type is in ``apply_to``."""

    apply_to: tuple[str, ...] = (ALL_TYPES,)

    def applies(self) -> Column:
        return (
            F.lit(True)
            if ALL_TYPES in self.apply_to
            else fill_null(field(TYPE).isin(*self.apply_to), False)
        )

    def values(self) -> dict[str, Column]:
        """Return the new values, keyed by target field. A null leaves the field unchanged."""
        return {}


@dataclass(frozen=True, kw_only=True)
class Copy(FieldMap):
    """Copy a field, falling back to ``default`` if it is null."""

    source: str
    target: str
    default: str | None = None

    def values(self) -> dict[str, Column]:
        return {self.target: fill_null(field(self.source), self.default)}


@dataclass(frozen=True, kw_only=True)
class CopyMany(FieldMap):
    """Copy several fields at once, given as source -> target."""

    fields: dict[str, str]

    def values(self) -> dict[str, Column]:
        return {target: field(source) for source, target in self.fields.items()}


@dataclass(frozen=True, kw_only=True)
class Skip(FieldMap):
    """Drop a field from the output."""

    target: str


@dataclass(frozen=True, kw_only=True)
class ValueMap(FieldMap):
    """Map values through a lookup table. Unmapped values become ``default`` if set, and otherwise pass through."""

    source: str
    target: str
    entries: dict[str, str]
    default: str | None = None

    def has_entry(self) -> Column:
        return lookup_value(field(self.source), self.entries).isNotNull()

    def values(self) -> dict[str, Column]:
        value = field(self.source)
        return {
            self.target: F.coalesce(
                lookup_value(value, self.entries), F.lit(self.default), value
            )
        }


@dataclass(frozen=True, kw_only=True)
class Conditional(FieldMap):
    """Set the fields in ``then`` if every field in ``when`` has the given value."""

    when: dict[str, str]
    then: dict[str, str]

    def values(self) -> dict[str, Column]:
        condition = reduce(
            operator.and_,
            [field(name) == value for name, value in self.when.items()],
            F.lit(True),
        )
        return {name: F.when(condition, value) for name, value in self.then.items()}


@dataclass(frozen=True, kw_only=True)
class PatternReplace(FieldMap):
    """If the source matches a Java regex, set the target to the source value with every match replaced."""

    source: str
    target: str
    pattern: str
    replacement: str

    def values(self) -> dict[str, Column]:
        value = field(self.source)
        pattern = enable_unix_lines(self.pattern)
        return {
            self.target: F.when(
                value.rlike(pattern), F.regexp_replace(value, pattern, self.replacement)
            )
        }


@dataclass(frozen=True, kw_only=True)
class Merge(FieldMap):
    """Substitute the sources for ``{0}``, ``{1}`` ... in ``format``, unless the target contains ``done_marker``."""

    sources: tuple[str, ...]
    target: str
    format: str
    done_marker: str | None = None

    def __post_init__(self) -> None:
        _validate_template(self.format, len(self.sources))

    def is_done(self) -> Column:
        return (
            fill_null(field(self.target).contains(self.done_marker), False)
            if self.done_marker
            else F.lit(False)
        )

    def values(self) -> dict[str, Column]:
        merged = _format_template(self.format, [field(name) for name in self.sources])
        return {self.target: F.when(~self.is_done(), merged)}


@dataclass(frozen=True, kw_only=True)
class ToTag(FieldMap):
    """Append a field's value as a tag if it is non-empty and contains a match for ``pattern``, when one is set."""

    source: str
    format: str = "{0}"
    pattern: str | None = None

    def __post_init__(self) -> None:
        _validate_template(self.format, 1)

    def tags(self) -> Column:
        value = field(self.source)
        should_tag = (
            is_non_empty(value) & value.rlike(enable_unix_lines(self.pattern))
            if self.pattern
            else is_non_empty(value)
        )
        return F.array(F.when(should_tag, _format_template(self.format, [value])))


@dataclass(frozen=True, kw_only=True)
class PathToTags(FieldMap):
    """Append each segment of a node path as a tag, omitting the first ``skip`` segments."""

    skip: int
    source: str = AREA_PATH

    def __post_init__(self) -> None:
        if self.skip < 0:
            raise ValueError("skip cannot be negative")

    def tags(self) -> Column:
        return F.filter(
            F.split(field(self.source), r"\\"), lambda _, index: index >= self.skip
        )


FIELD_MAP_CLASSES = {
    "copy": Copy,
    "copy_many": CopyMany,
    "skip": Skip,
    "value_map": ValueMap,
    "conditional": Conditional,
    "pattern_replace": PatternReplace,
    "merge": Merge,
    "to_tag": ToTag,
    "path_to_tags": PathToTags,
}


def enable_unix_lines(pattern: str) -> str:
    """Enable Java's UNIX_LINES flag so that ``.`` matches anything but a line feed, as in most regex dialects."""
    return f"(?d){pattern}"


def _format_template(template: str, values: list[Column]) -> Column:
    parts = PLACEHOLDER_PATTERN.split(template)
    return F.concat_ws(
        "",
        *[
            values[int(part)] if index % 2 else F.lit(part)
            for index, part in enumerate(parts)
        ],
    )


def _validate_template(template: str, count: int) -> None:
    if any(int(index) >= count for index in PLACEHOLDER_PATTERN.findall(template)):
        raise ValueError(
            f"the format {template!r} has a placeholder without a source field"
        )
