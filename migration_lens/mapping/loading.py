"""Load mapping documents and validate them before any data is processed."""

import dataclasses
import json
import re
import typing
from collections.abc import Iterator
from importlib import resources
from types import UnionType

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from migration_lens.errors import InvalidSettings
from migration_lens.mapping.classic import from_classic, is_classic
from migration_lens.mapping.document import Mapping
from migration_lens.mapping.field_maps import FIELD_MAP_CLASSES, FieldMap

Settings = Mapping | dict | str


def load_mapping(spark: SparkSession, settings: Settings) -> Mapping:
    """Load a mapping from a ``.json`` path, the name of a bundled document, or parsed JSON.

    Raises ``InvalidSettings`` with the location of the problem for malformed JSON, unknown or missing
    keys, values of the wrong type and regex patterns that do not compile.
    """
    if isinstance(settings, str):
        try:
            settings = json.loads(_read_document_text(spark, settings))
        except json.JSONDecodeError as error:
            raise InvalidSettings(f"{settings} is not valid JSON: {error}") from error
    if is_classic(settings):
        try:
            settings = from_classic(settings)
        except InvalidSettings:
            raise
        except (AttributeError, TypeError, ValueError) as error:
            raise InvalidSettings(
                f"a section of the settings has the wrong shape: {error}"
            ) from error
    mapping = (
        settings
        if isinstance(settings, Mapping)
        else _deserialize(Mapping, settings, "settings")
    )
    for rule in _iter_pattern_rules(mapping):
        _validate_pattern(spark, rule.pattern, getattr(rule, "replacement", ""))
    return mapping


def _read_document_text(spark: SparkSession, name: str) -> str:
    if name.endswith(".json"):
        row = spark.read.text(name, wholetext=True).first()
        return row.value.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") if row else ""
    resource = resources.files(__package__) / "documents" / f"{name}.json"
    if not resource.is_file():
        raise InvalidSettings(f"{name} is neither a .json path nor a bundled document")
    return resource.read_text(encoding="utf-8")


def _deserialize(target_type: type, value: object, path: str) -> object:
    """Deserialize parsed JSON into the annotated type ``target_type``."""
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if origin is UnionType:
        return None if value is None else _deserialize(type_args[0], value, path)
    expected_type = (
        list
        if origin is tuple
        else (
            dict
            if origin is dict or dataclasses.is_dataclass(target_type)
            else target_type
        )
    )
    if type(value) is not expected_type:
        raise InvalidSettings(f"{path} must be of type {expected_type.__name__}")
    if origin is tuple:
        return tuple(
            _deserialize(type_args[0], entry, f"{path}[{index}]")
            for index, entry in enumerate(value)
        )
    if origin is dict:
        return {
            name: _deserialize(type_args[1], entry, f"{path}.{name}")
            for name, entry in value.items()
        }
    if target_type is FieldMap:
        raw_options = dict(value)
        name = raw_options.pop("kind", None)
        if not isinstance(name, str) or name not in FIELD_MAP_CLASSES:
            raise InvalidSettings(
                f"{path}.kind must be one of {', '.join(FIELD_MAP_CLASSES)}"
            )
        return _deserialize_options(FIELD_MAP_CLASSES[name], raw_options, path)
    return (
        _deserialize_options(target_type, value, path)
        if dataclasses.is_dataclass(target_type)
        else value
    )


def _deserialize_options(target_type: type, raw_options: dict, path: str) -> object:
    type_hints = typing.get_type_hints(target_type)
    unknown_keys = sorted(raw_options.keys() - type_hints.keys())
    if unknown_keys:
        raise InvalidSettings(f"{path} has unknown members: {', '.join(unknown_keys)}")
    options = {
        name: _deserialize(type_hints[name], value, f"{path}.{name}")
        for name, value in raw_options.items()
    }
    try:
        return target_type(**options)
    except (TypeError, ValueError) as error:
        raise InvalidSettings(f"{path}: {error}") from error


def _iter_pattern_rules(mapping: Mapping) -> Iterator:
    rules = (
        *mapping.clean.replacements,
        *mapping.field_maps,
        *mapping.areas.rules,
        *mapping.iterations.rules,
    )
    return (rule for rule in rules if getattr(rule, "pattern", None) is not None)


def _validate_pattern(spark: SparkSession, pattern: str, replacement: str) -> None:
    """Validate a pattern and its replacement against Java's regex engine, since Python's dialect differs."""
    try:
        group_count = (
            getattr(spark._jvm, "java.util.regex.Pattern")
            .compile(pattern)
            .matcher("")
            .groupCount()
        )
    except IllegalArgumentException as error:
        raise InvalidSettings(
            f"the pattern {pattern!r} does not compile: {error}"
        ) from None
    if not re.fullmatch(
        rf"(\\.|\$[0-{min(group_count, 9)}]|\$\{{\w+\}}|[^\\$])*",
        replacement,
        re.DOTALL,
    ):
        raise InvalidSettings(
            f"the replacement {replacement!r} does not fit the pattern {pattern!r}"
        )
