"""Strict JSON parsing inside the JVM.

By default, ``from_json`` and ``get_json_object`` accept truncated documents and coerce numbers to strings.
These helpers require a complete document and return null for fields that do not match the declared type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from migration_lens.functions.text import ColumnLike

# By default, the parser treats strings over 20 million characters and very long numbers as malformed.
UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))
STRICT_JSON_OPTIONS = {
    **UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def get_json_field(text: ColumnLike, name: str, data_type: str = "variant") -> Column:
    """Extract a field from a single complete JSON object, or null if there is no such field of ``data_type``.

    Other fields are validated but discarded. With ``array<variant>`` the field can be of any size, since each
    element is a separate variant. With ``string`` the result is the JSON text of the value, whatever its type.

    The parser silently ignores anything after the first value. To detect trailing content, the text is wrapped in
    an array, followed by a sentinel holding its digest. The sentinel is the second element only if nothing trails.
    """
    digest = F.md5(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_digest":"'), digest, F.lit('"}]')
    )
    entries = F.from_json(
        wrapped_json,
        f"array<struct<`{name}`: {data_type}, _digest: string>>",
        STRICT_JSON_OPTIONS,
    )

    def extract_field(parsed: Column) -> Column:
        return F.when(
            F.get(parsed["entries"], 1)["_digest"] == parsed["digest"],
            F.get(parsed["entries"], 0)[name],
        )

    return _evaluate_once(
        F.struct(entries.alias("entries"), digest.alias("digest")), extract_field
    )


def get_json_string_field(text: ColumnLike, name: str) -> Column:
    """Like ``get_json_field``, but return null unless the field is a JSON string."""
    return _evaluate_once(get_json_field(text, name), as_string)


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: ColumnLike) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def get_variant_field(value: ColumnLike, name: str, data_type: DataType) -> Column:
    """Extract a field from a variant object as a string, or as nested structs and arrays of strings."""
    return _cast_variant(F.try_variant_get(value, f"$.{name}", "variant"), data_type)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                get_variant_field(value, f.name, f.dataType).alias(f.name)
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            as_array(value),
            lambda element: _cast_variant(element, data_type.elementType),
        )
    return as_string(value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
