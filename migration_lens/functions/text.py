"""String helpers for trimming, handling null and empty values, and sanitizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# The code points with the Unicode property White_Space. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Restrictions that spreadsheet applications place on sheet names.
SHEET_NAME_FORBIDDEN_CHARS = "\\/*?:[]"
MAX_SHEET_NAME_LENGTH = 31


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_non_empty(text: ColumnLike) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnLike) -> Column:
    return F.nullif(text, F.lit(""))


def fill_null(value: ColumnLike, default: object) -> Column:
    """Replace nulls with a literal default. Empty strings are preserved."""
    return F.coalesce(value, F.lit(default))


def lookup_value(key: ColumnLike, mapping: dict[str, str]) -> Column:
    """Look up a key in a literal mapping, returning null if it is missing."""
    lookup_map = F.create_map(
        *[F.lit(text) for entry in mapping.items() for text in entry]
    )
    return F.try_element_at(lookup_map.cast("map<string,string>"), key)


def remove_substring(text: ColumnLike, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(substring), F.lit(""))


def escape_replacement(text: ColumnLike) -> Column:
    """Escape text for use as a literal replacement in ``regexp_replace``."""
    return F.regexp_replace(text, r"[\\$]", r"\\$0")


def sheet_name(name: ColumnLike) -> Column:
    """Sanitize a name for use as a spreadsheet sheet name. Distinct names can collide."""
    return F.substring(
        F.translate(name, SHEET_NAME_FORBIDDEN_CHARS, ""), 1, MAX_SHEET_NAME_LENGTH
    )


def folder_label(name: ColumnLike) -> Column:
    """Build a folder name that is safe on any file system: a slug of the end of the name, followed by its hash."""
    slug = F.btrim(
        F.regexp_replace(F.right(name, F.lit(40)), "[^A-Za-z0-9-]+", "_"), F.lit("_-")
    )
    return F.concat_ws("-", empty_to_null(slug), F.hex(F.xxhash64(name)))


def process_reference_name(name: ColumnLike) -> Column:
    """Build a process identifier. Identifiers that start with 'system' are reserved, so they get a prefix."""
    sanitized = F.regexp_replace(name, "[^A-Za-z0-9_]", "")
    return F.regexp_replace(sanitized, "(?i)^(?=system)", "custom_")


def title_case(column_name: str) -> str:
    """Convert a column name such as ``source_project`` to the header ``Source Project``."""
    return column_name.replace("_", " ").title()
