"""Column expressions for file content and TFVC change types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.text import (
    WHITESPACE,
    ColumnLike,
    as_column,
    fill_null,
    remove_substring,
)

# A file is treated as binary if its first 1024 bytes contain any of these control bytes.
CONTROL_BYTES_PATTERN = r"[\x00-\x06\x0B\x0E-\x1A\x1C-\x1F\x7F]"
SNIFF_BYTES = 1024


def looks_binary(content: ColumnLike) -> Column:
    return F.decode(F.substring(content, 1, SNIFF_BYTES), "ISO-8859-1").rlike(
        CONTROL_BYTES_PATTERN
    )


def is_utf8_text(content: ColumnLike) -> Column:
    """Check whether the content is non-binary, valid UTF-8 and can therefore be sent as text without loss."""
    return ~looks_binary(content) & F.is_valid_utf8(as_column(content).cast("string"))


def decode_text(content: ColumnLike) -> Column:
    """Decode UTF-8 content and normalize line endings to LF."""
    return F.regexp_replace(as_column(content).cast("string"), r"\r\n?", "\n")


def as_base64(content: ColumnLike) -> Column:
    """Encode content as padded Base64 without line breaks."""
    return remove_substring(F.base64(content), "\r\n")


def byte_length(content: ColumnLike) -> Column:
    return F.octet_length(content).cast("bigint")


def is_removal(change_type: ColumnLike) -> Column:
    """Check whether 'delete' is one of the comma-separated entries of a change type."""
    padding = f"[{WHITESPACE}]*"
    return fill_null(
        as_column(change_type).rlike(rf"(^|,){padding}delete{padding}(,|\z)"), False
    )
