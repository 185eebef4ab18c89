"""Convert the HTML in work-item descriptions and comments to plain text."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.text import ColumnLike, as_column

# Match a link with single-line text, and any tag, respectively.
LINK_PATTERN = r"<a [^>]*+>([^\n]*?)</a>"
TAG_PATTERN = r"<[^<]+?>"
# If a link is not closed on its line, no later link on that line can be closed either. Consuming
# them all in one match keeps the search linear.
UNCLOSED_LINKS_PATTERN = r"(<a [^>]*+(?:>(?:[^\n]*>)?)?)"

CHAR_REFERENCE_PATTERN = re.compile(
    r"&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|[A-Za-z0-9]{1,32});?"
)


def plain_text(markup: ColumnLike) -> Column:
    """Decode entities, replace links with their text and strip the remaining tags."""
    without_links = F.regexp_replace(
        decode_entities(markup), f"{LINK_PATTERN}|{UNCLOSED_LINKS_PATTERN}", "$1$2"
    )
    return F.regexp_replace(without_links, TAG_PATTERN, "")


def decode_entities(markup: ColumnLike) -> Column:
    """Decode HTML5 entities. Spark has no built-in for this, so values containing an ampersand use a pandas UDF."""

    @F.pandas_udf("string")
    def decode_udf(texts: pd.Series) -> pd.Series:
        return texts.map(decode_references, na_action="ignore")

    markup = as_column(markup)
    return F.coalesce(decode_udf(F.when(markup.contains("&"), markup)), markup)


def decode_references(text: str) -> str:
    """Decode named and numeric character references in one pass, following the HTML5 rules for text content."""
    return CHAR_REFERENCE_PATTERN.sub(_decode_char_reference, text)


def _decode_char_reference(reference: re.Match) -> str:
    decimal, hexadecimal = reference.groups()
    if not (decimal or hexadecimal):
        return html.unescape(reference[0])
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
    code_point = int(
        (decimal or hexadecimal).lstrip("0")[:8] or "0", 10 if decimal else 16
    )
    # html.unescape drops control characters and noncharacters, which HTML5 preserves.
    return html.unescape(f"&#{code_point};") or chr(code_point)
