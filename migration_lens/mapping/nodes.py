"""Map area and iteration paths to the target project."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.paths import replace_path_root
from migration_lens.functions.text import escape_replacement, fill_null
from migration_lens.mapping.field_maps import enable_unix_lines

TARGET_PROJECT_PLACEHOLDER = "{target_project}"
WILDCARDS = {"**": ".*", "*": r"[^\\]*", "?": r"[^\\]"}


@dataclass(frozen=True, kw_only=True)
class Replacement:
    """A Java regex and its replacement string, in which ``$1`` refers to a capture group."""

    pattern: str
    replacement: str = ""


@dataclass(frozen=True, kw_only=True)
class NodeMap:
    """Ordered rules and wildcard filters for one kind of path.

    ``{target_project}`` in a replacement expands to the literal project name. In a filter,
    ``*`` and ``?`` match within one path segment and ``**`` matches across segments.
    """

    rules: tuple[Replacement, ...] = ()
    filters: tuple[str, ...] = ()

    def target_path(self, path: Column, project: Column) -> Column:
        """Apply the first matching rule. If none matches, replace the path's root with the target project."""
        candidates = []
        for rule in self.rules:
            pattern = enable_unix_lines(rule.pattern)
            replacement = F.replace(
                F.lit(rule.replacement),
                F.lit(TARGET_PROJECT_PLACEHOLDER),
                escape_replacement(project),
            )
            candidates.append(
                F.when(
                    path.rlike(pattern),
                    F.regexp_replace(path, F.lit(pattern), replacement),
                )
            )
        return F.coalesce(*candidates, replace_path_root(path, project))

    def includes(self, path: Column) -> Column:
        """Return whether a source path matches any filter. Always true if there are no filters."""
        if not self.filters:
            return F.lit(True)
        alternatives = "|".join(map(_wildcard_to_regex, self.filters))
        return fill_null(path.rlike(rf"(?s)^(?:{alternatives})\z"), False)


def _wildcard_to_regex(wildcard: str) -> str:
    return "".join(
        WILDCARDS.get(token, re.escape(token))
        for token in re.split(r"(\*\*|\*|\?)", wildcard)
    )
