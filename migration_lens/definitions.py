"""Reference implementations of each result in DuckDB SQL.

The ``sql`` folders next to the code contain one ``SELECT`` per file, written for readability rather
than speed. A file can reference the landed tables and any other file by name. The tests compare the
Spark results against these queries.
"""

import re
from functools import cache
from pathlib import Path

# Macros are invoked as name{argument}; `@` is the placeholder for the argument.
SQL_MACROS = {
    "trimmed": r"regexp_replace(@, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')",
    "last_segment": "string_split(@, '/')[-1]",
    "sheet_name": r"left(regexp_replace(@, '[\\/*?:\[\]]', '', 'g'), 31)",
    "below_root": r"regexp_replace(@, '^[^\\]*', '')",
    "instant": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')"
        " AND @ NOT LIKE '0000%' THEN TRY_CAST(rtrim(@, 'Z') AS TIMESTAMP) END"
    ),
    "attachment_ids": (
        r"""list_transform(regexp_extract_all(@, '[hH][tT][tT][pP][sS]?://[^\x00-\x20\x7F-\x{10FFFF}"''<>?#]*?"""
        "(?i:/_apis/wit/attachments/)([A-Za-z0-9-]+)', 1), lambda found: lower(found))"
    ),
    "text": "CASE WHEN json_type(@) = 'VARCHAR' THEN (@) ->> '$' END",
    "display_name": (
        "coalesce(CASE WHEN json_valid(@) THEN CASE WHEN json_type(@, '$.displayName') = 'VARCHAR'"
        " THEN json_extract_string(@, '$.displayName') END END, @)"
    ),
}


def names() -> set[str]:
    return set(_find_sql_files())


def build_sql_statement(name: str, sql_override: str | None = None) -> str:
    """Build a standalone query from the named file, or ``sql_override`` if given, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            sql_override
            if sql_override and cte_name == name
            else _find_sql_files()[cte_name].read_text(encoding="utf-8")
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            rf"\b({'|'.join(SQL_MACROS)})\{{([^{{}}]*)\}}",
            lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
            sql,
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
