"""Read and validate the input forms that specify what to discover, migrate and reconcile."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError, MissingColumnsError
from migration_lens.functions.paths import normalize_url, last_segment
from migration_lens.functions.text import WHITESPACE, empty_to_null, trim
from migration_lens.keys import PROJECT_KEY, REPOSITORY_KEY
from migration_lens.operators.dedup import first_row
from migration_lens.operators.sequence import with_row_number
from migration_lens.scratch import exists
from migration_lens.sources.csv_records import read_records
from migration_lens.sources.tables import Table

SHEET_COLUMNS = ("sheet_1", "sheet_2", "sheet_3", "sheet_4")
URL_COLUMNS = {"server_url": "collection", "target_url": "target_collection"}
FORM_COLUMNS = (
    "server_url",
    "project_name",
    "repo_name",
    "branch_name",
    "target_url",
    "target_project",
    "target_repo",
    "recon_type",
    "node_point",
    "tag",
    *SHEET_COLUMNS,
    "source_user",
    "target_user",
    "report",
)
SCHEMA = {"row_id": "bigint", "form": "string", **dict.fromkeys(FORM_COLUMNS, "string")}

# Required and optional columns for each form.
REQUIRED_COLUMNS = {
    "collection_scope": ("server_url",),
    "git_scope": ("server_url",),
    "tfvc_scope": ("server_url",),
    "workitem_scope": ("server_url",),
    "git_migration": ("server_url", "project_name", "repo_name", "target_url"),
    "tfvc_migration": ("server_url", "project_name", "target_url"),
    "workitem_migration": ("server_url", "project_name", "target_url"),
    "recon_phase1": ("server_url", "project_name", "recon_type", "node_point", "tag"),
    "recon_phase2": (
        "server_url",
        "project_name",
        "target_url",
        "target_project",
        "recon_type",
        "tag",
    ),
    "user_map": ("source_user", "target_user"),
}
OPTIONAL_COLUMNS = {
    "git_scope": ("project_name", "repo_name", "branch_name"),
    "tfvc_scope": ("project_name",),
    "workitem_scope": ("project_name",),
    "git_migration": ("target_project", "target_repo"),
    "tfvc_migration": ("target_project",),
    "workitem_migration": ("target_project",),
    "recon_phase1": (*SHEET_COLUMNS, "repo_name", "report"),
}

# Header aliases in manually filled forms that differ from the column name by more than case and spaces.
HEADER_TO_COLUMN = {
    "source server url": "server_url",
    "source collection name": "server_url",
    "source project name": "project_name",
    "repository name": "repo_name",
    "source repository name": "repo_name",
    "target organization url": "target_url",
    "target organization name": "target_url",
    "target project name": "target_project",
    "target repository name": "target_repo",
    "reconciliation type": "recon_type",
    "excel path": "report",
    "report location": "report",
}

EXTENSIONS = ("csv", "json", "parquet")
MIGRATION_FORMS = ("git_migration", "tfvc_migration", "workitem_migration")
# Column-to-header mappings for the two sheets of a split migration form.
SPLIT_SHEETS = {
    "source_migrate_input": {
        "server_url": "Source Server URL",
        "project_name": "Source Project Name",
        "repo_name": "Source Repository Name",
    },
    "target_migrate_input": {
        "target_url": "Target Organization URL",
        "target_project": "Target Project Name",
        "target_repo": "Target Repository Name",
    },
}


def read_form(spark: SparkSession, path: str, form: str | None = None) -> DataFrame:
    """Read form rows from a ``.csv``, ``.json`` (one object per line) or ``.parquet`` path.

    Headers are trimmed and mapped to the schema; any other column, such as an access token, is
    dropped. A file containing a single form may omit the ``form`` and ``row_id`` columns if ``form``
    is passed; its rows are then numbered in file order. The path may also be a table written by a
    job, or a folder containing a split form (see ``read_split_form``).
    """
    if form is not None and form not in REQUIRED_COLUMNS:
        raise InputError(
            f"unknown form {form!r}; choose from {', '.join(REQUIRED_COLUMNS)}"
        )
    if _get_extension(path) not in EXTENSIONS and any(
        _find_sheet_path(spark, path, sheet) for sheet in SPLIT_SHEETS
    ):
        return read_split_form(spark, path, form).drop("lacking_sheet")
    df = _select_declared_columns(_read_by_extension(spark, path))
    if form is not None:
        defaults = {"form": F.lit(form), "row_id": F.monotonically_increasing_id() + 1}
        df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
    require_columns(df, path, ("row_id", "form"))
    return df


def read_split_form(spark: SparkSession, folder: str, form: str) -> DataFrame:
    """Read a migration form from the two ``SPLIT_SHEETS`` in a folder, each a file or a folder of part files.

    The sheets are joined on their 1-based line number, which becomes ``row_id``. Blank lines count toward
    the numbering. If one sheet is shorter, ``lacking_sheet`` names it on the unmatched rows.
    """
    if form not in MIGRATION_FORMS:
        raise InputError(
            f"a form of two sheets must be one of {', '.join(MIGRATION_FORMS)}"
        )
    sheet_dfs = []
    for sheet, headers in SPLIT_SHEETS.items():
        if not (path := _find_sheet_path(spark, folder, sheet)):
            raise InputError(f"{folder} has no sheet {sheet}")
        df = _read_with_line_numbers(spark, path)
        if missing := [
            headers[name]
            for name in REQUIRED_COLUMNS[form]
            if name in headers and name not in df.columns
        ]:
            raise MissingColumnsError(sheet, missing)
        columns = [name for name in headers if name in df.columns]
        sheet_dfs.append(
            df.select(
                F.col("_line").alias("row_id"), *columns, F.lit(True).alias(sheet)
            )
        )
    missing_sheet = F.coalesce(
        *[F.when(F.isnull(sheet), sheet) for sheet in SPLIT_SHEETS]
    )
    joined_df = sheet_dfs[0].join(sheet_dfs[1], "row_id", "full")
    return joined_df.withColumns(
        {"form": F.lit(form), "lacking_sheet": missing_sheet}
    ).drop(*SPLIT_SHEETS)


def require_columns(df: DataFrame, form: str, columns: Iterable[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(form, missing)


def checked_rows(form_rows: DataFrame) -> DataFrame:
    """Clean and validate all rows, adding ``missing`` (required columns with no value) and ``status``.

    Raises ``MissingColumnsError`` if a non-empty form requires a column that is not in the schema.
    """
    for form in REQUIRED_COLUMNS:
        _validate_form_columns(form_rows, form)
    when_clauses = " ".join(
        f"WHEN '{form}' THEN {_missing_columns_expr(form)}" for form in REQUIRED_COLUMNS
    )
    status = (
        F.when(~F.col("form").isin(*REQUIRED_COLUMNS), "unknown form")
        .when(F.size("missing") > 0, "rejected")
        .otherwise("accepted")
    )
    return (
        form_rows.select(
            "row_id", "form", *[_clean_column(form_rows, name) for name in FORM_COLUMNS]
        )
        .withColumn("missing", F.expr(f"CASE form {when_clauses} ELSE array() END"))
        .withColumn("status", status)
    )


def rejected_rows(form_rows: DataFrame, form: str) -> DataFrame:
    """Return a form's rows that lack required values, listing the affected columns in ``missing``."""
    df = _clean_form_rows(form_rows, form).withColumn(
        "missing", F.expr(_missing_columns_expr(form))
    )
    return df.filter("size(missing) > 0")


def accepted_rows(form_rows: DataFrame, form: str) -> DataFrame:
    """Return a form's valid rows with ``row_id``, the cleaned columns and the collections parsed from their URLs."""
    df = _clean_form_rows(form_rows, form).dropna(subset=REQUIRED_COLUMNS[form])
    return df.withColumns(
        {
            name: last_segment(url)
            for url, name in URL_COLUMNS.items()
            if url in REQUIRED_COLUMNS[form]
        }
    )


def get_migration_entries(form_rows: DataFrame, form: str) -> DataFrame:
    """Return the accepted rows of a migration form, defaulting missing target names to the source names."""
    entries_df = accepted_rows(form_rows, form).withColumnsRenamed(
        {"project_name": "project", "repo_name": "repo"}
    )
    source_cols = [name for name in ("project", "repo") if name in entries_df.columns]
    return entries_df.withColumns(
        {f"target_{name}": F.coalesce(f"target_{name}", name) for name in source_cols}
    )


def first_entries(form_rows: DataFrame, form: str) -> DataFrame:
    """Return the first source-to-target pair entered for each project or repository."""
    source_key = REPOSITORY_KEY if form == "git_migration" else PROJECT_KEY
    return first_row(get_migration_entries(form_rows, form), source_key, ["row_id"])


def _get_extension(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()


def _find_sheet_path(spark: SparkSession, folder: str, sheet: str) -> str | None:
    return next(
        (
            path
            for extension in EXTENSIONS
            if exists(spark, path := f"{folder}/{sheet}.{extension}")
        ),
        None,
    )


def _read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    extension = _get_extension(path)
    if extension == "csv":
        return spark.read.csv(path, header=True, multiLine=True, escape='"')
    if extension == "json":
        return spark.read.json(path, primitivesAsString=True, mode="FAILFAST")
    if extension == "parquet":
        return spark.read.parquet(path)
    if Table(spark, path).exists():
        return Table(spark, path).read()
    raise InputError(f"{path} is no .csv, .json or .parquet form")


def _select_declared_columns(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select, rename and cast the columns whose headers map to ``SCHEMA``, and keep ``passthrough_cols`` as is."""
    aliases = [
        header if header in passthrough_cols else f"c{index}"
        for index, header in enumerate(raw_df.columns)
    ]
    column_map = {}
    for alias, header in zip(aliases, raw_df.columns):
        normalized = header.strip(WHITESPACE + "\ufeff").lower()
        column_map.setdefault(
            HEADER_TO_COLUMN.get(normalized, normalized.replace(" ", "_")), alias
        )
    casts = [
        f"CAST({column_map[name]} AS {dtype}) AS {name}"
        for name, dtype in SCHEMA.items()
        if name in column_map
    ]
    return raw_df.toDF(*aliases).selectExpr(*casts, *passthrough_cols)


def _read_with_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet's declared columns and add ``_line``, numbering rows across its files in file name order."""
    raw_df = _read_by_extension(spark, path)
    if _get_extension(path) == "csv":
        # Spark's CSV reader skips empty lines, which would misalign all later rows between the two sheets.
        records_df = read_records(spark, path).filter("place > 0")
        csv_schema = ", ".join(
            f"c{index} string" for index in range(len(raw_df.columns) + 1)
        )
        parsed_df = records_df.withColumn(
            "cells", F.from_csv("record", csv_schema, {"escape": '"'})
        )
        columns = [f"cells.c{index}" for index in range(len(raw_df.columns))]
        indexed_df = parsed_df.select(*columns, F.struct("file_path", "place")).toDF(
            *raw_df.columns, "_place"
        )
    else:
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        indexed_df = raw_df.withColumn("_place", sort_key)
    return with_row_number(
        _select_declared_columns(indexed_df, "_place"), [], ["_place"], "_line"
    )


def _filter_by_form(form_rows: DataFrame, form: str) -> DataFrame:
    return form_rows.filter(F.col("form") == form)


def _validate_form_columns(form_rows: DataFrame, form: str) -> None:
    """Check a form's required columns. Empty forms are exempt, so a single-form file can drive a multi-form job."""
    if (
        set(REQUIRED_COLUMNS[form]) - set(form_rows.columns)
        and not _filter_by_form(form_rows, form).isEmpty()
    ):
        require_columns(form_rows, form, REQUIRED_COLUMNS[form])


def _clean_form_rows(form_rows: DataFrame, form: str) -> DataFrame:
    _validate_form_columns(form_rows, form)
    columns = REQUIRED_COLUMNS[form] + OPTIONAL_COLUMNS.get(form, ())
    return _filter_by_form(form_rows, form).select(
        "row_id", *[_clean_column(form_rows, name) for name in columns]
    )


def _clean_column(form_rows: DataFrame, col_name: str) -> Column:
    if col_name not in form_rows.columns:
        return F.lit(None).cast("string").alias(col_name)
    return empty_to_null(
        normalize_url(col_name) if col_name in URL_COLUMNS else trim(col_name)
    ).alias(col_name)


def _missing_columns_expr(form: str) -> str:
    null_checks = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in sorted(REQUIRED_COLUMNS[form])
    )
    return f"array_compact(array({null_checks}))"
