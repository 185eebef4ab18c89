"""Access to an estate's landing tables and the deduplicated views that jobs build on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.functions.json_values import is_object
from migration_lens.keys import (
    BRANCH_KEY,
    LISTING_ORDER,
    PROJECT_KEY,
    REPOSITORY_KEY,
    WORK_ITEM_KEY,
)
from migration_lens.operators.dedup import first_row, sifted_first_row
from migration_lens.operators.joins import lookup_join
from migration_lens.scratch import exists, materialize
from migration_lens.session import apply_defaults
from migration_lens.sources import forms, pages
from migration_lens.sources.schemas import LANDING_SCHEMAS

# Servers often omit the folder flag. Fall back to the object type for Git items and the size for TFVC items.
IS_GIT_FOLDER = "coalesce(is_folder, git_object_type <=> 'tree')"
IS_TFVC_FOLDER = "coalesce(is_folder, size <=> 0)"


class Estate:
    """A folder of ``<table>.parquet`` files or directories. Tables passed as keyword arguments override them.

    Landing rows are unordered and may contain duplicates. Paginated listings are deduplicated by keeping
    the *first seen* row for each key: the one with the lowest page and ordinal.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._given = set(tables)
        self._views: dict[tuple[str, str], DataFrame] = {}
        apply_defaults(spark)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Estate:
        return source if isinstance(source, Estate) else cls(spark, str(source))

    def replace(self, **tables: DataFrame) -> Estate:
        updated = Estate(self.spark, self.folder, **{**self._tables, **tables})
        updated._given = self._given | tables.keys()
        return updated

    def within(self, scope: DataFrame, *tables: str) -> Estate:
        """Return an estate with ``tables`` filtered to the keys in ``scope``, which must be unique."""
        return self.replace(
            **{
                name: lookup_join(self.table(name), scope, scope.columns, "semi")
                for name in tables
            }
        )

    def table(self, name: str) -> DataFrame:
        """Return a raw landing table."""
        if name not in self._tables:
            path = f"{self.folder}/{name}.parquet"
            if not exists(self.spark, path):
                raise InputError(f"the estate has no table {path}")
            if name == "form_rows":
                self._tables[name] = forms.read_form(self.spark, path)
            else:
                self._tables[name] = self.spark.read.schema(
                    LANDING_SCHEMAS[name]
                ).parquet(path)
        return self._tables[name]

    def is_given(self, name: str) -> bool:
        """Return whether a table was passed as an override, in which case each read may recompute it."""
        return name in self._given

    def version(self, *tables: str) -> str:
        """Return a fingerprint that changes with any file of ``tables``, or on every call if one is overridden."""
        if self._given.intersection(tables):
            return uuid.uuid4().hex
        self.require(*tables)
        paths = [f"{self.folder}/{name}.parquet" for name in tables]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    def require(self, *tables: str) -> None:
        """Fail fast on missing tables that a job would otherwise read only after it has started writing."""
        for name in tables:
            self.table(name)

    def accepted(self, form: str) -> DataFrame:
        return self._view(forms.accepted_rows, "form_rows", form)

    def rejected(self, form: str) -> DataFrame:
        return self._view(forms.rejected_rows, "form_rows", form)

    def pairs(self, form: str) -> DataFrame:
        """Return the source-to-target pairs of a migration form."""
        if f"{form}_pairs" in self._tables:
            return self._tables[f"{form}_pairs"]
        return self._view(forms.first_entries, "form_rows", form)

    def listed(self, resource: str) -> DataFrame:
        """Return the elements from a resource's valid pages, including duplicates."""
        return self._view(pages.listed, "api_pages", resource)

    @cached_property
    def user_map(self) -> DataFrame:
        """The ``(source_user, target_user)`` mapping, keeping the first entry for each source user."""
        return first_row(self.accepted("user_map"), ["source_user"], ["row_id"]).drop(
            "row_id"
        )

    @cached_property
    def git_refs(self) -> DataFrame:
        return first_seen(self.table("git_refs"), REPOSITORY_KEY, "name")

    @cached_property
    def branch_commits(self) -> DataFrame:
        """Commits deduplicated per branch."""
        return first_seen(
            self.table("git_commits").filter("branch IS NOT NULL"),
            BRANCH_KEY,
            "commit_id",
        )

    @cached_property
    def repository_commits(self) -> DataFrame:
        """Commits deduplicated per repository."""
        commits_df = self.table("git_commits").filter("commit_id != ''")
        return first_row(
            commits_df, [*REPOSITORY_KEY, "commit_id"], [*LISTING_ORDER, "branch"]
        ).drop("branch")

    @cached_property
    def git_items(self) -> DataFrame:
        """The files and folders of each branch; ``is_folder`` is never null."""
        return first_seen(
            self.table("git_items").withColumn("is_folder", F.expr(IS_GIT_FOLDER)),
            BRANCH_KEY,
            "path",
        )

    @cached_property
    def git_files(self) -> DataFrame:
        return self.git_items.filter("NOT is_folder").select(
            *BRANCH_KEY, "path", "object_id"
        )

    @cached_property
    def blob_sizes(self) -> DataFrame:
        return (
            self.table("git_blobs")
            .groupBy("object_id")
            .agg(F.max("size").alias("size_bytes"))
        )

    @cached_property
    def tfvc_projects(self) -> DataFrame:
        """The projects that use TFVC, identified by having a valid page of TFVC branches."""
        return self.tfvc_listings.select(*PROJECT_KEY).distinct()

    @cached_property
    def tfvc_branches(self) -> DataFrame:
        """The distinct TFVC branches of each project, as ``(path, name)``."""
        return self.tfvc_listings.filter("branch IS NOT NULL").select(
            *PROJECT_KEY, "branch.*"
        )

    @cached_property
    def tfvc_listings(self) -> DataFrame:
        """Valid TFVC branch pages, parsed and materialized. A null ``branch`` is a sentinel for the page itself."""
        pages_df = self.table("api_pages").filter(
            "resource = 'tfvc_branches' AND project IS NOT NULL"
        )
        entry = F.explode(
            F.array_append(pages.parse_page_entries(), F.lit(None))
        ).alias("entry")
        branch = F.when(
            is_object("entry"), F.struct(*pages.extract_typed_fields("tfvc_branches"))
        ).alias("branch")
        return materialize(
            pages_df.select(*PROJECT_KEY, entry).select(*PROJECT_KEY, branch).distinct()
        )

    @cached_property
    def tfvc_items(self) -> DataFrame:
        """The files and folders of each project; ``is_folder`` is never null."""
        return first_seen(
            self.table("tfvc_items").withColumn("is_folder", F.expr(IS_TFVC_FOLDER)),
            PROJECT_KEY,
            "path",
        )

    @cached_property
    def tfvc_changesets(self) -> DataFrame:
        return first_row(
            self.table("tfvc_changesets"), [*PROJECT_KEY, "changeset_id"], LISTING_ORDER
        )

    def current_items(self, *columns: str, **derived: Column) -> DataFrame:
        """Return the latest revision of each work item with its keys, ``rev`` and the requested columns.

        Derived columns are computed before the shuffle, so large fields are shuffled only when needed.
        """
        projection = [
            *PROJECT_KEY,
            "id",
            "rev",
            *columns,
            *[expr.alias(name) for name, expr in derived.items()],
        ]
        if "current_items" in self._tables:
            return self._tables["current_items"].select(projection)
        return first_row(
            self.table("work_items").select(projection), WORK_ITEM_KEY, [F.desc("rev")]
        )

    def with_fixed_pairs(self, form: str) -> Estate:
        """Return an estate with a form's pairs materialized, for query plans that reuse them."""
        name = f"{form}_pairs"
        return (
            self
            if name in self._tables
            else self.replace(**{name: materialize(self.pairs(form))})
        )

    def with_only_fields(self, projects_df: DataFrame, *field_names: str) -> Estate:
        """Return an estate with its current items pruned to the given projects and fields, then materialized.

        Use this when a query plan reuses the items, so that long text in other fields is read only once.
        """
        df = self.current_items(
            "relations",
            fields=F.map_filter("fields", lambda name, _: name.isin(*field_names)),
        )
        return self.replace(
            current_items=materialize(lookup_join(df, projects_df, PROJECT_KEY, "semi"))
        )

    def _view(
        self, build_view: Callable[[DataFrame, str], DataFrame], table: str, name: str
    ) -> DataFrame:
        cache_key = (build_view.__name__, name)
        if cache_key not in self._views:
            self._views[cache_key] = build_view(self.table(table), name)
        return self._views[cache_key]


Source = str | Estate


def first_seen(
    rows: DataFrame, listing: Sequence[str], key: str, sift: bool = False
) -> DataFrame:
    """Deduplicate a paginated listing, keeping the first row per key. Rows with a null or empty key are dropped.

    ``sift`` gives the same result but trades extra scans for a smaller shuffle; see ``sifted_first_row``.
    """
    deduplicate = sifted_first_row if sift else first_row
    return deduplicate(rows.filter(f"{key} != ''"), [*listing, key], LISTING_ORDER)
