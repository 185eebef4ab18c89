"""Exact Jaccard self-join on word shingles, using a token-group matrix.

1. Identical sets are deduplicated. Similar sets that share a MinHash form a family, which is split into groups
   of bounded size. Most families are not split, so the group id can be derived from the text without a shuffle.
2. The matrix records which groups contain each token. Columns with a single group are pruned, as is every
   group that shares too few tokens with all other groups combined.
3. The remaining groups are materialized with the union of their tokens, and their members are linked internally.
4. Each set probes the groups in its rarest columns. Its overlap with a group's union is an upper bound on its
   similarity to every member, so members are compared only if the group passes that bound.

Step 4 runs in two passes. In the first, a set probes one group per column, which connects a large cluster of
near-duplicates in linear time. In the second, every column is searched exhaustively, but only by the sets outside
its largest component: of any two sets in different components, at least one is outside. No link is missed, and
no cluster is expanded into all of its pairs.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. The cost is quadratic only between
large clusters that share their rarest shingles but are not linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from migration_lens.errors import InputError
from migration_lens.llm import token_groups
from migration_lens.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    build_list_array,
    lengths_to_offsets,
    batched_udf,
    sanitize_text,
)
from migration_lens.llm.classes import merge_components
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.token_groups import (
    CELL_SCHEMA,
    GROUP_SCHEMA,
    BUCKET_CHUNK_SCHEMA,
    Columns,
    Group,
    TokenSets,
)
from migration_lens.operators.graph_blocks import Batches
from migration_lens.operators.joins import (
    lookup_join,
    bloom_semi_join,
    salted_join,
    bloom_anti_join,
    union_all,
)

# Identifies input rows even when a doc_id is null or shared by several texts.
ROW_KEY = ("row_high", "row_low")
FINGERPRINT_KEY = ("print_high", "print_low")
PROFILE_SCHEMA = "struct<size: bigint, print_high: bigint, print_low: bigint, family: bigint, kin: bigint>"
PROBE_FIELDS = ("member", "column", "reach")


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity criteria for linking two documents, plus group size limits that only affect performance.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A document's set contains its distinct
    shingles of ``width`` words; a shorter document becomes a single shingle. A group has at most
    ``group_members`` sets and at most ``group_tokens`` tokens, not counting those of its last set.
    """

    width: int = 5
    threshold: float = 0.8
    group_members: int = 128
    group_tokens: int = 128_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise InputError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similarity_components(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every input row, including duplicate rows.

    The component id is the smallest doc_id in the row's connected component, including its own. The threshold
    is inclusive. A text that is null or has no words has no shingles and is never linked. A row with a null
    doc_id is linked like any other but never supplies the component id. Other columns are ignored, and empty
    input gives empty output. A task holds one group in memory, plus about 20 times the size of its longest text.
    """
    return _assign_components(docs, rule).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one row with the smallest doc_id per ``find_similarity_components`` component, with all its columns.

    Only rows that are candidates for removal are shuffled.
    """
    is_representative = F.expr(
        " AND ".join(f"first.{name} = {name}" for name in ROW_KEY)
    ).alias("stays")
    key_counts = (
        _assign_components(docs, rule).groupBy(*ROW_KEY, is_representative).count()
    )
    duplicate_keys = LowFootprintWorkspace(docs.sparkSession).hold(
        key_counts.where("count > 1 OR NOT stays")
    )
    rows = docs.select(F.struct("*").alias("row"), *_row_key())
    retained = lookup_join(
        bloom_semi_join(rows, duplicate_keys, ROW_KEY),
        duplicate_keys.where("NOT stays"),
        ROW_KEY,
        "anti",
    )
    return (
        retained.dropDuplicates(list(ROW_KEY))
        .unionByName(bloom_anti_join(rows, duplicate_keys, ROW_KEY))
        .select("row.*")
    )


def _row_key() -> list[Column]:
    return [
        F.xxhash64(
            F.lit(seed), "doc_id", F.isnull("doc_id"), "text", F.isnull("text")
        ).alias(name)
        for seed, name in enumerate(ROW_KEY)
    ]


def _assign_components(docs: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return each row's key, doc_id and size, with the doc_id and key of its component's representative as ``first``."""
    workspace = LowFootprintWorkspace(docs.sparkSession)
    profile = batched_udf(
        lambda: lambda texts: TokenSets.of(texts, rule.width).profiles(),
        PROFILE_SCHEMA,
        sanitize_text("text"),
    )
    rows = workspace.hold(
        docs.select("doc_id", *_row_key(), profile.alias("set")).select(
            "doc_id", *ROW_KEY, "set.*"
        )
    )
    family_mask = token_groups.get_family_mask(rows.count())
    sets = workspace.hold(
        _group_distinct_sets(
            rows.withColumn("family", F.col("family").bitwiseAND(family_mask)), rule
        )
    )
    texts = docs.select(*_row_key(), sanitize_text("text").alias("text"))
    groups = _materialize_groups(workspace, texts, sets, family_mask, rule)
    components = _compute_components(workspace, groups, rule)

    component_sets = sets.join(components, "set_id")
    first_rows = component_sets.groupBy("class_id").agg(F.min("first").alias("first"))
    linked = lookup_join(
        component_sets.select(*FINGERPRINT_KEY, "class_id"), first_rows, ["class_id"]
    ).select(*FINGERPRINT_KEY, "first")
    exact_duplicates = sets.where("copies > 1").select(*FINGERPRINT_KEY, "first")
    representatives = workspace.hold(
        linked.union(exact_duplicates)
        .groupBy(*FINGERPRINT_KEY)
        .agg(F.min("first").alias("first"))
    )
    workspace.free(sets, groups, components)
    return lookup_join(rows, representatives, FINGERPRINT_KEY, "left").withColumn(
        "first", F.coalesce("first", _row_sort_key())
    )


def _row_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)


def _group_distinct_sets(rows: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return each distinct non-empty set with its first row, a ``set_id`` and a ``group_id``."""
    sort_columns = ["family", "kin", *FINGERPRINT_KEY]
    grouped = rows.where("size > 0").groupBy(*sort_columns, "size")
    sets = grouped.agg(
        F.min(_row_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    sets = sets.orderBy(*sort_columns).withColumn(
        "set_id", F.monotonically_increasing_id()
    )
    schema = sets.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS group_id", "CAST(NULL AS BOOLEAN) AS alone"
    ).schema

    def assign_groups(batches: Batches) -> Batches:
        for batch in batches:
            yield token_groups.split_into_groups(
                batch, rule.group_members, rule.group_tokens
            )

    return sets.mapInArrow(assign_groups, schema).withColumns(
        {name: F.col(f"first.{name}") for name in ROW_KEY}
    )


def _materialize_groups(
    workspace: LowFootprintWorkspace,
    texts: DataFrame,
    sets: DataFrame,
    family_mask: int,
    rule: JaccardConfig,
) -> DataFrame:
    """Materialize the groups that may have a link, with their ``set_ids`` and their members' ``probes``."""
    columns = Columns.for_tokens(sets.agg(F.sum("size")).first()[0] or 0)
    cells = workspace.hold(_build_token_matrix(texts, sets, columns, family_mask, rule))

    shared_counts = cells.groupBy("group_id").agg(F.count("*").alias("shared"))
    numerator, denominator = rule.fraction.as_integer_ratio()
    candidates = sets.join(shared_counts, "group_id", "left").where(
        f"NOT alone OR shared * {denominator} >= size * {numerator}"
    )
    candidates = workspace.hold(candidates.select(*ROW_KEY, "set_id", "group_id"))
    candidate_cells = workspace.hold(
        bloom_semi_join(cells, candidates, ["group_id"]).distinct()
    )
    workspace.free(cells)

    column_frequencies = (
        candidate_cells.groupBy("column")
        .agg(F.count("*").alias("spread"))
        .where("spread > 1")
    )
    per_group = lookup_join(candidate_cells, column_frequencies, ["column"]).groupBy(
        "group_id"
    )
    group_cells = per_group.agg(
        F.collect_list(F.struct("column", "spread")).alias("cells")
    )
    group_cells = workspace.hold(group_cells.join(candidates, "group_id", "semi"))
    workspace.free(candidate_cells)

    members = lookup_join(
        bloom_semi_join(texts, candidates, ROW_KEY), candidates, ROW_KEY
    ).select("group_id", "set_id", "text")
    headers = group_cells.select(
        "group_id",
        F.col("cells.column").alias("columns"),
        F.col("cells.spread").alias("spreads"),
    )
    group_rows = headers.unionByName(members, allowMissingColumns=True).repartition(
        "group_id"
    )
    groups = workspace.hold(
        _build_groups(
            group_rows.sortWithinPartitions("group_id", "set_id"), columns, rule
        )
    )
    workspace.free(candidates, group_cells)
    return groups


def _build_token_matrix(
    texts: DataFrame,
    sets: DataFrame,
    columns: Columns,
    family_mask: int,
    rule: JaccardConfig,
) -> DataFrame:
    """Return at least one ``(column, group_id)`` cell per token of each group, for columns shared by several groups.

    Only sets in split families look up their group; all other texts use their family as the group id. A duplicate
    text can therefore repeat cells or add cells that belong to no group, which only loosens the bounds.
    """

    def build_bucket_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                token_sets = TokenSets.of(batch["text"][rows], rule.width)
                if len(token_sets.tokens):
                    group_ids = pc.coalesce(
                        batch["group_id"][rows],
                        pa.array(token_sets.families & family_mask),
                    )
                    yield columns.parcels(token_sets, group_ids.to_numpy())

    split_sets = sets.where("group_id != family").select(*ROW_KEY, "group_id")
    members = union_all(
        [
            lookup_join(
                bloom_semi_join(texts, split_sets, ROW_KEY), split_sets, ROW_KEY, "left"
            ),
            bloom_anti_join(texts, split_sets, ROW_KEY),
        ]
    )
    bucket_chunks = members.select("group_id", "text").mapInArrow(
        build_bucket_chunks, BUCKET_CHUNK_SCHEMA
    )
    return bucket_chunks.groupBy("bucket").applyInArrow(
        token_groups.shared_cells, CELL_SCHEMA
    )


def _build_groups(rows: DataFrame, columns: Columns, rule: JaccardConfig) -> DataFrame:
    """Collapse each group's consecutive ``rows`` (an optional header of shared columns, then its texts) into one row."""
    group_type = to_arrow_type(DataType.fromDDL(GROUP_SCHEMA))

    def build_group_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        headers = batch.filter(batch["set_id"].is_null())
        members = batch.filter(batch["set_id"].is_valid())
        header_index = {
            group_id: row
            for row, group_id in enumerate(headers["group_id"].to_pylist())
        }
        sets = TokenSets.of(members["text"], rule.width)
        set_ids = members["set_id"].to_numpy()
        group_ids, group_starts = np.unique(
            members["group_id"].to_numpy(), return_index=True
        )
        group_offsets = np.append(group_starts, len(set_ids))
        groups, probes = [], []
        for group_id, start, end in zip(
            group_ids.tolist(), group_offsets, group_offsets[1:]
        ):
            bounds = sets.bounds[start : end + 1]
            member_sets = TokenSets(
                sets.tokens[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            group = Group.of(member_sets, set_ids[start:end], threshold)
            token_columns = columns.of(group.tokens)
            frequencies = np.ones(len(group.tokens), np.int64)
            if group_id in header_index:
                shared_columns, counts = (
                    headers[name][header_index[group_id]].values
                    for name in ("columns", "spreads")
                )
                frequencies[np.searchsorted(token_columns, shared_columns)] = counts
                # Tokens that map to the same column all get that column's frequency.
                frequencies = frequencies[np.searchsorted(token_columns, token_columns)]
            groups.append(group.to_row())
            probes.append(group.probes(token_columns, frequencies, threshold))
        probe_rows = pa.StructArray.from_arrays(
            list(np.concatenate(probes).T), PROBE_FIELDS
        )
        return pa.record_batch(
            {
                "group_id": group_ids,
                "set_ids": build_list_array(set_ids, group_offsets),
                "group": pa.array(groups, group_type),
                "probes": build_list_array(
                    probe_rows,
                    lengths_to_offsets([len(group_probes) for group_probes in probes]),
                ),
            }
        )

    threshold = rule.fraction
    probe_ddl = ", ".join(f"{name}: bigint" for name in PROBE_FIELDS)
    schema = f"group_id bigint, set_ids array<bigint>, group {GROUP_SCHEMA}, probes array<struct<{probe_ddl}>>"
    return rows.mapInArrow(
        lambda batches: map(build_group_batch, _rebatch_by_group(batches)), schema
    )


def _rebatch_by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into batches of about ``SLICE_BYTES``, deduplicating sets and never splitting a group."""
    buffer = []
    buffered_bytes = 0
    previous_key = (None, None)
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_pylist()
        row_indices = []
        for row, key in enumerate(
            zip(batch["group_id"].to_pylist(), batch["set_id"].to_pylist())
        ):
            if key[0] != previous_key[0] and buffered_bytes >= SLICE_BYTES:
                yield pa.concat_batches(
                    [*buffer, batch.take(pa.array(row_indices, pa.int64()))]
                )
                buffer, row_indices, buffered_bytes = [], [], 0
            if key != previous_key:
                row_indices.append(row)
                buffered_bytes += lengths[row]
            previous_key = key
        buffer.append(batch.take(pa.array(row_indices, pa.int64())))
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _compute_components(
    workspace: LowFootprintWorkspace, groups: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return the connected component of each set in ``groups`` as ``(set_id, class_id)``."""
    local_components = groups.selectExpr(
        "inline(arrays_zip(set_ids, group.class_ids))"
    ).toDF("set_id", "class_id")
    probes = groups.selectExpr(
        "group_id", "set_ids", "group.sizes", "inline(probes)"
    ).selectExpr(
        "group_id",
        *PROBE_FIELDS,
        "set_ids[int(member)] AS set_id",
        "sizes[int(member)] AS size",
    )
    column_stats = probes.groupBy("column").agg(
        F.expr("min((size, group_id)) AS smallest"),
        F.expr("max(reach) AS furthest"),
        F.expr("min(group_id) != max(group_id) AS shared"),
    )
    viable_probes = lookup_join(probes, column_stats.where("shared"), ["column"]).where(
        "smallest.size <= reach AND size <= furthest"
    )
    probes = workspace.hold(
        viable_probes.select(
            *probes.columns, F.col("smallest.group_id").alias("target_id")
        )
    )

    initial_candidates = probes.where("target_id != group_id").select(
        "group_id", "member", "target_id"
    )
    initial_components = workspace.hold(
        merge_components(local_components, _open(initial_candidates, groups, rule))
    )
    unresolved_probes = workspace.hold(
        _find_unresolved_probes(
            probes.drop("target_id").join(initial_components, "set_id")
        )
    )
    remaining_candidates = workspace.hold(
        _find_remaining_candidates(unresolved_probes)
        .distinct()
        .join(initial_candidates, initial_candidates.columns, "anti")
    )
    known_links = initial_components.selectExpr(
        "set_id AS one", "class_id AS other"
    ).where("one != other")
    components = workspace.hold(
        merge_components(
            initial_components,
            known_links.union(_open(remaining_candidates, groups, rule)),
        )
    )
    workspace.free(probes, initial_components, unresolved_probes, remaining_candidates)
    return components


def _find_unresolved_probes(probes: DataFrame) -> DataFrame:
    """Return the probes in columns that still span several components, with each column's ``largest`` component."""
    counts_by_column = probes.groupBy("column", "class_id").count().groupBy("column")
    largest_components = counts_by_column.agg(
        F.expr("max((count, class_id)).class_id AS largest"),
        F.count("*").alias("classes"),
    )
    return lookup_join(
        probes, largest_components.where("classes > 1").drop("classes"), ["column"]
    )


def _find_remaining_candidates(unresolved_probes: DataFrame) -> DataFrame:
    """Pair each set outside a column's largest component with its candidate groups in that column.

    A group is a candidate if it passes the size filter and has a set from another component.
    """
    targets = unresolved_probes.groupBy(
        "column", F.col("group_id").alias("target_id")
    ).agg(
        F.expr("min(size) AS smallest"),
        F.expr("max(reach) AS furthest"),
        F.expr("IF(min(class_id) = max(class_id), min(class_id), NULL) AS only_class"),
    )
    pairs = salted_join(
        unresolved_probes.where("class_id != largest"), targets, ["column"]
    )
    is_candidate = "target_id != group_id AND smallest <= reach AND size <= furthest AND NOT class_id <=> only_class"
    return pairs.where(is_candidate).select("group_id", "member", "target_id")


def _open(tries: DataFrame, groups: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Verify candidates, returning set id links ``(one, other)`` from each ``(group_id, member)`` to similar sets in ``target_id``."""
    threshold = rule.fraction

    def find_links(batches: Batches) -> Batches:
        for batch in batches:
            links = [np.empty((0, 2), np.int64)]
            for queries, source, target in zip(*batch.columns):
                source = Group.from_row(source.as_py())
                target = Group.from_row(target.as_py())
                links.append(
                    source.links_into(target, queries.values.to_numpy(), threshold)
                )
            yield pa.record_batch(list(np.concatenate(links).T), ["one", "other"])

    pairs = (
        tries.distinct()
        .groupBy("group_id", "target_id")
        .agg(F.collect_list("member").alias("queries"))
    )
    for join_key, side in (("group_id", "source"), ("target_id", "target")):
        group_lookup = groups.select(
            F.col("group_id").alias(join_key), F.col("group").alias(side)
        )
        pairs = lookup_join(
            pairs, bloom_semi_join(group_lookup, tries, [join_key]), [join_key]
        )
    return pairs.select("queries", "source", "target").mapInArrow(
        find_links, "one bigint, other bigint"
    )
