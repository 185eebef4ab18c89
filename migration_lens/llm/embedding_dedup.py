"""Near-duplicate detection for embeddings, using product quantisation with an exact cosine rerank.

Identical vectors are deduplicated first. Each distinct vector is a *member* of its nearest centroid's inverted
list, and a *query* ("visitor" in column names) against that list and nearby ones. Only members are shuffled as
full vectors; a query needs just its compact PQ codes. Within a list, lookup tables between members and codes
select the candidates. Only candidate vectors are then fetched to compute cosine similarity in double precision.
Both pruning steps use distance bounds, so there are no false negatives; the training sample affects only speed.

Each list is split into tiles of bounded size, regardless of skew. No stage emits pairs: a tile emits the vectors
that have any candidate, and the rerank emits a link count and one edge to the component root for each vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm.batches import build_list_array, lengths_to_offsets, batched_udf
from migration_lens.llm.classes import merge_components
from migration_lens.llm.product_quantiser import ProductQuantiser, split_into_blocks
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.training import sample_by_hash
from migration_lens.operators.graph_blocks import find_component_roots
from migration_lens.operators.joins import (
    lookup_join,
    bloom_semi_join,
    get_shuffle_partitions,
)

INVERTED_LIST_KEY = ("label", "dimensions", "list_id")
TILE_KEY = (*INVERTED_LIST_KEY, "member_tile", "visitor_tile")
# A member belongs to one list and a query has one position per list, so two node IDs identify a candidate block.
BLOCK_KEY = ("first_member", "first_visitor")
INDEX_ENTRY_SCHEMA = (
    "struct<home: bigint, probes: array<bigint>, codes: binary, error: float>"
)
CANDIDATE_SCHEMA = (
    "first_member bigint, first_visitor bigint, node bigint, is_member boolean"
)
QUERIES_PER_MEMBER = 16


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the index. None of them affects the result.

    Attributes:
        lists: number of inverted lists; defaults to the square root of the largest label's vector count.
        sample_rows: maximum number of training vectors in addition to one vector per list.
        sample_values: maximum number of vector components in each of those two parts of the sample. This also
            caps the broadcast centroids: by default at 64 MB, or 250,000 lists of 64 dimensions.
        tile_rows: approximate number of list members a task holds at a time, and of queries it reranks.
    """

    lists: int | None = None
    sample_rows: int = 65_536
    sample_values: int = 16_000_000
    tile_rows: int = 1024


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Two rows are linked if they have the same label and dimension and a cosine similarity of at least
    ``min_cosine``. The component_id is the smallest vec_id in the connected component, and that row is kept.
    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or
    non-finite value. Duplicate rows link to each other. A null vec_id never identifies a component and is
    not kept. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine < 1:
        raise InputError("the least cosine of a link must lie between 0 and 1")
    workspace = LowFootprintWorkspace(embeddings.sparkSession)
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    rows = embeddings.select(
        "vec_id", "label", F.when(is_valid, F.col("embedding")).alias("vector")
    )
    by_vector = rows.filter("vector IS NOT NULL").groupBy("label", "vector")
    nodes = workspace.hold(
        by_vector.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        ).withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    quantiser = embeddings.sparkSession.sparkContext.broadcast(
        vars(_fit_quantiser(nodes, settings))
    )
    index = workspace.hold(_build_index(nodes, quantiser, radius))
    candidates = workspace.hold(
        _screen(
            _build_tiles(workspace, index, settings.tile_rows),
            quantiser,
            radius,
            settings.tile_rows,
        )
    )
    matches = workspace.hold(_rerank(candidates, index, min_cosine))

    edges = matches.selectExpr("node AS one", "leader AS other").filter("one != other")
    link_counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    linked_nodes = link_counts.selectExpr(
        "label",
        "vector",
        "first_id",
        "node AS class_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    ).filter("n_links > 0")
    components = workspace.hold(merge_components(linked_nodes, edges))
    workspace.free(nodes, index, candidates, matches)

    component_ids = components.groupBy("class_id").agg(
        F.min("first_id").alias("component_id")
    )
    result = lookup_join(
        rows,
        lookup_join(components, component_ids, ["class_id"]),
        ["label", "vector"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "CAST(coalesce(component_id, vec_id) AS BIGINT) AS component_id",
    )
    return result.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def _fit_quantiser(nodes: DataFrame, settings: IndexSettings) -> ProductQuantiser:
    """Fit the quantiser on vectors with the same dimension as the largest (label, dimensions) group."""
    largest_group = (
        nodes.groupBy("label", "dimensions")
        .count()
        .agg(F.expr("max((count, dimensions))"))
        .first()[0]
    )
    if largest_group is None:
        return ProductQuantiser.fit(np.ones((1, 1)), lists=1)
    count, dimensions = largest_group
    max_vectors = max(1, settings.sample_values // dimensions)
    num_lists = min(max_vectors, settings.lists or math.isqrt(count))
    sample_size = num_lists + min(max_vectors, settings.sample_rows)
    sample = sample_by_hash(
        nodes.filter(F.col("dimensions") == dimensions).select("vector"),
        "vector",
        sample_size,
    ).toArrow()
    return ProductQuantiser.fit(
        _l2_normalize(sample["vector"].combine_chunks()), num_lists
    )


def _build_index(nodes: DataFrame, quantiser: Broadcast, radius: float) -> DataFrame:
    """Add each vector's home list, PQ codes and quantisation error, and the other lists it probes."""

    def encode_batch(vectors: pa.ListArray) -> pa.StructArray:
        pq = ProductQuantiser(**quantiser.value)
        batches = []
        batch_indices = []
        for indices in _batch_by_dimension(vectors, len(pq.centroids)):
            points = pq.project(_l2_normalize(vectors.take(indices)))
            home_lists, probe_mask = pq.probe(points, radius)
            codes, errors = pq.encode(points, home_lists)
            probes = build_list_array(
                np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
            )
            columns = [home_lists, probes, pa.array(map(bytes, codes)), errors]
            batches.append(
                pa.StructArray.from_arrays(
                    columns, ["home", "probes", "codes", "error"]
                )
            )
            batch_indices.append(indices)
        return pa.concat_arrays(batches).take(np.argsort(np.concatenate(batch_indices)))

    entry = batched_udf(lambda: encode_batch, INDEX_ENTRY_SCHEMA, F.col("vector"))
    return nodes.withColumn("entry", entry).select(
        "label", "dimensions", "node", "copies", "vector", "entry.*"
    )


def _build_tiles(
    workspace: LowFootprintWorkspace, index: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the rows of every tile, with ``vector`` set for members and ``codes`` set for queries."""
    queries = index.withColumn(
        "list_id", F.explode(F.array_prepend("probes", F.col("home")))
    )
    queries = queries.withColumn("vector", F.expr("IF(list_id = home, vector, NULL)"))
    tile_counts = queries.groupBy(*INVERTED_LIST_KEY).agg(
        F.expr(f"ceil(count_if(list_id = home) / {tile_rows}) AS member_tiles"),
        F.expr(f"ceil(count(*) / {tile_rows * QUERIES_PER_MEMBER}) AS visitor_tiles"),
    )
    grid_exprs = (
        "pmod(xxhash64(node), member_tiles) AS own_row",
        "pmod(hash(node), visitor_tiles) AS own_column",
    )
    assigned = lookup_join(
        queries,
        workspace.hold(tile_counts.filter("member_tiles > 0")),
        INVERTED_LIST_KEY,
    ).selectExpr("*", *grid_exprs)
    # A list's tiles form a grid. A query is replicated across one column, and a member across one row as well.
    query_tiles = "transform(sequence(0L, member_tiles - 1), n -> (n AS member_tile, own_column AS visitor_tile))"
    member_tiles = "transform(sequence(0L, visitor_tiles - 1), n -> (own_row AS member_tile, n AS visitor_tile))"
    tiles = F.expr(
        f"inline(IF(list_id = home, array_union({query_tiles}, {member_tiles}), {query_tiles}))"
    )
    payload_exprs = [
        "IF(member_tile = own_row, vector, NULL) AS vector",
        "IF(visitor_tile = own_column, codes, NULL) AS codes",
    ]
    return assigned.select("*", tiles).selectExpr(
        *TILE_KEY, "node", "home", "error", *payload_exprs
    )


def _screen(
    tiles: DataFrame, quantiser: Broadcast, radius: float, block_rows: int
) -> DataFrame:
    """Return the nodes that pass the PQ filter, in blocks of ``block_rows`` queries and their candidate members."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        pq = ProductQuantiser(**quantiser.value)
        members, queries = (
            tile.filter(tile[name].is_valid()) for name in ("vector", "codes")
        )
        member_ids = members["node"].to_numpy()
        query_ids = queries["node"].to_numpy()
        is_candidate = _candidate_mask(members, queries, pq, radius)
        hits = np.flatnonzero(is_candidate.any(axis=0))
        blocks = [np.empty((4, 0), np.int64)]
        for start in range(0, len(hits), block_rows):
            columns = hits[start : start + block_rows]
            block_members = member_ids[is_candidate[:, columns].any(axis=1)]
            block_queries = query_ids[columns]
            member_flags = np.repeat([1, 0], [len(block_members), len(block_queries)])
            blocks.append(
                np.stack(
                    np.broadcast_arrays(
                        block_members[0],
                        block_queries[0],
                        np.concatenate([block_members, block_queries]),
                        member_flags,
                    )
                )
            )
        *id_columns, is_member = np.hstack(blocks)
        return pa.table(
            [*id_columns, is_member.astype(bool)], [*BLOCK_KEY, "node", "is_member"]
        )

    return _repartition_and_group(tiles, TILE_KEY).applyInArrow(
        screen_tile, CANDIDATE_SCHEMA
    )


def _candidate_mask(
    members: pa.Table, queries: pa.Table, pq: ProductQuantiser, radius: float
) -> np.ndarray:
    """Return a tile's member-by-query candidate mask. For two members of one list, the higher node ID is the query."""
    if not members.num_rows or not queries.num_rows:
        return np.zeros((members.num_rows, queries.num_rows), bool)
    query_ids, home_lists, errors, list_ids = (
        queries[name].to_numpy() for name in ("node", "home", "error", "list_id")
    )
    codes = np.frombuffer(b"".join(queries["codes"].to_pylist()), np.uint8).reshape(
        -1, len(pq.codebooks)
    )
    points = pq.project(_l2_normalize(members["vector"].combine_chunks()))
    should_compare = (home_lists != list_ids) | (
        members["node"].to_numpy()[:, None] < query_ids
    )
    return pq.candidates(points, home_lists, codes, errors, radius) & should_compare


def _rerank(candidates: DataFrame, index: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(node, links, leader)`` per block: each node's count of linked rows and its local component root."""

    def rerank_block(block: pa.Table) -> pa.Table:
        nodes, copies, is_member = (
            block[name].to_numpy() for name in ("node", "copies", "is_member")
        )
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        vectors = _l2_normalize(block["vector"].combine_chunks())
        is_match = vectors[members] @ vectors[queries].T >= min_cosine
        member_idx, query_idx = np.nonzero(
            is_match & ~_duplicate_pair_mask(block, members, queries)
        )
        src, dst = members[member_idx], queries[query_idx]
        link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = nodes[find_component_roots(src, dst, len(nodes))]
        return pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "leader": roots}
        ).filter(link_counts > 0)

    candidate_vectors = bloom_semi_join(
        index.select("node", "copies", "vector", "home", "probes"), candidates, ["node"]
    )
    joined = lookup_join(candidates, candidate_vectors, ["node"])
    return _repartition_and_group(joined, BLOCK_KEY).applyInArrow(
        rerank_block, "node bigint, links bigint, leader bigint"
    )


def _duplicate_pair_mask(
    block: pa.Table, members: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Flag pairs that would be double-counted because each vector probes the other's list.

    A link is counted only where the member has the lower list ID or, within one list, the lower node ID.
    """
    nodes = block["node"].to_numpy()
    home_lists = block["home"].to_numpy()
    member_list = home_lists[members[0]]
    probes = block["probes"].take(members).combine_chunks()
    query_lists, inverse = np.unique(home_lists[queries], return_inverse=True)
    probed_lists = probes.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(probes).to_numpy()
    is_reverse_probe = np.isin(probed_lists, query_lists) & (probed_lists < member_list)
    probe_mask = np.zeros((len(members), len(query_lists)), bool)
    probe_mask[
        parent_indices[is_reverse_probe],
        np.searchsorted(query_lists, probed_lists[is_reverse_probe]),
    ] = True
    return np.where(
        home_lists[queries] == member_list,
        nodes[members, None] >= nodes[queries],
        probe_mask[:, inverse],
    )


def _repartition_and_group(rows: DataFrame, keys: tuple[str, ...]) -> GroupedData:
    """Group across all shuffle partitions. AQE would coalesce them, since it considers data size and not CPU cost."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)


def _batch_by_dimension(vectors: pa.ListArray, lists: int) -> Iterator[np.ndarray]:
    """Yield indices of same-dimension vectors, in batches small enough to compare with all ``lists`` at once."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        yield from split_into_blocks(np.flatnonzero(lengths == length), lists)


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when the components are squared.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)
