"""Traversal of graphs of any depth, including graphs with cycles.

Each operator sorts its edges so that neighbours tend to be colocated, resolves what it can within
bounded blocks, and then joins iteratively across blocks. A small graph takes a single iteration; a
large one is distributed over many tasks. Each iteration is checkpointed to a table on shared storage,
which is released once a later iteration supersedes it.

``scope`` identifies the graph that a row belongs to. Scopes and vertices may be scalars or flat structs.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from migration_lens.operators import graph_blocks
from migration_lens.operators.joins import lookup_join, union_all
from migration_lens.scratch import Workspace

BLOCK_ROWS = 250_000
VERTEX_KEY = ("scope", "vertex")


def find_roots(vertices_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Find the root of each ``(scope, vertex, parent)`` row by following parent pointers.

    Every parent must itself be a vertex. Adds ``root`` and ``depth``, which are null
    if the path leads into a cycle. The distance covered doubles with each iteration.
    """
    workspace = Workspace(vertices_df.sparkSession)
    vertices_df = workspace.hold(vertices_df.select(*VERTEX_KEY, "parent"))
    vertex_type = vertices_df.schema["vertex"].dataType
    output_types = {
        "vertex": vertex_type,
        "parent": vertex_type,
        "root": vertex_type,
        "depth": LongType(),
        "done": BooleanType(),
    }
    sorted_df = _colocate_neighbours(
        vertices_df, _count_blocks(vertices_df, block_rows), "vertex"
    )
    paths_df = workspace.hold(
        _apply_per_block(sorted_df, graph_blocks.climb, block_rows, output_types)
    )
    workspace.free(vertices_df)

    prev_pending_count = None
    while True:
        done_df = paths_df.filter("done")
        pending_df = paths_df.filter("NOT done")
        pending_count = pending_df.count()
        # Each iteration resolves at least the shortest finite path, so no progress means only cycles remain.
        if pending_count in (0, prev_pending_count):
            return union_all([done_df, pending_df.drop("root", "depth")]).drop("done")
        next_hop_df = paths_df.selectExpr(
            "scope", "vertex AS reached", "root", "depth AS further", "done"
        )
        frontier_df = pending_df.selectExpr(
            *VERTEX_KEY, "parent", "root AS reached", "depth"
        )
        extended_df = lookup_join(
            frontier_df, next_hop_df, ["scope", "reached"]
        ).selectExpr(*VERTEX_KEY, "parent", "root", "depth + further AS depth", "done")
        prev_paths_df = paths_df
        paths_df = workspace.hold(done_df.unionByName(extended_df))
        prev_pending_count = pending_count
        workspace.free(prev_paths_df)


def connected_components(
    edges_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute the connected components of the undirected edges ``(scope, one, other)``.

    Returns ``(scope, vertex, component)``, where the component ID is an arbitrary one of its vertices.
    Each level contracts the components found within blocks. Ranking vertices by a new hash at each level
    shrinks the graph by a constant factor per level, even when few edges within a block are connected.
    """
    workspace = Workspace(edges_df.sparkSession)
    levels = []
    edges_df = workspace.hold(edges_df)
    while True:
        num_blocks = _count_blocks(edges_df, block_rows)
        block_components_df = workspace.hold(
            _find_block_components(edges_df, len(levels), num_blocks, block_rows)
        )
        workspace.free(edges_df)
        if num_blocks == 1:
            break
        min_components_df = workspace.hold(
            block_components_df.groupBy(*VERTEX_KEY).agg(
                F.min("component").alias("one"), F.count("*").alias("blocks")
            )
        )
        levels.append(min_components_df.selectExpr(*VERTEX_KEY, "one AS component"))
        cross_block_df = lookup_join(
            block_components_df, min_components_df.filter("blocks > 1"), VERTEX_KEY
        ).filter("component != one")
        edges_df = workspace.hold(
            cross_block_df.selectExpr("scope", "one", "component AS other").distinct()
        )
        workspace.free(block_components_df)

    components_df = block_components_df
    for level_df in reversed(levels):
        merged_df = components_df.selectExpr(
            "scope", "vertex AS component", "component AS merged"
        )
        joined_df = lookup_join(level_df, merged_df, ["scope", "component"], "left")
        components_df = joined_df.selectExpr(
            *VERTEX_KEY, "coalesce(merged, component) AS component"
        )
    return components_df


def propagate_min_label(
    edges_df: DataFrame, seeds_df: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Propagate the seed labels ``(scope, vertex, label)`` along the edges ``(scope, source, target, position)``.

    Returns ``(scope, vertex, label)`` with the minimum label that reaches each vertex, including its own.
    Edges are split into blocks by ``position``, which only affects performance: consecutive edges
    should have similar positions.

    Labels propagate within blocks until no vertex shared by several blocks gets a smaller one. This takes at
    most two iterations more than the number of block boundaries on a label's path. Pointer jumping advances
    labels between iterations. The jump distance doubles and is periodically reset, to help labels that have
    only just entered a side branch.
    """
    workspace = Workspace(edges_df.sparkSession)
    edges_df = workspace.hold(edges_df)
    labels_df = workspace.hold(_get_min_labels(seeds_df))
    num_blocks = _count_blocks(edges_df, block_rows)
    restart_interval = (num_blocks * block_rows).bit_length()
    vertex_type = labels_df.schema["vertex"].dataType
    output_types = {
        "vertex": vertex_type,
        "label": labels_df.schema["label"].dataType,
        "upstream": vertex_type,
        "downstream": vertex_type,
    }
    for iteration in itertools.count():
        sorted_df = _colocate_neighbours(
            _with_source_label(edges_df, labels_df),
            num_blocks,
            "position",
            "source",
            "target",
        )
        block_labels_df = _apply_per_block(
            sorted_df.drop("position"), graph_blocks.spread, block_rows, output_types
        )
        state_df = workspace.hold(
            _merge_block_labels(
                block_labels_df,
                labels_df,
                restart_leaps=iteration % restart_interval == 0,
            )
        )
        workspace.free(labels_df)
        if state_df.filter("unsettled").isEmpty():
            workspace.free(edges_df)
            return state_df.filter("label IS NOT NULL").select(*VERTEX_KEY, "label")
        labels_df = workspace.hold(_jump_pointers(state_df))
        workspace.free(state_df)


def _find_block_components(
    edges_df: DataFrame, level: int, num_blocks: int, block_rows: int
) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(name, F.lit(level)).alias("rank"), F.col(name).alias("id"))
        for name in ("one", "other")
    ]
    ranked_df = edges_df.select(
        "scope", F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).selectExpr(
        "scope",
        "high.id AS high",
        "low.id AS low",
        "high.rank AS high_rank",
        "low.rank AS low_rank",
    )
    vertex_type = edges_df.schema["one"].dataType
    sorted_df = _colocate_neighbours(ranked_df, num_blocks, "high", "low")
    return _apply_per_block(
        sorted_df,
        graph_blocks.unite,
        block_rows,
        {"vertex": vertex_type, "component": vertex_type},
    )


def _merge_block_labels(
    block_labels_df: DataFrame, labels_df: DataFrame, restart_leaps: bool
) -> DataFrame:
    """Return each vertex's minimum label so far, whether it still has to cross blocks, and the next jump targets."""
    jump_filter = "fresh" if restart_leaps else "fresh IS NULL"
    return (
        union_all([block_labels_df.withColumn("fresh", F.lit(True)), labels_df])
        .groupBy("vertex", "scope")
        .agg(
            F.expr("min(label) AS label"),
            F.expr(
                "count(fresh) > 1 AND NOT min(label) <=> min(label) FILTER (WHERE fresh IS NULL) AS unsettled"
            ),
            F.expr(f"min(upstream) FILTER (WHERE {jump_filter}) AS upstream"),
            F.expr(f"min(downstream) FILTER (WHERE {jump_filter}) AS downstream"),
        )
    )


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    """Pull each vertex's label from upstream, push it downstream, and double both jump distances.

    Pulling suits graphs that fan out from one source; pushing suits graphs that fan in to one sink.
    """
    upstream_df = state_df.selectExpr(
        "scope", "vertex AS upstream", "label", "upstream AS further"
    )
    downstream_df = state_df.selectExpr(
        "scope", "vertex AS downstream", "downstream AS further"
    )
    pulled_df = lookup_join(
        state_df.select(*VERTEX_KEY, "upstream"), upstream_df, ["scope", "upstream"]
    )
    extended_df = lookup_join(
        state_df.select(*VERTEX_KEY, "downstream"),
        downstream_df,
        ["scope", "downstream"],
    )
    updates = [
        state_df.select(*VERTEX_KEY, "label"),
        state_df.filter("downstream IS NOT NULL").selectExpr(
            "scope", "downstream AS vertex", "label"
        ),
        pulled_df.selectExpr(*VERTEX_KEY, "label", "further AS upstream"),
        extended_df.selectExpr(*VERTEX_KEY, "further AS downstream"),
    ]
    min_aggs = [F.min(name).alias(name) for name in ("label", "upstream", "downstream")]
    return union_all(updates).groupBy("vertex", "scope").agg(*min_aggs)


def _with_source_label(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    source_labels_df = labels_df.filter("label IS NOT NULL").selectExpr(
        "scope", "vertex AS source", "label"
    )
    return lookup_join(edges_df, source_labels_df, ["scope", "source"], "left")


def _get_min_labels(labels_df: DataFrame) -> DataFrame:
    return (
        labels_df.groupBy("vertex", "scope")
        .agg(F.min("label").alias("label"))
        .select(*VERTEX_KEY, "label")
    )


def _count_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def _colocate_neighbours(df: DataFrame, num_blocks: int, *order: str) -> DataFrame:
    """Sort globally by scope and ``order`` into at most ``num_blocks`` partitions.

    Sorting by the scope's hash first makes most comparisons numeric.
    """
    return df.orderBy(F.hash("scope"), "scope", *order).coalesce(num_blocks)


def _apply_per_block(
    df: DataFrame,
    block_func: graph_blocks.BlockStep,
    block_rows: int,
    output_types: dict[str, DataType],
) -> DataFrame:
    schema = StructType(
        [
            df.schema["scope"],
            *[StructField(name, data_type) for name, data_type in output_types.items()],
        ]
    )
    return df.mapInArrow(graph_blocks.map_in_blocks(block_func, block_rows), schema)
