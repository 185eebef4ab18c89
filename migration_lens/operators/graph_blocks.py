"""What the graph operators do to one block of rows inside a task.

A block is any bounded slice of the input. No step assumes that a block holds a whole graph; the
operators in ``graphs`` join up whatever crosses blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
BlockStep = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_in_blocks(step: BlockStep, block_rows: int) -> Callable[[Batches], Batches]:
    """Apply ``step`` to consecutive slices of at most ``block_rows`` rows of a partition."""

    def run(batches: Batches) -> Batches:
        held, held_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                piece = batch.slice(start, block_rows)
                if held_rows + piece.num_rows > block_rows:
                    yield step(pa.concat_batches(held))
                    held, held_rows = [], 0
                held.append(piece)
                held_rows += piece.num_rows
        if held:
            yield step(pa.concat_batches(held))

    return run


def climb(block: pa.RecordBatch) -> pa.RecordBatch:
    """Follow each row's parents until a root, a loop or the edge of the block is reached."""
    vertex, parent, known = _index_vertices(block, "vertex", "parent")
    own_row = np.arange(block.num_rows)
    row_of = np.full(known.num_rows, -1)
    row_of[vertex] = own_row
    is_root = _to_numpy_mask(block["parent"].is_null())
    inside = ~is_root & (row_of[parent] >= 0)

    top = np.where(inside, row_of[parent], own_row)
    steps = inside.astype(np.int64)
    for _ in range(block.num_rows.bit_length()):
        steps, top = steps + steps[top], top[top]

    looped = inside[top]
    leaves_block = ~looped & ~is_root[top]
    reached = pc.if_else(
        leaves_block, block["parent"].take(top), block["vertex"].take(top)
    )
    return pa.record_batch(
        {
            "scope": block["scope"],
            "vertex": block["vertex"],
            "parent": block["parent"],
            "root": reached.take(pa.array(own_row, mask=looped)),
            "depth": pa.array(steps + leaves_block, mask=looped),
            "done": ~leaves_block,
        }
    )


def unite(block: pa.RecordBatch) -> pa.RecordBatch:
    """Name each vertex's component, as far as this block's edges go, after its lowest-ranked vertex."""
    high, low, known = _index_vertices(block, "high", "low")
    rank = np.zeros(known.num_rows, np.int64)
    rank[high], rank[low] = block["high_rank"].to_numpy(), block["low_rank"].to_numpy()
    by_rank = np.argsort(rank, kind="stable")
    place = np.argsort(by_rank)
    leader = find_component_roots(place[high], place[low], known.num_rows)
    return known.append_column(
        "component", known["vertex"].take(by_rank[leader[place]])
    )


def find_component_roots(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """For each of the vertices 0 to ``count`` - 1, the least vertex that the edges connect it with."""
    leader = np.arange(count)
    while (one != other).any():
        np.minimum.at(leader, np.maximum(one, other), np.minimum(one, other))
        while (leader != leader[leader]).any():
            leader = leader[leader]
        one, other = leader[one], leader[other]
    return leader


def spread(block: pa.RecordBatch) -> pa.RecordBatch:
    """Give each vertex the least label that it has or that reaches it along this block's edges.

    Adds where a path through the vertex comes into the block (``upstream``) and leaves it (``downstream``).
    """
    source, target, known = _index_vertices(block, "source", "target")
    count, labels = known.num_rows, block["label"]
    sortable = pa.table(
        {str(index): part for index, part in enumerate(_flatten_struct(labels))}
    )
    by_label = pc.sort_indices(
        sortable, [(name, "ascending") for name in sortable.column_names]
    ).to_numpy()
    labelled_rows = by_label[_to_numpy_mask(labels.is_valid())[by_label]]
    known = known.append_column(
        "label",
        labels.take(_propagate_labels(source, target, count, labelled_rows, source)),
    )
    for name, tails, heads, column in (
        ("upstream", source, target, "source"),
        ("downstream", target, source, "target"),
    ):
        border_rows = np.flatnonzero(np.bincount(heads, minlength=count)[tails] == 0)
        known = known.append_column(
            name,
            block[column].take(
                _propagate_labels(tails, heads, count, border_rows, heads)
            ),
        )
    return known


def _propagate_labels(
    tails: np.ndarray,
    heads: np.ndarray,
    count: int,
    start_rows: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """For each vertex, the first of the edges in ``start_rows`` from whose end in ``ends`` a path leads to it.

    A sweep crosses every edge once, and then runs down and up the longest chains known so far by doubling.
    """
    unreached = len(start_rows)
    first = np.full(count, unreached)
    np.minimum.at(first, ends[start_rows], np.arange(unreached))
    ahead = behind = np.zeros(count, np.int64)
    while (first[tails] < first[heads]).any():
        np.minimum.at(first, heads, first[tails])
        down, ahead = _step_to_longest_neighbour(tails, heads, ahead)
        up, behind = _step_to_longest_neighbour(heads, tails, behind)
        for _ in range(count.bit_length()):
            fetched = np.minimum(first, first[up])
            np.minimum.at(fetched, down, first)
            first = fetched
            ahead = ahead + ahead[down]
            down = down[down]
            behind = behind + behind[up]
            up = up[up]
    return pa.array(start_rows).take(pa.array(first, mask=first == unreached))


def _step_to_longest_neighbour(
    tails: np.ndarray, heads: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vertex's neighbour with the greatest of ``lengths``, or itself, and the steps that lead there."""
    best = np.full(len(lengths), -1)
    np.maximum.at(best, tails, lengths[heads] * len(lengths) + heads)
    return np.where(best < 0, np.arange(len(lengths)), best % len(lengths)), (
        best >= 0
    ).astype(np.int64)


def _index_vertices(
    block: pa.RecordBatch, first: str, second: str
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Two vertex columns as numbers from 0, and the ``(scope, vertex)`` that each number stands for."""
    scopes = pa.concat_arrays([block["scope"], block["scope"]])
    vertices = pa.concat_arrays([block[first], block[second]])
    codes = np.zeros(len(vertices), np.int64)
    for part in (*_flatten_struct(scopes), *_flatten_struct(vertices)):
        part_codes = part.dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, first_use, codes = np.unique(
            codes * len(codes) + part_codes, return_index=True, return_inverse=True
        )
    known = pa.record_batch(
        {"scope": scopes.take(first_use), "vertex": vertices.take(first_use)}
    )
    return codes[: block.num_rows], codes[block.num_rows :], known


def _flatten_struct(values: pa.Array) -> list[pa.Array]:
    return values.flatten() if pa.types.is_struct(values.type) else [values]


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
