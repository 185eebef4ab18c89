"""Executor-side building blocks of the Jaccard join: token sets, matrix cells and size-bounded groups.

A *token* is the 64-bit hash of a shingle.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from migration_lens.llm.batches import lengths_to_offsets, run_start_mask
from migration_lens.llm.words import (
    WHITESPACE_TRANSLATION_TABLE,
    TokenizedTexts,
    mix_hashes,
)
from migration_lens.operators.graph_blocks import find_component_roots

GROUP_SCHEMA = "struct<tokens: binary, members: binary, sizes: array<bigint>, class_ids: array<bigint>>"
BUCKET_CHUNK_SCHEMA = "bucket bigint, columns binary, groups_low binary, groups_high binary, settled binary"
CELL_SCHEMA = "column bigint, group_id bigint"
BUCKET_SHIFT = 31
BUCKET_OFFSET_MASK = (1 << BUCKET_SHIFT) - 1
# Sentinel group id in a bucket chunk, representing all groups that share a column within one slice of documents.
MULTIPLE_GROUPS = -1
# Flag bit that distinguishes the group ids of split families from those of whole families.
SPLIT_FAMILY_FLAG = 1 << 62


@dataclass(frozen=True)
class TokenSets:
    """Sorted, deduplicated tokens for a sequence of texts. The tokens of text ``n`` start at ``bounds[n]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        words = TokenizedTexts.of(texts, WHITESPACE_TRANSLATION_TABLE)
        shingle_starts, _, hashes = words.shingles(shingle_size)
        tokens = mix_hashes(hashes)
        bounds = np.searchsorted(shingle_starts, words.bounds)
        for text_tokens in np.split(tokens, bounds[1:-1]):
            text_tokens.sort()
        is_first_occurrence = np.append(run_start_mask(tokens), True)
        is_first_occurrence[bounds] = True
        return cls(
            tokens[is_first_occurrence[:-1]],
            lengths_to_offsets(is_first_occurrence[:-1])[bounds],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def families(self) -> np.ndarray:
        """The minimum token (MinHash) of each set, which similar sets are likely to share."""
        return self._per_set(np.minimum, self.tokens)

    def profiles(self) -> pa.StructArray:
        """Return each set's size, 128-bit fingerprint, family, and a second MinHash for sorting within the family."""
        rehashed = mix_hashes(self.tokens)
        fingerprint = [
            self._per_set(np.add, values) for values in (self.tokens, rehashed)
        ]
        columns = [
            self.sizes,
            *fingerprint,
            self.families,
            self._per_set(np.minimum, rehashed),
        ]
        return pa.StructArray.from_arrays(
            columns, ["size", "print_high", "print_low", "family", "kin"]
        )

    def _per_set(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), np.uint64)
        result[non_empty] = reducer.reduceat(values, self.bounds[:-1][non_empty])
        return result.view(np.int64)


def get_family_mask(num_documents: int) -> int:
    """Return the low-bit mask for family ids, wide enough to make collisions rare. A collision only merges groups."""
    return (1 << min(48, num_documents.bit_length() + 12)) - 1


def split_into_groups(
    sets: pa.RecordBatch, max_members: int, max_tokens: int
) -> pa.RecordBatch:
    """Split consecutive rows with the same ``family`` into size-bounded groups.

    An unsplit family uses its family id as the group id. Groups of a split family derive their id from their
    first ``set_id``, as do the first and last groups of the batch, whose families may continue in other batches.
    """
    families = sets["family"].to_numpy()
    weights = np.maximum(sets["size"].to_numpy(), -(-max_tokens // max_members))
    weight_offsets = np.cumsum(weights) - weights
    is_family_start = run_start_mask(families)
    is_group_start = is_family_start | run_start_mask(
        (weight_offsets - np.maximum.accumulate(weight_offsets * is_family_start))
        // max_tokens
    )
    first_row = np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)
    is_split = np.isin(
        families,
        np.concatenate(
            [families[:1], families[is_group_start & ~is_family_start], families[-1:]]
        ),
    )
    group_ids = np.where(
        is_split, sets["set_id"].to_numpy()[first_row] | SPLIT_FAMILY_FLAG, families
    )
    grouped = sets.append_column("group_id", pa.array(group_ids))
    return grouped.append_column(
        "alone", pa.array(is_group_start & np.roll(is_group_start, -1))
    )


@dataclass(frozen=True)
class Columns:
    """Maps tokens to matrix columns by their leading bits.

    Columns outnumber tokens by a factor on the order of a thousand. Colliding tokens still produce one cell
    each, so collisions can only loosen a bound.
    """

    bits: int

    @classmethod
    def for_tokens(cls, count: int) -> Self:
        return cls(min(63, max(BUCKET_SHIFT + 3, count.bit_length() + 11)))

    def of(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens >> (64 - self.bits)).view(np.int64)

    def parcels(self, sets: TokenSets, group_ids: np.ndarray) -> pa.RecordBatch:
        """Pack the cells of ``sets`` into one chunk (row) per bucket, where a bucket has about a million cells.

        At least one set must be non-empty. Each cell takes four bytes, and its top bit marks the start of the
        chunk's next group. The high 32 bits of the group ids are stored separately so they compress well.

        A column that occurs in multiple groups within these sets is already known to be shared. Its bucket
        receives a single sentinel cell, and its actual cells are attached to arbitrary chunks. This prevents
        bucket skew from hot tokens, such as one that appears in a third of all documents.
        """
        columns = self.of(sets.tokens)
        groups = np.repeat(group_ids, sets.sizes)
        order = np.argsort(sets.tokens)
        order = order[
            run_start_mask(sets.tokens[order]) | run_start_mask(groups[order])
        ]
        is_shared = _is_in_multiple_groups(columns[order], groups[order])
        shared_indices = np.sort(order[is_shared])
        unshared_indices = np.sort(order[~is_shared])
        known_shared_cells = np.column_stack(
            [columns[shared_indices], groups[shared_indices]]
        )
        sentinel_columns = np.unique(columns[shared_indices])
        columns = np.concatenate([columns[unshared_indices], sentinel_columns])
        groups = np.concatenate(
            [groups[unshared_indices], np.full(len(sentinel_columns), MULTIPLE_GROUPS)]
        )

        buckets = columns >> BUCKET_SHIFT
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        buckets = buckets[order]
        columns = columns[order]
        groups = groups[order]
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        is_run_start = run_start_mask(buckets) | run_start_mask(groups)
        run_group_ids = groups[is_run_start]
        bucket_run_starts = lengths_to_offsets(is_run_start)[bucket_starts]
        cells = (columns & BUCKET_OFFSET_MASK).astype(np.uint32) | is_run_start.astype(
            np.uint32
        ) << BUCKET_SHIFT
        return pa.record_batch(
            {
                "bucket": buckets[bucket_starts],
                "columns": _slices_to_binary(cells, bucket_starts),
                "groups_low": _slices_to_binary(
                    run_group_ids.astype(np.uint32), bucket_run_starts
                ),
                "groups_high": _slices_to_binary(
                    (run_group_ids >> 32).astype(np.int32), bucket_run_starts
                ),
                "settled": _slices_to_binary(
                    known_shared_cells,
                    np.arange(len(bucket_starts))
                    * len(known_shared_cells)
                    // len(bucket_starts),
                ),
            }
        )


def shared_cells(parcels: pa.Table) -> pa.Table:
    """Given the chunks of one bucket, return the cells whose column occurs in more than one group."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(parcels[name].to_pylist()), dtype)

    cells = unpack_column("columns", np.uint32)
    known_shared_cells = unpack_column("settled", np.int64).reshape(-1, 2)
    run_group_ids = unpack_column("groups_high", np.int32).astype(
        np.int64
    ) << 32 | unpack_column("groups_low", np.uint32)
    columns = cells & BUCKET_OFFSET_MASK
    groups = run_group_ids[np.cumsum(cells > BUCKET_OFFSET_MASK) - 1]
    order = np.argsort(columns)
    shared_indices = np.sort(
        order[_is_in_multiple_groups(columns[order], groups[order])]
    )
    shared_indices = shared_indices[groups[shared_indices] != MULTIPLE_GROUPS]
    columns = (
        columns[shared_indices].astype(np.int64)
        | parcels["bucket"][0].as_py() << BUCKET_SHIFT
    )
    return pa.table(
        {
            "column": np.append(columns, known_shared_cells[:, 0]),
            "group_id": np.append(groups[shared_indices], known_shared_cells[:, 1]),
        }
    )


def _is_in_multiple_groups(columns: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the cells whose column also occurs in another group. Cells must be sorted by column."""
    is_column_start = run_start_mask(columns)
    run_ids = np.cumsum(is_column_start)
    has_multiple_groups = np.zeros(len(columns) + 1, bool)
    has_multiple_groups[run_ids[run_start_mask(groups) & ~is_column_start]] = True
    return has_multiple_groups[run_ids]


def _slices_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Slice ``values`` at ``starts`` and return each slice as a binary value."""
    offsets = np.append(starts, len(values)) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Group:
    """A group of similar token sets.

    Attributes:
        tokens: the sorted union of the sets.
        members: one packed bitmap per set, marking which tokens it contains.
        class_ids: for each set, the minimum set id in its connected component within the group.
    """

    tokens: np.ndarray
    members: np.ndarray
    sizes: np.ndarray
    class_ids: np.ndarray

    @classmethod
    def of(cls, sets: TokenSets, set_ids: np.ndarray, threshold: Fraction) -> Self:
        union, token_indices = np.unique(sets.tokens, return_inverse=True)
        membership = np.zeros((len(set_ids), len(union)), bool)
        membership[np.repeat(np.arange(len(set_ids)), sets.sizes), token_indices] = True
        members = _pack_bits(membership)
        sizes = sets.sizes
        edges = _find_similar_rows(members, sizes, members, sizes, threshold)
        return cls(
            union, members, sizes, set_ids[find_component_roots(*edges, len(set_ids))]
        )

    @classmethod
    def from_row(cls, row: dict) -> Self:
        members = np.frombuffer(row["members"], np.uint64).reshape(
            len(row["sizes"]), -1
        )
        return cls(
            np.frombuffer(row["tokens"], np.uint64),
            members,
            np.array(row["sizes"]),
            np.array(row["class_ids"]),
        )

    def to_row(self) -> dict:
        return {
            **vars(self),
            "tokens": self.tokens.tobytes(),
            "members": self.members.tobytes(),
        }

    def has(self, member_indices: np.ndarray | int) -> np.ndarray:
        return np.unpackbits(
            self.members[member_indices].view(np.uint8), axis=-1, count=len(self.tokens)
        ).view(bool)

    def probes(
        self, columns: np.ndarray, group_counts: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return ``(member, column, max_match_size)`` rows giving the columns each set must probe for other groups.

        ``group_counts`` is the number of groups in each token's column. With tokens sorted by it, two matching
        sets must share a token among the rarest of both (prefix filtering). Tokens that occur in no other group
        are skipped. ``max_match_size`` is the size of the largest set that could match if that token were the
        first one in common.
        """
        order = np.argsort(group_counts, kind="stable")
        probe_rows = [np.empty((0, 3), np.int64)]
        numerator, denominator = threshold.as_integer_ratio()
        for member, size in enumerate(self.sizes.tolist()):
            prefix = order[self.has(member)[order]][
                : size * (denominator - numerator) // denominator + 1
            ]
            positions = np.flatnonzero(group_counts[prefix] > 1)
            max_match_size = (size - positions) * (
                numerator + denominator
            ) // numerator - size
            probe_rows.append(
                np.column_stack(
                    [
                        np.full(len(positions), member),
                        columns[prefix[positions]],
                        max_match_size,
                    ]
                )
            )
        return np.concatenate(probe_rows)

    def links_into(
        self, target: "Group", query_indices: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the distinct class id pairs for matches between the sets at ``query_indices`` and ``target``.

        A set's overlap with the target's union is an upper bound on its overlap with any member, so only sets
        for which that bound meets the threshold are compared with individual members.
        """
        target_positions = np.minimum(
            np.searchsorted(target.tokens, self.tokens), len(target.tokens) - 1
        )
        is_common = target.tokens[target_positions] == self.tokens
        in_union = self.has(query_indices)[:, is_common]
        is_candidate = (
            in_union.sum(axis=1) * threshold.denominator
            >= self.sizes[query_indices] * threshold.numerator
        )
        query_indices = query_indices[is_candidate]
        aligned = np.zeros((len(query_indices), len(target.tokens)), bool)
        aligned[:, target_positions[is_common]] = in_union[is_candidate]
        query_matches, target_matches = _find_similar_rows(
            _pack_bits(aligned),
            self.sizes[query_indices],
            target.members,
            target.sizes,
            threshold,
        )
        return np.unique(
            np.column_stack(
                [
                    self.class_ids[query_indices[query_matches]],
                    target.class_ids[target_matches],
                ]
            ),
            axis=0,
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), np.uint8)
    packed[:, : -(-bits.shape[1] // 8)] = np.packbits(bits, axis=1)
    return packed.view(np.uint64)


def _find_similar_rows(
    queries: np.ndarray,
    query_sizes: np.ndarray,
    members: np.ndarray,
    member_sizes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    intersection_sizes = np.zeros((len(queries), len(members)), np.int64)
    for row, query in enumerate(queries):
        intersection_sizes[row] = np.bitwise_count(members & query).sum(axis=1)
    union_sizes = query_sizes[:, None] + member_sizes - intersection_sizes
    return np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
