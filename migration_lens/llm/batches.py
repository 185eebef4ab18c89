"""Helpers for passing text to Python UDFs in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 4 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of a string or list array, each exceeding ``SLICE_BYTES`` by at most one row."""
    if not len(values):
        return
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    row_bytes = lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_bytes) - row_bytes) // SLICE_BYTES)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])


def batched_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    kind: DataType | str,
    *columns: Column,
) -> Column:
    """Compute a column of type ``kind`` with an Arrow UDF that processes size-bounded slices.

    Each task calls ``func_factory`` once and applies the returned function to every slice.
    The first of ``columns`` determines the slice boundaries.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in bounded_slices(arrays[0]):
                yield func(*[array[row_slice] for array in arrays])

    args_struct = F.struct(
        *[column.alias(f"argument_{i}") for i, column in enumerate(columns)]
    )
    return F.arrow_udf(compute, kind)(args_struct)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
