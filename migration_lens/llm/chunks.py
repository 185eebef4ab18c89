"""Cached tokenization that encodes each distinct word once per task.

The supported tokenizers never produce a token that spans a word and the following space. A text can
therefore be split into chunks at those boundaries, and its token IDs are the concatenated IDs of its chunks.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from migration_lens.errors import InputError
from migration_lens.llm.batches import build_list_array

REMEMBERED_BYTES = 48 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 ``data`` and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching chunks and their token IDs up to ``REMEMBERED_BYTES``.

    Args:
        boundary_fn: Returns a mask of the positions in a UTF-8 byte array where a chunk may start.
        encode_fn: Returns the list of token IDs for each chunk.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[pa.Array], pa.ListArray],
    ):
        self._may_cut = boundary_fn
        self._encode = encode_fn
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        is_boundary = np.append(self._may_cut(data), True)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        token_ids = self._look_up(build_string_array(data, chunk_offsets))
        return build_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        while self._chunks.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half: chunks are in first-seen order, so the older half holds the frequent ones.
            older_half = slice(len(self._chunks) // 2)
            self._chunks, self._ids = self._chunks[older_half], self._ids[older_half]
        dict_encoded = chunks.dictionary_encode()
        # Probe with the larger set of cached chunks, so the hash table holds only this batch's distinct chunks.
        batch_indices = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(cache_misses := dict_encoded.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            self._chunks = pa.concat_arrays([self._chunks, cache_misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        return self._ids.take(cache_indices).take(dict_encoded.indices)
