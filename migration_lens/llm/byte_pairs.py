"""Byte-level BPE using the tokenizers library, with a cost that scales with distinct rather than total words."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from migration_lens.errors import InputError
from migration_lens.llm.batches import build_list_array, lengths_to_offsets
from migration_lens.llm.chunks import ChunkEncoder, build_string_array, utf8_bytes
from migration_lens.llm.words import SPACE

CHUNKS_PER_CALL = 128


def read_model(path: str) -> dict:
    """The vocabulary, merges and special tokens of a tokenizer file, which must describe plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and not config.get("normalizer")
        and all(map(_is_chunk_safe_token, added_tokens))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    )
    if not is_supported:
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return {
        "vocab": model["vocab"] | special_tokens,
        "merges": merges,
        "special": list(special_tokens),
    }


def build_encoder(model: dict) -> ChunkEncoder:
    """Encodes whole texts. The string of a special token becomes its id, as it does in the library."""
    # Disable tokenizer parallelism by default: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # The library's word cache would only add overhead, since ChunkEncoder already deduplicates chunks.
    tokenizer = Tokenizer(models.BPE(model["vocab"], model["merges"], cache_capacity=0))
    tokenizer.add_special_tokens(model["special"])
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    token_lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))

    def encode(chunks: pa.Array) -> pa.ListArray:
        """Encode consecutive chunks in batches, then recover the chunk boundaries from token byte lengths."""
        data, offsets = utf8_bytes(chunks)
        is_batch_start = ~np.append(may_cut(data), False)[offsets]
        is_batch_start[::CHUNKS_PER_CALL] = True
        batch_texts = build_string_array(data, offsets[is_batch_start]).to_pylist()
        encoded = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batch_texts
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return build_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(token_lengths[token_ids]), offsets),
        )

    return ChunkEncoder(may_cut, encode)


def may_cut(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points: spaces that cannot merge with preceding whitespace into one token."""
    is_boundary = data == SPACE
    is_boundary[1:] &= data[:-1] > SPACE
    # Non-ASCII whitespace is a two-byte sequence starting with C2, or a three-byte one starting with E1, E2 or E3.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


def _is_chunk_safe_token(token: dict) -> bool:
    """Return whether an added token is a special ASCII token with no spaces, matched regardless of adjacent text."""
    is_context_sensitive = any(
        token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        token["special"]
        and token["content"].isascii()
        and " " not in token["content"]
        and not is_context_sensitive
    )
