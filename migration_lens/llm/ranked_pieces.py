"""Byte-level BPE from a rank file, run as a SentencePiece model. Token ids match those of tiktoken.

Both libraries repeatedly merge the best-ranked adjacent pair whose concatenation is in the vocabulary, breaking
ties leftmost first. A rank file can therefore be converted to a SentencePiece BPE model without training: each
byte maps to a unique character, each token is a piece scored by its negative rank, and normalisation is the
identity. Text is split into pre-tokens by a regex, and the model encodes each pre-token independently.

Special tokens, such as fill-in-the-middle markers, are control pieces, so merges never produce them.
"""

import base64
import sys
from collections.abc import Callable, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from migration_lens.errors import InputError
from migration_lens.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    batched_udf,
    sanitize_text,
)
from migration_lens.llm.byte_pairs import may_cut
from migration_lens.llm.chunks import ChunkEncoder, build_string_array, utf8_bytes

Piece = ModelProto.SentencePiece

# Pre-tokenization pattern used by GPT-2 and vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte n maps to U+0100 + n. None of these characters is whitespace, and each takes two bytes in UTF-8.
BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
BYTE_TO_CHAR = str.maketrans(dict(enumerate(BYTE_ALPHABET)))
CHAR_TO_BYTE = str.maketrans({char: byte for byte, char in enumerate(BYTE_ALPHABET)})
BYTE_ALPHABET_UTF8 = np.frombuffer(BYTE_ALPHABET.encode(), np.uint16)
# Scores are float32, which cannot represent higher ranks exactly.
RANK_LIMIT = 1 << 24
PRE_TOKENS_PER_CALL = 10_000
# Prefix that prevents a special token's piece from colliding with a regular token that has the same bytes.
SPECIAL_TOKEN_MARKER = "<special>"

# Maps each special token string to its id.
SpecialTokens = Mapping[str, int] | None
Encoder = Callable[[pa.Array], pa.ListArray]


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    output: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    decoded: str | None = None,
    special: SpecialTokens = None,
) -> DataFrame:
    """Add the ids of each whole text. Only the strings named in ``special`` are special tokens.

    Each of those becomes its one id, the longest where several start together, and no merge reaches across it.

    A null or empty text has no ids. Of equal pairs the leftmost merges first. With ``decoded``, a column of
    that name holds what ``decode`` makes of the ids, from the same pass. Columns named like the new ones are
    replaced. Rows are independent, repeated ones too, nothing is shuffled, and no rows give no rows. A task
    holds some thirty times its longest text. ``ranks_path`` is read where the job is submitted.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        serialise_model(read_ranks(ranks_path), special)
    )
    unknown_char_class = _unknown_character_class()

    def build_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        encoder = build_text_encoder(processor, pattern, unknown_char_class)
        decoder = build_decoder(processor)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            decoded_bytes = (
                decoder(ids) if decoded else pa.nulls(len(texts), pa.binary())
            )
            return pa.StructArray.from_arrays([ids, decoded_bytes], ["ids", "bytes"])

        return encode_batch

    result = batched_udf(
        build_batch_encoder,
        "struct<ids: array<int>, bytes: binary>",
        sanitize_text(text),
    )
    return docs.withColumns(
        {output: result["ids"], **({decoded: result["bytes"]} if decoded else {})}
    )


def decode(
    docs: DataFrame,
    ranks_path: str,
    ids: str = "token_ids",
    output: str = "decoded",
    special: SpecialTokens = None,
) -> DataFrame:
    """Add a column with the decoded bytes of each id list. They are valid UTF-8 if the ids encode a full text.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id. An existing
    ``output`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        serialise_model(read_ranks(ranks_path), special)
    )
    non_null_ids = F.coalesce(F.col(ids).try_cast("array<int>"), F.array(F.lit(-1)))
    decoded_bytes = batched_udf(
        lambda: build_decoder(
            SentencePieceProcessor(model_proto=broadcast_model.value)
        ),
        "binary",
        non_null_ids,
    )
    return docs.withColumn(output, decoded_bytes)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    try:
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    except ValueError as error:
        raise InputError(f"{path} is no rank file: {error}") from error
    return {token: rank for token, rank in ranks.items() if token}


def serialise_model(ranks: Mapping[bytes, int], special: SpecialTokens = None) -> bytes:
    """Return a serialised SentencePiece model in which each token's piece id equals its rank."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError("a byte-level vocabulary must hold every single byte")
    if (
        len(tokens_by_rank) < len(ranks)
        or min(tokens_by_rank) < 0
        or max(tokens_by_rank) >= RANK_LIMIT
    ):
        raise InputError(f"ranks must be distinct and lie from 0 to {RANK_LIMIT - 1}")
    special_by_id = {
        token_id: token.encode() for token, token_id in (special or {}).items() if token
    }
    if len(special_by_id) < len(special or {}) or any(
        n in tokens_by_rank or not 0 <= n < RANK_LIMIT for n in special_by_id
    ):
        raise InputError(
            f"each special token needs a string and an id of its own, from 0 to {RANK_LIMIT - 1}"
        )
    vocab_size = max(tokens_by_rank.keys() | special_by_id.keys()) + 1

    model = ModelProto(
        trainer_spec={
            "model_type": TrainerSpec.BPE,
            "unk_id": vocab_size,
            "bos_id": -1,
            "eos_id": -1,
        },
        normalizer_spec={
            "name": "identity",
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
            "escape_whitespaces": False,
        },
    )
    for rank in range(vocab_size):
        if rank in tokens_by_rank:
            model.pieces.add(
                piece=tokens_by_rank[rank].decode("latin-1").translate(BYTE_TO_CHAR),
                score=-rank,
            )
        elif rank in special_by_id:
            mapped_token = special_by_id[rank].decode("latin-1").translate(BYTE_TO_CHAR)
            model.pieces.add(
                piece=SPECIAL_TOKEN_MARKER + mapped_token, type=Piece.CONTROL
            )
        else:
            model.pieces.add(piece=f"<free {rank}>", type=Piece.CONTROL)
    # SentencePiece requires an unknown piece, although no input can encode to it.
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    return model.SerializeToString()


def build_text_encoder(
    processor: SentencePieceProcessor,
    pattern: str = SPLIT_PATTERN,
    unknown_char_class: str | None = None,
) -> Encoder:
    """Return a function that encodes non-null texts to token ids."""
    pieces = _list_pieces(processor)
    pre_tokenize = _build_pre_tokenizer(
        pattern, unknown_char_class or _unknown_character_class()
    )
    encode_pre_tokens = _build_pre_token_encoder(processor, pieces)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts)
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        ids = encode_pre_tokens(dict_encoded.dictionary).take(dict_encoded.indices)
        return build_list_array(ids.values, ids.offsets.to_numpy()[pre_tokens.offsets])

    # The default pattern never matches across a word and the following space, so each word is split only once.
    base_encoder = (
        ChunkEncoder(may_cut, encode_texts)
        if pattern == SPLIT_PATTERN
        else encode_texts
    )
    return _with_special_tokens(base_encoder, pieces)


def build_decoder(
    processor: SentencePieceProcessor,
) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes id lists by mapping each piece's characters back to bytes."""
    piece_bytes = pa.array(map(_piece_to_bytes, _list_pieces(processor)), pa.binary())
    unk_id = processor.unk_id()

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        tokens = piece_bytes.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        return pc.binary_join(
            build_list_array(
                tokens, lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
            ),
            b"",
        )

    return decode_ids


def _list_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.get_piece_size())))


def _piece_to_bytes(piece: str) -> bytes | None:
    """Return the bytes of a piece, or None if it does not represent a token."""
    chars = piece.removeprefix(SPECIAL_TOKEN_MARKER)
    return (
        chars.translate(CHAR_TO_BYTE).encode("latin-1")
        if chars[0] in BYTE_ALPHABET
        else None
    )


def _with_special_tokens(base_encoder: Encoder, pieces: list[str]) -> Encoder:
    """Cut texts at the special tokens among ``pieces``, and leave what lies between them to the ordinary encoder."""
    special = {
        _piece_to_bytes(piece).decode(): [n]
        for n, piece in enumerate(pieces)
        if piece.startswith(SPECIAL_TOKEN_MARKER)
    }
    if not special:
        return base_encoder
    split = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(special, key=len, reverse=True)))})"
    ).split
    special_strings = pa.array(list(special))
    special_ids = pa.array(list(special.values()), pa.list_(pa.int32()))

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        segments = pa.array(map(split, texts.to_pylist()), pa.list_(pa.string()))
        special_indices = pc.index_in(segments.values, special_strings)
        ids = pc.if_else(
            special_indices.is_valid(),
            special_ids.take(special_indices),
            base_encoder(segments.values),
        )
        return build_list_array(ids.values, ids.offsets.to_numpy()[segments.offsets])

    return encode_texts


def _build_pre_token_encoder(
    processor: SentencePieceProcessor, pieces: list[str]
) -> Encoder:
    vocabulary = pa.array(pieces, pa.large_string())

    def apply_merges(
        mapped_tokens: pa.Array, exact_match_ids: np.ndarray
    ) -> pa.ListArray:
        ids = processor.encode(
            mapped_tokens.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        # A pre-token found in the vocabulary encodes to that token, even if no merge sequence produces it.
        for i in np.flatnonzero(exact_match_ids >= 0).tolist():
            ids[i] = exact_match_ids[i : i + 1]
        return build_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )

    def encode_pre_tokens(pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(pre_tokens)
        mapped_tokens = build_string_array(BYTE_ALPHABET_UTF8[data], 2 * offsets)
        exact_match_ids = (
            pc.index_in(mapped_tokens, vocabulary).fill_null(-1).to_numpy()
        )
        chunks = (
            slice(start, start + PRE_TOKENS_PER_CALL)
            for start in range(0, len(mapped_tokens) or 1, PRE_TOKENS_PER_CALL)
        )
        return pa.concat_arrays(
            [
                apply_merges(mapped_tokens[chunk], exact_match_ids[chunk])
                for chunk in chunks
            ]
        )

    return encode_pre_tokens


def _build_pre_tokenizer(
    pattern: str, unknown_char_class: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits texts into pre-tokens, treating ``unknown_char_class`` matches as symbols."""
    compiled = regex.compile(pattern)

    def split_text(text: str, masked_text: str) -> list[str]:
        if masked_text == text and not compiled.groups:
            return compiled.findall(text)
        return [text[slice(*match.span())] for match in compiled.finditer(masked_text)]

    def pre_tokenize(texts: pa.Array) -> pa.ListArray:
        masked_texts = pc.replace_substring_regex(
            texts, unknown_char_class, "\N{REPLACEMENT CHARACTER}"
        )
        pre_tokens = map(
            split_text,
            *(array.to_numpy(zero_copy_only=False) for array in (texts, masked_texts)),
        )
        return pa.array(pre_tokens, pa.list_(pa.string()))

    return pre_tokenize


def _unknown_character_class() -> str:
    """Return a character class of letters and numbers known to ``regex`` but too new for Arrow's Unicode tables.

    Arrow and tiktoken both use Unicode 16, so pre-tokenization must not depend on a later version.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    new_code_points = np.array(
        [
            0xFFFD,
            *map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_alnum(alnum_chars))
                ).to_pylist(),
            ),
        ]
    )
    runs = np.split(new_code_points, np.flatnonzero(np.diff(new_code_points) != 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"
