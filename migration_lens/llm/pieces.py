"""SentencePiece encoding and decoding of full texts, matching the output of the sentencepiece library."""

import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    batched_udf,
    sanitize_text,
)
from migration_lens.llm.chunks import ChunkEncoder
from migration_lens.llm.piece_transducer import (
    SPACE_MARKER,
    Piece,
    PieceTransducer,
    compile_model,
    read_model,
)
from migration_lens.llm.words import SPACE

UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    output: str = "piece_ids",
    verified: str | None = None,
) -> DataFrame:
    """Add a column with each text's piece ids, computed as the shortest path through the model's transducer.

    An empty text yields an empty array and a null text yields null. If ``verified`` is set, a boolean column
    of that name reports whether the ids decode back to the text. Existing columns with the output names are
    replaced. Rows are processed independently without a shuffle, and empty input yields empty output. Ties
    between paths go to the one with the longer last piece. Task memory is about 20x the longest text.
    ``model_path`` is read on the driver.
    """
    transducer_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(compile_model(read_model(model_path)))
    )
    decoder = build_decoder(model_path) if verified else None

    def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = build_text_encoder(PieceTransducer(**transducer_broadcast.value))

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            round_trip_ok = (
                pc.equal(decoder(ids), texts)
                if decoder
                else pa.nulls(len(texts), pa.bool_())
            )
            return pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "restored"])

        return encode_batch

    result = batched_udf(
        make_batch_encoder,
        "struct<ids: array<int>, restored: boolean>",
        sanitize_text(text),
    )
    new_columns = {output: F.when(F.col(text).isNotNull(), result["ids"])}
    return docs.withColumns(
        {**new_columns, verified: result["restored"]} if verified else new_columns
    )


def decode(
    docs: DataFrame, model_path: str, ids: str = "piece_ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with the text decoded from each list of ids, equivalent to inverting the transducer.

    This restores the original text, except that U+2581 becomes a space and some models remove extra spaces.
    Control ids decode to an empty string, null or out-of-range ids decode to the model's unknown token, and each
    invalid UTF-8 byte becomes U+FFFD. A null list yields null. An existing ``output`` column is replaced.
    """
    decoder = build_decoder(model_path)
    texts = batched_udf(
        lambda: decoder, "string", F.coalesce(ids, F.array().cast("array<int>"))
    )
    return docs.withColumn(output, F.when(F.col(ids).isNotNull(), texts))


def build_text_encoder(
    transducer: PieceTransducer,
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a word-by-word encoder. This is exact, as every path returns to the lexicon's start state between words."""

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        is_word_start = data == SPACE
        is_word_start[1:] &= data[:-1] != SPACE
        return is_word_start

    def encode_words(words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids = array("i")
        offsets = [0]
        for path in transducer.shortest_paths(
            words.take(order).to_numpy(zero_copy_only=False)
        ):
            ids.fromlist(path)
            offsets.append(len(ids))
        return build_list_array(np.asarray(ids, np.int32), np.asarray(offsets)).take(
            np.argsort(order)
        )

    chunk_encoder = ChunkEncoder(find_word_starts, encode_words)
    return lambda texts: chunk_encoder(transducer.normalise(texts))


def build_decoder(model_path: str) -> "Speller":
    model = read_model(model_path)
    removes_extra_spaces = model.normalizer_spec.remove_extra_whitespaces
    leading_marker = (
        SPACE_MARKER
        if model.normalizer_spec.add_dummy_prefix or removes_extra_spaces
        else ""
    )

    def decode_piece(piece: Piece, prefix: str) -> bytes:
        if piece.type == Piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        if piece.type == Piece.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
        text = "" if piece.type == Piece.CONTROL else piece.piece
        return text.removeprefix(prefix).replace(SPACE_MARKER, " ").encode()

    regular_bytes, leading_bytes = (
        [decode_piece(piece, prefix) for piece in model.pieces]
        for prefix in ("", leading_marker)
    )
    starts_text = np.array(
        [
            bool(text)
            for text in (leading_bytes if removes_extra_spaces else regular_bytes)
        ]
    )
    return Speller(
        pa.array(regular_bytes + leading_bytes, pa.binary()),
        starts_text,
        model.trainer_spec.unk_id,
    )


@dataclass(frozen=True)
class Speller:
    """Decodes lists of piece ids to strings.

    Attributes:
        spellings: the decoded bytes of every id, followed by the variants used at the start of a text.
        opens_text: whether each id starts the text, so that subsequent ids use their regular bytes.
    """

    spellings: pa.Array
    opens_text: np.ndarray
    unknown_id: int

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        vocab_size = len(self.opens_text)
        ids = lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id).astype(
            np.int32
        )
        start_candidates = np.append(np.flatnonzero(self.opens_text[ids]), len(ids))
        prefix_ends = np.minimum(
            start_candidates[np.searchsorted(start_candidates, offsets[:-1])] + 1,
            offsets[1:],
        )
        for prefix_slice in map(slice, offsets.tolist(), prefix_ends.tolist()):
            ids[prefix_slice] += vocab_size
        decoded_bytes = pc.binary_join(
            build_list_array(self.spellings.take(ids), offsets), b""
        )
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                data.decode(errors="surrogateescape")
                for data in decoded_bytes.to_pylist()
            )
            return pa.array(
                [UNDECODED_BYTE_PATTERN.sub("�", text) for text in texts], pa.string()
            )
