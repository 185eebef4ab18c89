"""A SentencePiece model as a weighted finite-state transducer from text to piece ids.

The model is a cascade of three transducers:

1. The *normaliser* is deterministic, so composing a text with it is a plain string rewrite.
2. The *lexicon* is a trie that consumes a piece, emits its id and returns to the start state. An
   out-of-vocabulary character takes a fallback arc, which emits the ids of its UTF-8 bytes.
3. The *merge filter*, for BPE models, uses the previous piece as its state and has arcs only to pieces
   that BPE would leave intact next to it. A piece sequence is the BPE tokenization if and only if every
   adjacent pair passes this test (Berglund and van der Merwe, "Formalizing BPE Tokenization").

Weights are in the tropical semiring: they are summed along a path, and the minimum-weight path is chosen.
A unigram piece's weight is its negative log probability. A BPE piece has weight one, and the filter leaves
exactly one path with finite weight.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from migration_lens.errors import InputError

Piece = ModelProto.SentencePiece
# SentencePiece's escape character for a space. The transducer uses a plain space internally.
SPACE_MARKER = "▁"
MAX_CACHED_ARCS = 500_000
NO_PIECE = -1


def read_model(path: str) -> ModelProto:
    """Parse a model file, raising ``InputError`` if the transducer cannot reproduce the model exactly."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    vocab = {piece.piece for piece in model.pieces if piece.type == Piece.NORMAL}
    requirements = {
        "BPE or unigram pieces": trainer.model_type
        in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "byte fallback": trainer.byte_fallback,
        "no character map": not (
            normaliser.precompiled_charsmap
            or model.denormalizer_spec.precompiled_charsmap
        ),
        "no user-defined or unused pieces": all(
            piece.type not in (Piece.USER_DEFINED, Piece.UNUSED)
            for piece in model.pieces
        ),
        "spaces marked at the start of pieces only": normaliser.escape_whitespaces
        and not any(
            SPACE_MARKER in piece_text.lstrip(SPACE_MARKER) for piece_text in vocab
        ),
        "a piece for each character of its pieces": vocab.issuperset("".join(vocab)),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise InputError(f"{path} is not supported; a model needs {', '.join(unmet)}")
    return model


def compile_model(model: ModelProto) -> "PieceTransducer":
    pieces = {
        piece_id: (piece.piece.replace(SPACE_MARKER, " "), -piece.score)
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == Piece.NORMAL
    }
    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    root = {}
    for piece_id, (text, cost) in sorted(
        pieces.items(), key=lambda entry: len(entry[1][0])
    ):
        state = root
        for character in reversed(text[1:]):
            state = state.setdefault(character, ({}, NO_PIECE, math.inf))[0]
        state[text[0]] = ({}, piece_id, 1.0 if is_bpe else cost)
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    return PieceTransducer(
        squeezes_spaces=model.normalizer_spec.remove_extra_whitespaces,
        leading_space=model.normalizer_spec.add_dummy_prefix,
        lexicon=root,
        byte_ids=[piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        spellings={piece_id: text for piece_id, (text, _) in pieces.items()},
        merge_ranks=dict(pieces.values()) if is_bpe else {},
    )


@dataclass
class PieceTransducer:
    """The compiled cascade. The merge filter is too large to materialise, so its arcs are computed lazily.

    The trie stores pieces in reverse. Each ``lexicon`` state maps a character to the next state, plus the
    id and weight of the piece that starts at that character, if any.
    """

    squeezes_spaces: bool
    leading_space: bool
    lexicon: dict[str, tuple]
    byte_ids: list[int]
    spellings: dict[int, str]
    merge_ranks: dict[str, float]
    filter_arcs: dict[int, bool] = field(default_factory=dict)
    histories: dict[int, list[tuple[float, str, str]]] = field(default_factory=dict)

    def normalise(self, texts: pa.Array) -> pa.Array:
        if self.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARKER)
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def shortest_paths(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids on the shortest path through each normalised text composed with the cascade.

        The composition is acyclic, so states are computed left to right from their incoming arcs (Viterbi).
        One state per position is enough, since the filter lets only one path reach each position. States
        for the prefix shared with the previous text are reused.
        """
        lexicon, arcs = self.lexicon, self.filter_arcs
        costs = [0.0]
        last_pieces = [NO_PIECE]
        previous_text = ""
        for text in texts:
            prefix_length = 0
            for char, previous_char in zip(text, previous_text):
                if char != previous_char:
                    break
                prefix_length += 1
            del costs[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            for position in range(prefix_length, len(text)):
                best_cost = math.inf
                best_piece = NO_PIECE
                state = lexicon
                start = position
                while start >= 0 and (arc := state.get(text[start])):
                    state, piece, weight = arc
                    if piece != NO_PIECE and costs[start] + weight <= best_cost:
                        allowed = arcs.get(last_pieces[start] << 32 | piece)
                        if allowed or (
                            allowed is None
                            and self._add_filter_arc(last_pieces[start], piece)
                        ):
                            best_cost = costs[start] + weight
                            best_piece = piece
                    start -= 1
                # If no piece ends here, every path takes the byte fallback arc, so it needs no weight.
                costs.append(costs[position] if best_piece == NO_PIECE else best_cost)
                last_pieces.append(best_piece)
            previous_text = text
            yield self._output(text, last_pieces)

    def _output(self, text: str, last_pieces: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if (piece := last_pieces[end]) == NO_PIECE:
                end -= 1
                ids += [self.byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                end -= len(self.spellings[piece])
                ids.append(piece)
        ids.reverse()
        return ids

    def _add_filter_arc(self, previous: int, piece: int) -> bool:
        if len(self.filter_arcs) >= MAX_CACHED_ARCS:
            self.filter_arcs.clear()
        allowed = self.filter_arcs[previous << 32 | piece] = (
            not self.merge_ranks or self._survives(previous, piece)
        )
        return allowed

    def _survives(self, previous: int, piece: int) -> bool:
        """Return whether running BPE on the concatenation of two pieces yields the same two pieces.

        Replays both merge histories interleaved by rank, checking for a higher-priority merge across the boundary.
        """
        right_history = self._history(piece)
        if right_history[-1][1] != self.spellings[piece]:
            return False
        if previous == NO_PIECE:
            return True
        left_history = self._history(previous)
        left_index = 0
        right_index = 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left_history[left_index],
                right_history[right_index],
            )
            boundary_rank = self.merge_ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return the rank of each merge that builds a piece, with the first and last symbol before that merge."""
        if piece not in self.histories:
            symbols, steps = list(self.spellings[piece]), []
            while not steps or steps[-1][0] < math.inf:
                ranks = [
                    self.merge_ranks.get(left + right, math.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                best_rank = min(ranks, default=math.inf)
                steps.append((best_rank, symbols[0], symbols[-1]))
                if best_rank < math.inf:
                    index = ranks.index(best_rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.histories[piece] = steps
        return self.histories[piece]
