"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labelled documents.

Each text is normalised to undo obfuscation and matched against all terms in one pass. The weights of matches outside
exception phrases are summed and divided by the text length, and a sigmoid maps that density to a score.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from migration_lens.llm.batches import batched_udf, sanitize_text
from migration_lens.llm.lexicon import LexiconMatcher
from migration_lens.llm.training import Sigmoid

MATCHES_SCHEMA = "struct<weight: double, words: double>"
REJECT_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and its score calibration.

    Attributes:
        weights: maps words, phrases or stems ending in ``*`` to a weight of roughly 0 to 1.
        exceptions: words or phrases inside which matches are ignored.
        padding_words: smoothing term added to each word count, so one match in a short text is not extreme.
        scale: calibration sigmoid. By default, three matches of weight 1 per thousand words score 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    padding_words: int = 20
    scale: Sigmoid = Sigmoid(slope=4.0, intercept=-5.545)

    def matcher(self) -> Callable[[pa.Array], pa.StructArray]:
        """Build a function that returns each text's total match ``weight`` and its number of ``words``."""
        terms = sorted(self.weights, key=self.weights.get)
        automaton = LexiconMatcher(terms, self.exceptions)

        def match_text(text: str) -> tuple[float, int]:
            word_count, matches = automaton.find(text)
            # When several terms start at the same position, only the highest weight counts.
            return (
                sum(
                    self.weights[terms[term_id]]
                    for term_id in dict(sorted(matches)).values()
                ),
                word_count,
            )

        def match_batch(texts: pa.Array) -> pa.StructArray:
            columns = np.array(
                [match_text(text) for text in texts.to_pylist()], float
            ).T
            return pa.StructArray.from_arrays(list(columns), ["weight", "words"])

        return match_batch

    def density(self, total_weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return ``log1p`` of the match weight per thousand words."""
        return np.log1p(
            1000 * total_weights / np.maximum(1, word_counts + self.padding_words)
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the whole text in ``text_col`` is toxic. Null is treated as empty."""

        def build_scorer() -> Callable[[pa.Array], pa.Array]:
            match_batch = self.matcher()
            return lambda texts: pa.array(
                self.scale(self.density(*map(np.asarray, match_batch(texts).flatten())))
            )

        return batched_udf(build_scorer, "double", sanitize_text(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, without a shuffle.

    Null and empty texts score the same as any text with no matches, and identical texts get identical scores. Empty
    input gives empty output. Each task needs memory of about twenty times the size of its longest text.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    return docs.filter(model.score() < threshold)
