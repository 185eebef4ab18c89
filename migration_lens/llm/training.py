"""Shared training utilities: size-limited sampling and probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import sanitize_text
from migration_lens.scratch import Workspace

MAX_NEWTON_ITERATIONS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample: at most ``rows`` untruncated texts and ``text_bytes`` bytes in total."""

    rows: int = 30_000
    text_bytes: int = 128 << 20


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``key``, added as ``rank`` and sorted by it.

    Only the hash range containing the sample is sorted, regardless of the row and partition counts.
    """
    fraction = (1.2 * max_rows + 100) / max(1, df.count())
    ranked = df.withColumn("rank", F.shiftrightunsigned(F.xxhash64(key), 1))
    return (
        ranked.filter(F.col("rank") <= fraction * 2.0**63)
        .orderBy("rank")
        .limit(max_rows)
    )


def limit_sample_bytes(sample: DataFrame, text_col: str, max_bytes: int) -> DataFrame:
    """Keep the lowest-ranked rows of a materialised ``sample_by_hash`` result, up to ``max_bytes`` of text."""
    eligible = sample.filter(F.octet_length(text_col) <= max_bytes)
    sizes = (
        eligible.select("rank", F.octet_length(text_col).alias("bytes"))
        .toArrow()
        .sort_by("rank")
    )
    excess_ranks = sizes["rank"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return (
        eligible.filter(F.col("rank") < int(excess_ranks[0]))
        if len(excess_ranks)
        else eligible
    )


def sample_labelled_texts(
    workspace: Workspace,
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
) -> DataFrame:
    """Sample distinct ``(text, label)`` rows, within ``limits``, from documents whose doc_id is labelled 0 or 1.

    Null labels and labels for unknown documents are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    doc_labels = workspace.hold(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = F.broadcast(sample_by_hash(doc_labels, "doc_id", limits.rows))
    by_text = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
    )
    sample = workspace.hold(
        by_text.agg(F.max("label").alias("label"), F.min("rank").alias("rank"))
    )
    return limit_sample_bytes(sample, "text", limits.text_bytes)


@dataclass(frozen=True)
class Sigmoid:
    """Maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * scores + self.intercept) / 2)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, features @ weights) - targets * (features @ weights)
            ).sum()

        weights = np.array([0, np.log((n_positive + 1) / (n_negative + 1))])
        for _ in range(MAX_NEWTON_ITERATIONS):
            probs = cls(*weights)(scores)
            hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (targets - probs))
            while np.abs(step).max() > 1e-9 and loss(weights + step) >= loss(weights):
                step /= 2
            if np.abs(step).max() <= 1e-9:
                break
            weights += step
        return cls(*weights.tolist())
