"""Document quality classifier: an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between high- and low-quality documents. A linear
model with hinge loss is fitted to these features by dual coordinate descent (Hsieh et al., 2008) on a
bounded sample. The ratio and weight are then multiplied into one coefficient per n-gram, so scoring is a single scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import build_list_array, batched_udf, sanitize_text
from migration_lens.llm.ngram_features import FEATURE_HASH_BITS, ngram_indicators
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.training import SampleLimits, Sigmoid, sample_labelled_texts

NUM_FEATURES = 1 << FEATURE_HASH_BITS
CALIBRATION_FOLDS = 3

FeatureRows = list[np.ndarray]


@dataclass(frozen=True)
class SvmSettings:
    """Training hyperparameters.

    Attributes:
        cost: the SVM ``C`` parameter, which weights the hinge loss against L2 regularisation.
        smoothing: the class-neutral pseudo-count added to each n-gram's counts.
        min_documents: the minimum document frequency for an n-gram to get a weight.
        tolerance, max_epochs: training stops when the range of projected gradients is within ``tolerance``,
            or after ``max_epochs`` passes.
    """

    cost: float = 0.1
    smoothing: float = 10.0
    min_documents: int = 2
    tolerance: float = 0.05
    max_epochs: int = 30


@dataclass(frozen=True)
class QualityModel:
    """A sparse linear model: non-zero n-gram features, their weights, a bias and a sigmoid to calibrate the margin."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    scale: Sigmoid

    def dense_weights(self) -> np.ndarray:
        dense = np.zeros(NUM_FEATURES, np.float32)
        dense[self.features] = self.weights
        return dense


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is high quality.

    Null and empty texts have no n-grams and are scored on the bias alone. Scoring is deterministic and needs
    no shuffle. Empty input yields empty output. Task memory is about 40x the longest text.
    """

    def make_batch_scorer():
        weights = model.dense_weights()

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, features = ngram_indicators(texts)
            return pa.array(
                model.scale(
                    np.bincount(text_indices, weights[features], len(texts))
                    + model.bias
                )
            )

        return score_batch

    return docs.withColumn(
        "score", batched_udf(make_batch_scorer, "double", sanitize_text("text"))
    )


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = SampleLimits(rows=20_000, text_bytes=64 << 20),
    settings: SvmSettings = SvmSettings(),
) -> QualityModel:
    """Fit the model to the examples that ``sample_labelled_texts`` selects within ``limits``.

    The sigmoid is calibrated on out-of-fold margins. Unless both classes are present, every text scores
    the smoothed fraction of positive examples, which is 0.5 when there are no examples.
    """

    def extract_features(texts: pa.Array) -> pa.ListArray:
        text_indices, features = ngram_indicators(texts)
        return build_list_array(
            features, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    with LowFootprintWorkspace(docs.sparkSession) as workspace:
        features = batched_udf(
            lambda: extract_features, "array<int>", F.col("text")
        ).alias("features")
        examples = (
            sample_labelled_texts(workspace, docs, labels, label, limits)
            .select("rank", "label", features)
            .toArrow()
        )
    order = np.argsort(examples["rank"].to_numpy(), kind="stable")
    unsorted_rows = [row.values.to_numpy() for row in examples["features"]]
    rows = [unsorted_rows[index] for index in order]
    classes = examples["label"].to_numpy()[order]

    margins = np.zeros(len(rows))
    folds = np.argsort(np.argsort(classes, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_indices, validation_indices = np.flatnonzero(
            folds != fold
        ), np.flatnonzero(folds == fold)
        weights, bias = fit_nbsvm(
            [rows[index] for index in train_indices], classes[train_indices], settings
        )
        margins[validation_indices] = [
            weights[rows[index]].sum() + bias for index in validation_indices
        ]
    weights, bias = fit_nbsvm(rows, classes, settings)
    nonzero_features = np.flatnonzero(weights).astype(np.int32)
    return QualityModel(
        nonzero_features, weights[nonzero_features], bias, Sigmoid.fit(margins, classes)
    )


def fit_nbsvm(
    rows: FeatureRows, classes: np.ndarray, settings: SvmSettings
) -> tuple[np.ndarray, float]:
    """Fit an NBSVM to rows of distinct feature indices and return the per-feature coefficients and the bias."""
    coefficients = np.zeros(NUM_FEATURES, np.float32)
    if len(np.unique(classes)) < 2:
        return coefficients, 0.0
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for row, label in zip(rows, classes):
        counts[label][row] += 1
    selected_features = np.flatnonzero(
        counts.sum(axis=0, dtype=np.int32) >= settings.min_documents
    )
    index_map = np.full(NUM_FEATURES, -1, np.int32)
    index_map[selected_features] = np.arange(len(selected_features))
    reindexed_rows = [
        indices[indices >= 0] for indices in (index_map[row] for row in rows)
    ]

    ratios = log_count_ratios(
        counts[:, selected_features], np.bincount(classes), settings.smoothing
    )
    weights, bias = dual_coordinate_descent(
        reindexed_rows, ratios, 2 * classes - 1, settings
    )
    coefficients[selected_features] = weights * ratios
    return coefficients, bias


def log_count_ratios(
    counts: np.ndarray, class_sizes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 to that in class 0."""
    negative_freq, positive_freq = (
        counts / class_sizes[:, None] + smoothing / class_sizes.sum()
    )
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    rows: FeatureRows, values: np.ndarray, signs: np.ndarray, settings: SvmSettings
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Example ``n`` equals ``values`` at indices ``rows[n]`` and zero elsewhere; the bias is the weight of a
    constant feature of 1. Each step solves for one example's dual variable exactly.
    """
    weights = np.zeros(len(values))
    bias = 0.0
    duals = [0.0] * len(rows)
    squared_norms = [1 + float(values[row] @ values[row]) for row in rows]
    signs = signs.tolist()
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        min_gradient = max_gradient = 0.0
        for index in rng.permutation(len(rows)).tolist():
            row, sign, dual = rows[index], signs[index], duals[index]
            example = values.take(row)
            gradient = sign * (float(weights.take(row) @ example) + bias) - 1
            duals[index] = min(
                max(dual - gradient / squared_norms[index], 0.0), settings.cost
            )
            if step := sign * (duals[index] - dual):
                weights[row] += step * example
                bias += step
                min_gradient = min(min_gradient, gradient)
                max_gradient = max(max_gradient, gradient)
        if max_gradient - min_gradient <= settings.tolerance:
            break
    return weights, bias
