"""Learn a toxicity lexicon from document-level labels.

Words and word stems are counted per label. A term is selected if its association with toxic documents is
significant after correcting for the number of terms tested. Near-duplicates share a total sample weight of one
in all counts; otherwise the ordinary words of a heavily duplicated toxic text would also appear toxic.
"""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import bounded_slices, batched_udf
from migration_lens.llm.lexicon import STEM_WILDCARD, normalize_words
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.toxicity import MATCHES_SCHEMA, ToxicityModel
from migration_lens.llm.training import SampleLimits, Sigmoid, sample_labelled_texts
from migration_lens.llm.words import min_hashes
from migration_lens.operators.graph_blocks import Batches

STEM_LENGTHS = (4, 5, 6, 7)
# Cap term frequency, since repetition within one document adds little evidence.
MAX_COUNT_PER_DOCUMENT = 4
MIN_COUNT = MAX_COUNT_PER_DOCUMENT + 1
# Thresholds on the fraction of a word's occurrences that are in toxic documents.
MIN_TOXIC_SHARE, MAX_INNOCENT_SHARE = 0.5, 0.25
NUM_MINHASHES = 9
PADDING_CANDIDATES = (20, 50, 100, 200)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Learn terms, weights, exceptions and scale from the ``sample_labelled_texts`` sample within ``limits``.

    A term's weight is the fraction of its occurrences that are in toxic documents. Exceptions are words that
    start with a toxic stem but occur mostly in clean documents. Every term is tested, and all that pass are
    kept. Without examples of both labels, the lexicon is empty and nothing is classified as toxic.
    """
    with LowFootprintWorkspace(docs.sparkSession) as workspace:
        examples = sample_labelled_texts(
            workspace, docs, labels, label_col, limits
        ).select("text", "label")
        partial_counts = _with_sample_weights(workspace, examples).mapInArrow(
            _count_terms, "term string, toxic double, clean double"
        )
        # Round so that floating-point summation order cannot move a term across a threshold.
        sums = [F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean")]
        counts = workspace.hold(partial_counts.groupBy("term").agg(*sums))
        num_terms, toxic_total, clean_total = counts.agg(
            F.count_if(F.col("toxic") + F.col("clean") >= MIN_COUNT), *sums
        ).first()
        if not (num_terms and toxic_total and clean_total):
            return ToxicityModel({})

        weights = _select_terms(
            counts, toxic_total / (toxic_total + clean_total), math.log(1 + num_terms)
        )
        model = ToxicityModel(weights, _find_exception_words(counts, weights))
        return _calibrate_model(model, examples) if weights else model


def _with_sample_weights(
    workspace: LowFootprintWorkspace, examples: DataFrame
) -> DataFrame:
    """Add the sample weight ``vote``: the inverse of an example's same-label near-duplicate count, itself included.

    That count is estimated as the median bucket size across several MinHashes.
    """
    keyed = examples.withColumn("example", F.xxhash64("text"))
    signature = batched_udf(
        lambda: partial(min_hashes, count=NUM_MINHASHES), "array<bigint>", F.col("text")
    )
    # Materialize before exploding, or the array would be computed twice, in a second Python worker per core.
    signatures = workspace.hold(
        keyed.select("example", "label", signature.alias("hashes"))
    )
    hashes = signatures.select(
        "example", "label", F.posexplode("hashes").alias("place", "hash")
    )
    bucket_key = ["label", "place", "hash"]
    with_bucket_sizes = hashes.join(
        F.broadcast(hashes.groupBy(bucket_key).count()), bucket_key
    )
    sample_weights = with_bucket_sizes.groupBy("example").agg(
        (1 / F.median("count")).alias("vote")
    )
    return keyed.join(F.broadcast(sample_weights), "example").drop("example")


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            normalized_texts = [
                b" ".join(normalize_words(text))
                for text in batch["text"][rows].to_pylist()
            ]
            word_lists = pc.ascii_split_whitespace(
                pa.array(normalized_texts, pa.string())
            )
            words = word_lists.flatten().dictionary_encode()
            doc_indices = pc.list_parent_indices(word_lists).to_numpy()
            labels = batch["label"][rows].to_numpy()
            word_lengths = pc.utf8_length(words.dictionary).to_numpy()
            sample_weights = batch["vote"][rows].to_numpy()
            for stem_length in (None, *STEM_LENGTHS):
                term_strings = words.dictionary
                if stem_length:
                    term_strings = pc.binary_join_element_wise(
                        pc.utf8_slice_codeunits(term_strings, 0, stem_length),
                        STEM_WILDCARD,
                        "",
                    )
                terms = term_strings.dictionary_encode()
                is_long_enough = (word_lengths >= (stem_length or 1))[words.indices]
                term_ids = terms.indices.to_numpy().astype(np.int64)[words.indices]
                pair_keys, frequencies = np.unique(
                    (term_ids * len(labels) + doc_indices)[is_long_enough],
                    return_counts=True,
                )
                pair_terms, pair_docs = np.divmod(pair_keys, len(labels))
                counts_by_label = np.zeros((2, len(terms.dictionary)))
                np.add.at(
                    counts_by_label,
                    (labels[pair_docs], pair_terms),
                    sample_weights[pair_docs]
                    * np.minimum(frequencies, MAX_COUNT_PER_DOCUMENT),
                )
                counts = pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "toxic": counts_by_label[1],
                        "clean": counts_by_label[0],
                    }
                )
                yield counts.filter(counts_by_label.any(axis=0))


def _select_terms(
    counts: DataFrame, base_rate: float, min_log_likelihood_ratio: float
) -> dict[str, float]:
    """Return weights for the terms that are significantly associated with toxic documents.

    The test statistic is the log-likelihood ratio of the term's observed toxic rate against the base rate. A stem
    must pass without the counts of its most frequent longer term, or it would just be a less precise form of that term.
    """
    candidates = counts.filter(
        f"toxic >= {MIN_COUNT} AND toxic >= {MIN_TOXIC_SHARE} * (toxic + clean)"
    )
    stemmed = _explode_stems(candidates).filter("stem != term")
    longer_term_counts = stemmed.groupBy(F.col("stem").alias("term")).agg(
        F.max(F.struct("toxic", "clean")).alias("longer")
    )
    toxic, clean = (
        F.col(name) - F.coalesce(f"longer.{name}", F.lit(0))
        for name in ("toxic", "clean")
    )
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(F.try_divide(count, (toxic + clean) * rate))
        ).otherwise(0)
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_mostly_toxic = toxic > max(MIN_TOXIC_SHARE, base_rate) * (toxic + clean)
    selected = candidates.join(longer_term_counts, "term", "left").filter(
        is_mostly_toxic & (log_likelihood_ratio >= min_log_likelihood_ratio)
    )
    table = (
        selected.selectExpr("term", "toxic / (toxic + clean + 1) AS weight")
        .toArrow()
        .sort_by("term")
    )
    return dict(zip(table["term"].to_pylist(), table["weight"].to_pylist()))


def _find_exception_words(counts: DataFrame, weights: dict[str, float]) -> list[str]:
    # Use an Arrow table: a DataFrame built from a Python list would start another Python worker pool on every executor.
    stems = pa.table(
        {
            "stem": pa.array(
                [term for term in weights if term.endswith(STEM_WILDCARD)], pa.string()
            )
        }
    )
    clean_words = counts.filter(
        f"toxic <= {MAX_INNOCENT_SHARE} * (toxic + clean)"
    ).filter(~F.col("term").endswith(STEM_WILDCARD))
    false_positives = _explode_stems(clean_words).join(
        F.broadcast(counts.sparkSession.createDataFrame(stems)), "stem"
    )
    return sorted(false_positives.select("term").toArrow()["term"].unique().to_pylist())


def _explode_stems(terms: DataFrame) -> DataFrame:
    """Return one row for each ``stem`` that is a prefix of a term."""
    term_length = F.length(F.btrim("term", F.lit(STEM_WILDCARD)))
    stems = [
        F.when(
            term_length >= stem_length,
            F.concat(F.left("term", F.lit(stem_length)), F.lit(STEM_WILDCARD)),
        )
        for stem_length in STEM_LENGTHS
    ]
    return terms.withColumn("stem", F.explode(F.array_compact(F.array(*stems))))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Return the model with the padding and scale that give the lowest squared error against the labels."""
    matched = examples.select(
        batched_udf(model.matcher, MATCHES_SCHEMA, F.col("text")).alias("matches"),
        "label",
    )
    table = matched.select("matches.*", "label").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    match_weights, word_counts, labels = (column.to_numpy() for column in table.columns)
    models = []
    for padding in PADDING_CANDIDATES:
        padded_model = replace(model, padding_words=padding)
        models.append(
            replace(
                padded_model,
                scale=Sigmoid.fit(
                    padded_model.density(match_weights, word_counts), labels
                ),
            )
        )
    return min(
        models,
        key=lambda candidate: (
            (candidate.scale(candidate.density(match_weights, word_counts)) - labels)
            ** 2
        ).sum(),
    )
