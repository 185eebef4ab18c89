"""Main-text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. A linear scan finds the contiguous token span with the
largest sum, which is expanded to block boundaries and returned as the article.

Each token's score is scaled by the probability that its enclosing elements contain article text, estimated from
their names. Words in menus or reader comments therefore score too little to offset the tags before them. If the
span crosses such a boilerplate element, for example an advert between two paragraphs, that element is dropped.

Tag weights and per-name probabilities are learned from labelled pages. A page's own markup serves as its label if
it has exactly one ``<article>`` or, failing that, exactly one ``<main>``; to label a page manually, wrap its text
in one of these elements. The learned weights apply to all pages, including those without these elements.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import batched_udf, sanitize_text
from migration_lens.llm.html_names import PageOutline, prior_content_probability
from migration_lens.llm.html_tokens import (
    CONTENT_TAGS,
    LINK_WORD,
    WORD,
    Element,
    Page,
    tokenize,
)
from migration_lens.llm.training import SampleLimits, sample_by_hash, limit_sample_bytes
from migration_lens.scratch import Workspace

# Word weights are fixed and set the scale for tag weights.
WORD_WEIGHTS = {WORD: 1.0, LINK_WORD: 0.25}
MAX_TAG_WEIGHT = -1e-4
LAYOUT_TAGS = frozenset({"html", "head", "body", "div", "section", "center"})
# Elements below this probability are boilerplate: their total score is capped at it, and their own tags cost 1 each.
LOW_CONTENT_PROBABILITY = 0.05
# Tags inside an ``<article>`` format the text rather than delimit it, so their weight is discounted by this factor.
IN_ARTICLE_PROBABILITY = 0.02
MIN_ELEMENTS = 5
EPOCHS = 8
# To enforce a margin in training, word scores are multiplied by this outside the article and divided by it inside.
MARGIN = 1.5

# A tokenized page without its text, and the token span from the first to the last word of its article.
Example = tuple[Page, slice]


@dataclass(frozen=True)
class TokenWeights:
    """Token weights and per-name content probabilities (``chances``). Anything unseen in training uses a prior."""

    learned: Mapping[str, float] = field(default_factory=dict)
    chances: Mapping[str, float] = field(default_factory=dict)

    def of(self, feature: str) -> float:
        if weight := self.learned.get(feature) or WORD_WEIGHTS.get(feature):
            return weight
        tag_name = feature.strip("</>")
        if tag_name in CONTENT_TAGS:
            return -20.0
        if tag_name in LAYOUT_TAGS or feature.endswith("/>"):
            return -2.0
        return -0.5 if tag_name == "a" else -0.05

    def context(self, page: Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's weight multiplier, additional penalty and boilerplate flag."""
        outline = PageOutline(page)
        cumulative_counts = np.append(0, np.cumsum(page.counts))
        scales = [1.0]
        penalties = np.zeros(len(page.features))
        for index, element in enumerate(page.elements[1:], 1):
            probability = min(
                min(
                    prior_content_probability(name, element.in_article),
                    self.chances.get(name, 1),
                )
                for name in element.names
            )
            scale = scales[element.parent]
            if (
                LOW_CONTENT_PROBABILITY <= scale > probability
                and not outline.wraps_content(index)
            ):
                scale = probability
                if probability < LOW_CONTENT_PROBABILITY:
                    scale = LOW_CONTENT_PROBABILITY / (
                        cumulative_counts[element.end]
                        - cumulative_counts[element.start]
                    )
                    penalties[[element.start, element.end - 1]] = (
                        IN_ARTICLE_PROBABILITY if element.in_article else 1
                    )
            scales.append(scale)
        scale = np.array(scales)[page.owners]
        return (
            scale * page.counts * np.where(page.arranging, IN_ARTICLE_PROBABILITY, 1),
            penalties,
            scale < LOW_CONTENT_PROBABILITY,
        )

    def main_text(self, html: str) -> str:
        page = tokenize(html)
        multipliers, penalties, is_boilerplate = self.context(page)
        scores = (
            np.array([self.of(feature) for feature in page.features]) * multipliers
            - penalties
        )
        start, end = best_run(scores)
        content_indices = start + np.flatnonzero(
            (scores[start:end] > 0) & ~is_boilerplate[start:end]
        )
        if not len(content_indices):
            return ""
        block_start = bisect_left(page.blocks, page.blocks[content_indices[0]])
        block_end = bisect_right(page.blocks, page.blocks[content_indices[-1]])
        for index in block_start + np.flatnonzero(
            is_boilerplate[block_start:block_end]
        ):
            if page.features[index] in WORD_WEIGHTS:
                page.texts[index] = ""
        return " ".join(
            "".join(page.texts[min(start, block_start) : max(end, block_end)]).split()
        )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Extract the article from each complete ``html`` page into ``text``, replacing any column of that name.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined by a space.
    A null, empty or boilerplate-only page gives an empty string. Ties between regions go to the first. Rows,
    including duplicates, are processed independently with no shuffle, and empty input gives empty output. A
    task needs memory for up to roughly fifty times its longest page.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(weights.main_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", batched_udf(lambda: extract_batch, "string", sanitize_text("html"))
    )


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """Return the start and end of the first, shortest maximum-sum subarray, which is empty if no sum is positive."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return end - int(np.argmin(prefix_sums[end::-1])), end


def fit_token_weights(
    pages: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=64 << 20),
) -> TokenWeights:
    """Fit token weights on a sample of the labelled pages in ``pages``, capped by ``limits``."""

    def tokenize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(_tokenize_to_json, batch.to_pylist()), pa.string())

    labelled = pages.select(sanitize_text("html").alias("html")).filter(
        F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    with Workspace(pages.sparkSession) as workspace:
        hashes = workspace.hold(
            labelled.select(F.xxhash64("html").alias("hash")).distinct()
        )
        sampled_hashes = F.broadcast(sample_by_hash(hashes, "hash", limits.rows))
        sample = workspace.hold(
            labelled.join(
                sampled_hashes, F.xxhash64("html") == F.col("hash")
            ).distinct()
        )
        example_col = batched_udf(
            lambda: tokenize_batch, "string", F.col("html")
        ).alias("example")
        rows = (
            limit_sample_bytes(sample, "html", limits.text_bytes)
            .select("rank", example_col)
            .toArrow()
            .sort_by("rank")
        )
    examples = list(filter(None, map(_parse_example, rows["example"].to_pylist())))
    return _fit_tag_weights(
        TokenWeights(chances=_estimate_content_probabilities(examples)), examples
    )


def _tokenize_to_json(html: str) -> str:
    page = tokenize(html)
    # The weights must generalise to pages without an article element, so disable the in-article discount here.
    return json.dumps(
        replace(page, texts=[], blocks=[], arranging=[0] * len(page.features)),
        default=vars,
    )


def _parse_example(tokens: str) -> Example | None:
    """Parse a JSON-serialised page into a training example, or return None if it has no labelled article."""
    page = Page(**json.loads(tokens))
    page.elements = [Element(**fields) for fields in page.elements]
    label_range = next(
        (
            ranges[0]
            for name in sorted(CONTENT_TAGS)
            if len(ranges := page.declared.get(name, ())) == 1
        ),
        (0, 0),
    )
    word_indices = [
        index
        for index in range(*label_range)
        if page.features[index] in WORD_WEIGHTS and page.counts[index]
    ]
    return (
        (page, slice(word_indices[0], word_indices[-1] + 1)) if word_indices else None
    )


def _estimate_content_probabilities(examples: Sequence[Example]) -> dict[str, float]:
    """For each name with enough support, return the smoothed fraction of its elements that overlap the article."""
    total_counts = Counter()
    article_counts = Counter()
    for page, article in examples:
        for element in page.elements:
            total_counts.update(element.names)
            article_counts.update(
                element.names
                if element.start < article.stop and article.start < element.end
                else ()
            )
    return {
        name: (article_counts[name] + 1) / (count + 1)
        for name, count in total_counts.items()
        if count >= MIN_ELEMENTS
    }


def _fit_tag_weights(prior: TokenWeights, examples: Sequence[Example]) -> TokenWeights:
    """Initialise each tag weight to the log of its in-article fraction, then apply passive-aggressive updates."""
    features = sorted({feature for page, _ in examples for feature in page.features})
    feature_ids = {feature: index for index, feature in enumerate(features)}
    encoded_examples = [
        (
            np.array([feature_ids[feature] for feature in page.features]),
            *prior.context(page)[:2],
            target_span,
        )
        for page, target_span in examples
    ]
    total_counts, article_counts = np.zeros((2, len(features)))
    for tokens, multipliers, _, target_span in encoded_examples:
        np.add.at(total_counts, tokens, multipliers)
        np.add.at(article_counts, tokens[target_span], multipliers[target_span])

    prior_weights = np.array([prior.of(feature) for feature in features])
    is_tag = prior_weights < 0
    weights = np.where(
        is_tag,
        np.minimum(
            np.log((article_counts + np.exp(prior_weights)) / (total_counts + 1)),
            MAX_TAG_WEIGHT,
        ),
        prior_weights,
    )
    for _ in range(EPOCHS):
        if not sum(
            _passive_aggressive_update(weights, is_tag, *example)
            for example in encoded_examples
        ):
            break
    return replace(prior, learned=dict(zip(features, weights.tolist())))


def _passive_aggressive_update(
    weights: np.ndarray,
    is_tag: np.ndarray,
    tokens: np.ndarray,
    multipliers: np.ndarray,
    penalties: np.ndarray,
    target_span: slice,
) -> bool:
    """Minimally adjust tag weights in place so the target span outscores the prediction. Return True if updated."""
    margin_factors = np.full(len(tokens), MARGIN)
    margin_factors[target_span] = 1 / MARGIN
    scores = (
        weights[tokens] * multipliers * np.where(is_tag[tokens], 1, margin_factors)
        - penalties
    )
    predicted_span = slice(*best_run(scores))
    target_counts, predicted_counts = (
        np.bincount(tokens[span], multipliers[span], len(weights))
        for span in (target_span, predicted_span)
    )
    direction = target_counts - predicted_counts
    direction *= (
        is_tag
        & (np.abs(direction) >= LOW_CONTENT_PROBABILITY)
        & ((direction < 0) | (weights < MAX_TAG_WEIGHT))
    )
    if not direction.any():
        return False
    # Tags that are common inside articles have small weights, so they receive proportionally smaller updates.
    step = direction * np.abs(weights)
    weights += (
        step
        * (scores[predicted_span].sum() - scores[target_span].sum() + 0.1)
        / (step @ direction)
    )
    weights[is_tag] = np.minimum(weights[is_tag], MAX_TAG_WEIGHT)
    return True
