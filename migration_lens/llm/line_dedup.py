"""Remove boilerplate lines shared by many sites, such as cookie notices and licence footers.

A line's *site count* is the number of distinct sites that contain it, regardless of how often. It is estimated
with one HyperLogLog sketch per line. Sketches are merged before the shuffle, so a line that appears in every
document costs one small row per task. Only lines whose estimate is near the threshold are counted exactly.

Every line of a widely syndicated article is also shared, and removing them all would erase the article. A
document that consists mostly of shared lines is therefore treated as a *copy*, and each line is kept in the most
complete copy that contains it. The most complete copy stays intact, and no shared line is kept in two documents.

Lines are split on line feeds, trimmed of surrounding whitespace and compared by a 128-bit hash.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.llm.batches import batched_udf, sanitize_text
from migration_lens.llm.storage import LowFootprintWorkspace
from migration_lens.llm.words import min_hashes
from migration_lens.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join

LINE_KEY = ("line_high", "line_low")
DOCUMENT_KEY = ("document_high", "document_low")
# Number of standard errors an estimate must be from the threshold to skip the exact count.
STANDARD_ERRORS = 6
# Two documents are similar if at least AGREEING_HASHES of their SIGNATURE_HASHES MinHashes match.
AGREEING_HASHES, SIGNATURE_HASHES = 24, 32


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for boilerplate detection.

    Attributes:
        min_sites: the minimum site count for a line to be shared, regardless of length. Blank lines are never shared.
        sketch_bits: log2 of the number of registers in a HyperLogLog sketch.
        copy_share: a document is a copy if shared lines make up more than this fraction of its line bytes.
            At 1, no document is a copy and shared lines are removed everywhere.
        spare_near_copies: if most documents containing a line are near-duplicates, they all keep it. Use this
            before near-duplicate removal, which would not recognise the fragments otherwise left of them.
    """

    min_sites: int = 4
    sketch_bits: int = 12
    copy_share: float = 0.5
    spare_near_copies: bool = False

    @property
    def doubt(self) -> float:
        """The error margin around ``min_sites`` within which an estimate may be on the wrong side of the threshold."""
        return 1 + STANDARD_ERRORS * self.min_sites * 1.04 / math.sqrt(
            2**self.sketch_bits
        )


def remove_boilerplate(
    docs: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    site_col: str = "source",
) -> DataFrame:
    """Return all rows of ``docs`` with shared lines removed from ``text`` and counted in ``n_removed``.

    The remaining lines keep their order and exact bytes. A text loses all its lines and becomes empty only if
    they are kept in other documents. Ties between copies with equal shared bytes go to the lowest doc_id, nulls
    last. Null and empty texts are unchanged, and a null site counts as one site. Duplicate rows do not increase
    a site count and all get the same result. An existing ``n_removed`` column is replaced; all others pass through.
    Empty input gives empty output. A task needs memory for a few times the size of its longest text.
    """
    workspace = LowFootprintWorkspace(docs.sparkSession)
    lines = workspace.hold(_explode_lines(docs, site_col))
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("site", config.sketch_bits)
    ).alias("estimate")
    site_estimates = workspace.hold(
        lines.groupBy(*LINE_KEY)
        .agg(estimate)
        .filter(F.col("estimate") >= config.min_sites - config.doubt)
    )
    shared_by_doc = workspace.hold(
        _aggregate_by_document(
            lookup_join(
                lines, _find_shared_lines(lines, site_estimates, config), LINE_KEY
            )
        )
    )
    workspace.free(lines, site_estimates)
    positions = _find_positions_to_remove(shared_by_doc, config)
    if config.spare_near_copies:
        with_exemptions = positions.join(
            _find_near_duplicate_exemptions(workspace, docs, shared_by_doc),
            list(DOCUMENT_KEY),
            "left",
        )
        non_exempt = with_exemptions.selectExpr(
            *DOCUMENT_KEY, "coalesce(array_except(removed, spared), removed) AS removed"
        )
        positions = non_exempt.filter("size(removed) > 0")
    positions = workspace.hold(positions)
    workspace.free(shared_by_doc)

    keyed = docs.select(F.struct("*").alias("row"), *_document_key())
    candidate_docs = lookup_join(
        bloom_semi_join(keyed, positions, DOCUMENT_KEY), positions, DOCUMENT_KEY, "left"
    )
    with_positions = candidate_docs.unionByName(
        bloom_anti_join(keyed, positions, DOCUMENT_KEY), allowMissingColumns=True
    )
    cleaned_text = F.array_join(_drop_lines_at("removed"), "\n")
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
                cleaned_text
            ),
        )
        .withField(
            "n_removed", F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint")
        )
    )
    return with_positions.select(row.alias("row")).select("row.*")


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the hash, position and byte size of each non-blank line, with its document's total line bytes."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    with_lines = docs.select(
        *_document_key(),
        "doc_id",
        F.xxhash64(site_col).alias("site"),
        trimmed.alias("lines"),
    )
    with_total_bytes = with_lines.withColumn(
        "all_bytes", F.octet_length(F.array_join("lines", ""))
    )
    lines = with_total_bytes.select(
        "*", F.posexplode_outer("lines").alias("position", "line")
    ).filter("line != ''")
    line_columns = *_wide_hash(LINE_KEY, F.col("line")), F.octet_length("line").alias(
        "bytes"
    )
    return lines.select(
        *DOCUMENT_KEY, "doc_id", "site", "all_bytes", "position", *line_columns
    )


def _find_shared_lines(
    lines: DataFrame, site_estimates: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return the lines whose estimate is well above the threshold, plus borderline lines confirmed by an exact count."""
    is_above_margin = F.col("estimate") >= config.min_sites + config.doubt
    exact_counts = (
        lookup_join(lines, site_estimates.filter(~is_above_margin), LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(F.count_distinct("site").alias("sites"))
    )
    return (
        site_estimates.filter(is_above_margin)
        .select(*LINE_KEY)
        .union(
            exact_counts.filter(F.col("sites") >= config.min_sites).select(*LINE_KEY)
        )
    )


def _aggregate_by_document(shared_lines: DataFrame) -> DataFrame:
    """Collect each document's ``shared`` lines in position order, along with their total size in bytes."""
    sorted_lines = F.sort_array(
        F.collect_set(F.struct("position", "bytes", *LINE_KEY))
    ).alias("shared")
    shared_by_doc = shared_lines.groupBy(*DOCUMENT_KEY, "doc_id", "all_bytes").agg(
        sorted_lines
    )
    return shared_by_doc.withColumn(
        "shared_bytes",
        F.aggregate("shared.bytes", F.lit(0), lambda total, size: total + size),
    )


def _find_positions_to_remove(
    shared_by_doc: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return the ascending positions of the lines to remove, as ``removed``, for each affected document."""
    is_copy = F.col("shared_bytes") > config.copy_share * F.col("all_bytes")
    rank = F.struct(
        (-F.col("shared_bytes")).alias("lack"),
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        *DOCUMENT_KEY,
    )
    copy_lines = shared_by_doc.filter(is_copy).select(
        *DOCUMENT_KEY, rank.alias("rank"), F.inline("shared")
    )
    best_ranks = copy_lines.groupBy(*LINE_KEY).agg(F.min("rank").alias("fullest"))
    duplicates_by_doc = (
        lookup_join(copy_lines, best_ranks, LINE_KEY)
        .filter("rank != fullest")
        .groupBy(*DOCUMENT_KEY)
    )
    copy_removals = duplicates_by_doc.agg(
        F.sort_array(F.collect_list("position")).alias("removed")
    )
    return copy_removals.union(
        shared_by_doc.filter(~is_copy).select(*DOCUMENT_KEY, "shared.position")
    )


def _find_near_duplicate_exemptions(
    workspace: LowFootprintWorkspace, docs: DataFrame, shared_by_doc: DataFrame
) -> DataFrame:
    """Return the positions of each document's shared lines that are exempt from removal, as ``spared``.

    Documents containing a line are compared with one representative chosen by hash, rather than pairwise. A document
    flagged as a near-duplicate on any line counts as one for all its lines, so it does not keep half an article.
    """
    texts = bloom_semi_join(
        docs.select(*_document_key(), sanitize_text("text").alias("text")),
        shared_by_doc,
        DOCUMENT_KEY,
    )
    hashes = batched_udf(
        lambda: partial(min_hashes, count=SIGNATURE_HASHES),
        "array<bigint>",
        F.col("text"),
    )
    signature = F.expr("transform(hashes, hash -> smallint(hash & 32767)) AS signature")
    signatures = workspace.hold(
        texts.withColumn("hashes", hashes).select(*DOCUMENT_KEY, signature)
    ).distinct()
    occurrences = shared_by_doc.join(signatures, list(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, "signature", F.inline("shared")
    )
    representatives = occurrences.groupBy(*LINE_KEY).agg(
        F.min_by("signature", F.struct(*DOCUMENT_KEY)).alias("drawn")
    )
    num_matching_hashes = F.expr(
        "size(array_remove(zip_with(signature, drawn, (own, other) -> own = other), false))"
    )
    is_similar = (num_matching_hashes >= AGREEING_HASHES).alias("resembles")
    comparisons = workspace.hold(
        lookup_join(occurrences, representatives, LINE_KEY).select(
            *DOCUMENT_KEY, *LINE_KEY, "position", is_similar
        )
    )
    near_duplicates = (
        _filter_by_majority_flag(comparisons, "resembles")
        .select(*DOCUMENT_KEY, F.lit(True).alias("near"))
        .distinct()
    )
    flagged = workspace.hold(
        lookup_join(comparisons, near_duplicates, DOCUMENT_KEY, "left")
    )
    exemptions = (
        _filter_by_majority_flag(flagged, "near")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("position").alias("spared"))
    )
    positions = workspace.hold(exemptions)
    workspace.free(signatures, comparisons, flagged)
    return positions


def _filter_by_majority_flag(occurrences: DataFrame, flag_col: str) -> DataFrame:
    """Keep the flagged occurrences of lines for which most occurrences are flagged."""
    majority_lines = (
        occurrences.groupBy(*LINE_KEY)
        .agg(F.expr(f"2 * count_if({flag_col}) > count(*) AS most"))
        .filter("most")
    )
    return lookup_join(occurrences.filter(flag_col), majority_lines, LINE_KEY, "semi")


def _drop_lines_at(positions_col: str) -> Column:
    """Return the lines of the text, excluding those at the ascending positions in ``positions_col``.

    The lambdas reference only their own arguments. A lambda that indexed into the lines would re-split the text
    for every line once the optimiser inlined it into a filter on the result.
    """
    previous_positions = F.slice(
        F.array_prepend(positions_col, -1), 1, F.array_size(positions_col)
    )
    gaps = F.zip_with(
        positions_col,
        previous_positions,
        lambda current, previous: F.array_repeat(F.lit(False), current - previous - 1),
    )
    removal_mask = F.flatten(F.transform(gaps, lambda gap: F.array_append(gap, True)))
    masked_lines = F.zip_with(
        F.split("row.text", "\n"),
        removal_mask,
        lambda line, is_removed: F.when(~is_removed.eqNullSafe(True), line),
    )
    return F.array_compact(masked_lines)


def _document_key() -> list[Column]:
    return _wide_hash(DOCUMENT_KEY, F.col("doc_id"), F.col("text"))


def _wide_hash(names: tuple[str, str], *values: Column) -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(names)
    ]
