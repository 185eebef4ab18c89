"""Exact edit-distance similarity join on names, without a cross join."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.operators.joins import (
    lookup_join,
    salted_join,
    get_shuffle_partitions,
)
from migration_lens.scratch import materialize

MAX_EDIT_DISTANCE = 2
# A name of length n has about n^2 / 2 deletion variants, so longer names are matched by segment instead.
SHORT_NAME_LENGTH = 48


def find_fuzzy_matches(
    names: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``(keys, name, candidate, distance)`` matches within edit distance 2, ignoring case.

    Only names that share a signature are compared, and a true match always shares one. For short names,
    deleting up to two characters from each side yields a common string. For any candidate, one of its
    three segments is unedited and occurs in the name at an offset of at most two characters.

    Segments are few per name, but many short names may share one. For short names, segments therefore
    only prefilter the rows that get deletion variants and are never used to generate pairs.
    """
    names, candidates = _filter_by_shared_segment(names, candidates, keys)
    name = F.col("_name")
    candidate = F.col("_candidate")
    no_signatures = F.array().cast("array<bigint>")
    probes = F.concat(
        F.when(
            F.length(name) <= SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE,
            _hash_deletion_variants(name),
        ).otherwise(no_signatures),
        F.when(
            F.length(name) > SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE,
            _hash_shifted_segments(name),
        ).otherwise(no_signatures),
    )
    signatures = F.when(
        F.length(candidate) <= SHORT_NAME_LENGTH, _hash_deletion_variants(candidate)
    ).otherwise(_hash_segments(candidate))
    probe_df = materialize(_explode_signatures(names, "name", probes))
    index_df = _explode_signatures(candidates, "candidate", signatures)
    # The salted join replicates its right side, so first drop the signatures that match no name.
    matched_index_df = index_df.join(probe_df, [*keys, "signature"], "semi")
    return (
        salted_join(probe_df, matched_index_df, [*keys, "signature"])
        .select(
            *keys,
            "name",
            "candidate",
            F.levenshtein(name, candidate, MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def _filter_by_shared_segment(
    names: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the names that contain a candidate's segment, and the candidates with a segment in some name."""
    join_keys = [*keys, "piece"]
    lowercased = F.col("_folded")

    def explode_segments(
        df: DataFrame, text_column: str, segments: Column
    ) -> DataFrame:
        return df.withColumn("_folded", F.lower(text_column)).select(
            *keys, text_column, F.explode(segments).alias("piece")
        )

    def filter_matching(df: DataFrame, other_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast millions of segments.
        segments = other_df.select(join_keys).distinct().hint("merge")
        return lookup_join(df, segments, join_keys, "semi").drop("piece").distinct()

    name_segments = explode_segments(names, "name", _hash_shifted_segments(lowercased))
    candidate_segments = explode_segments(
        candidates, "candidate", _hash_segments(lowercased)
    )
    return filter_matching(name_segments, candidate_segments), filter_matching(
        candidate_segments, name_segments
    )


def _explode_signatures(
    df: DataFrame, text_column: str, signatures: Column
) -> DataFrame:
    """Return one row per signature. The explode greatly expands the data, so repartition across all tasks first."""
    repartitioned_df = df.repartition(get_shuffle_partitions(df))
    return repartitioned_df.withColumn(
        f"_{text_column}", F.lower(text_column)
    ).withColumn("signature", F.explode(signatures))


def _hash_deletion_variants(text: Column) -> Column:
    """Hash every variant of the text with up to two characters deleted."""

    def get_single_deletions(value: Column, start: Column) -> Column:
        positions = F.sequence(F.least(start, F.length(value)), F.length(value))
        return F.transform(
            positions,
            lambda pos: F.concat(F.left(value, pos), F.substr(value, pos + 2)),
        )

    variants = F.flatten(
        F.transform(get_single_deletions(text, F.lit(0)), get_single_deletions)
    )
    return F.array_distinct(F.transform(variants, lambda variant: F.xxhash64(variant)))


def _hash_segments(text: Column) -> Column:
    return F.array(
        *[
            _hash_segment(text, F.length(text), segment_index, 0)
            for segment_index in range(MAX_EDIT_DISTANCE + 1)
        ]
    )


def _hash_shifted_segments(text: Column) -> Column:
    """Hash the substrings at every position where a matching candidate's segment could occur.

    At least one unedited segment has no more edits than segments on either side of it, and each edit shifts it
    by at most one character.
    """
    offsets = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    return F.array(
        *[
            _hash_segment(text, F.length(text) - length_diff, segment_index, shift)
            for segment_index, length_diff, shift in product(
                range(MAX_EDIT_DISTANCE + 1), offsets, offsets
            )
            if abs(shift) <= segment_index
            and abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment_index
        ]
    )


def _hash_segment(
    text: Column, candidate_length: Column, segment_index: int, shift: int
) -> Column:
    segment_length = (candidate_length / (MAX_EDIT_DISTANCE + 1)).cast("int")
    return F.xxhash64(
        candidate_length,
        F.lit(segment_index),
        F.substr(text, segment_index * segment_length + shift + 1, segment_length),
    )
