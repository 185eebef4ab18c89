"""Exact set similarity join for finding near-duplicate sets.

Candidates are pruned with the prefix filter of Bayardo, Ma and Srikant (2007) and the positional filter of
Xiao, Wang, Lin and Yu (2008), applied to weighted bundles of members instead of individual members.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.operators.joins import lookup_join, salted_join
from migration_lens.operators.sequence import with_window_columns
from migration_lens.scratch import materialize


def find_similar_sets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of owners whose member sets have a Jaccard similarity of at least ``threshold``.

    Takes distinct ``(owner, member)`` rows and returns ``(owner_a, owner_b, shared, similarity)`` with
    ``owner_a < owner_b``. Identical sets are deduplicated before the search, and very frequent members generate
    no candidate pairs: two sets are compared only if they share a member that is among the rarest in both.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    owner_bundles_df = materialize(_bundle_members(materialize(members_df)))
    owners_df = materialize(
        owner_bundles_df.groupBy("owner").agg(
            _compute_set_fingerprint("bundle").alias("content"),
            F.sum("weight").alias("size"),
        )
    )
    distinct_sets_df = owners_df.groupBy("content", "size").agg(
        F.min("owner").alias("owner"), F.count("*").alias("owners")
    )
    bundles_df = lookup_join(
        owner_bundles_df, distinct_sets_df.drop("owners"), ["owner"]
    ).drop("owner")

    identical_pairs_df = distinct_sets_df.filter("owners > 1").selectExpr(
        "content AS one", "content AS other", "size AS shared", "size AS either"
    )
    set_pairs_df = _find_similar_set_pairs(
        bundles_df, Fraction(str(threshold))
    ).unionByName(identical_pairs_df)
    with_left_owner_df = lookup_join(
        set_pairs_df,
        owners_df.selectExpr("content AS one", "owner AS one_owner"),
        ["one"],
    )
    owner_pairs_df = salted_join(
        with_left_owner_df,
        owners_df.selectExpr("content AS other", "owner AS other_owner"),
        ["other"],
    )
    return owner_pairs_df.filter("one != other OR one_owner < other_owner").selectExpr(
        "least(one_owner, other_owner) AS owner_a",
        "greatest(one_owner, other_owner) AS owner_b",
        "shared",
        "shared / either AS similarity",
    )


def _compute_set_fingerprint(value_col: str) -> Column:
    """Aggregate a group of distinct values into an order-independent 128-bit fingerprint."""
    return F.expr(
        f"named_struct('high', bit_xor(xxhash64(1, {value_col})), 'low', bit_xor(xxhash64(2, {value_col})))"
    )


def _bundle_members(members_df: DataFrame) -> DataFrame:
    """Collapse members that have exactly the same owners into one bundle, weighted by its member count."""
    owner_sets_df = members_df.groupBy("member").agg(
        _compute_set_fingerprint("owner").alias("held_by"),
        F.count("*").alias("holders"),
    )
    bundles_df = owner_sets_df.groupBy("held_by", "holders").agg(
        F.min("member").alias("member"), F.count("*").alias("weight")
    )
    return lookup_join(members_df, bundles_df, ["member"]).selectExpr(
        "owner", "member AS bundle", "holders", "weight"
    )


def _find_similar_set_pairs(bundles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(one, other, shared, either)`` for each pair of distinct sets that meets the threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    ranked_df = with_window_columns(
        bundles_df.filter("holders > 1").withColumn("rarity", -F.col("holders")),
        ["content"],
        ["rarity", "bundle"],
        totals={"room": F.col("weight")},
    )
    # `room` is the cumulative weight of a bundle and all more frequent ones: an upper bound on the overlap
    # of two sets if this is the rarest bundle they have in common.
    ranked_df = materialize(ranked_df)
    left_df = ranked_df.selectExpr(
        "bundle", "content AS one", "size AS one_size", "room AS one_room", "weight"
    )
    right_df = ranked_df.selectExpr(
        "bundle", "content AS other", "size AS other_size", "room AS other_room"
    )

    def build_threshold_predicate(overlap: str, total_size: str) -> str:
        return f"{overlap} * {numerator + denominator} >= ({total_size}) * {numerator}"

    smaller_prefix_df = left_df.filter(
        build_threshold_predicate("one_room", "2 * one_size")
    )
    larger_prefix_df = right_df.filter(
        f"other_room * {denominator} >= other_size * {numerator}"
    )
    candidates_df = (
        salted_join(larger_prefix_df, smaller_prefix_df, ["bundle"])
        .filter("one_size < other_size OR (one_size = other_size AND one < other)")
        .filter(
            build_threshold_predicate(
                "least(one_room, other_room)", "one_size + other_size"
            )
        )
        .selectExpr("one", "other", "one_size + other_size AS total_size")
        .distinct()
    )
    candidate_bundles_df = lookup_join(
        candidates_df, left_df.select("one", "bundle", "weight"), ["one"]
    )
    return (
        lookup_join(candidate_bundles_df, right_df, ["other", "bundle"], "semi")
        .groupBy("one", "other", "total_size")
        .agg(F.sum("weight").alias("shared"))
        .filter(build_threshold_predicate("shared", "total_size"))
        .selectExpr("one", "other", "shared", "total_size - shared AS either")
    )
