"""Find hashtags whose audiences (the sets of accounts that use them) are nearly the same.

This is a set-similarity join with prefix filtering (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008). When each audience is sorted from its most to its least
selective account, two similar audiences must overlap in their prefixes. Broad accounts, which
use many hashtags, sort last; with MinHash they would produce oversized buckets. They generate
candidates only when they alone could meet the threshold, and then only through signatures of
three accounts (Wang et al., "Local Similarity Search for Unstructured Text", 2016). The filters
have no false negatives: every qualifying pair is found.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.ranking import number_rows
from tagtide.operators.tweets import has_author, explode_mentions
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)

# An account with more hashtags than this is never used on its own as a candidate join key.
BROAD_ACCOUNT = 250

_PAIR = ["hashtag_a", "hashtag_b", "size_a", "size_b"]


def find_similar_audiences(
    tweets: DataFrame, min_jaccard: float = 0.5, min_accounts: int = 5
) -> DataFrame:
    """Return hashtag pairs whose audiences meet the `min_accounts` and `min_jaccard` thresholds."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must lie in (0, 1]")
    threshold = Fraction(str(min_jaccard))
    mentions = explode_mentions(tweets.filter(has_author()))
    members = materialize_with_metrics(mentions.select("hashtag", "user_id").distinct())
    candidates = candidate_pairs(members, threshold, min_accounts)
    overlap = F.col("shared_authors")
    return (
        members.rows.toDF("hashtag_a", "user_id")
        .join(prepare_lookup(candidates), "hashtag_a")
        .join(members.rows.toDF("hashtag_b", "user_id"), ["hashtag_b", "user_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_authors"))
        .filter(_meets_jaccard_threshold(overlap, threshold))
        .select(
            F.least("hashtag_a", "hashtag_b").alias("hashtag_a"),
            F.greatest("hashtag_a", "hashtag_b").alias("hashtag_b"),
            overlap,
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("jaccard"),
        )
    )


def candidate_pairs(
    members: MaterializedResult, threshold: Fraction, min_accounts: int
) -> DataFrame:
    """Generate candidate pairs, with the smaller audience as `a` and the larger as `b`."""
    ordered = _ordered_members(members, min_accounts)
    broad_candidates = _find_broad_account_candidates(ordered, threshold, min_accounts)
    return (
        _find_selective_account_candidates(ordered, threshold)
        .union(broad_candidates)
        .distinct()
    )


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether `overlap` shared accounts meet the Jaccard threshold, in exact arithmetic."""
    union_size = F.col("size_a") + F.col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _max_count_below_share(size: str, share: Fraction) -> Column:
    """Return the largest account count strictly below `share` of the audience size."""
    return F.ceil(F.col(size) * share.numerator / share.denominator) - 1


def _size_bucket(size: Column) -> Column:
    return F.length(F.bin(size))


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum fraction of the smaller audience that must overlap with the larger."""
    return 2 * threshold / (1 + threshold)


def _ordered_members(members: MaterializedResult, min_accounts: int) -> DataFrame:
    """Rank each audience's members from most to least selective.

    Adds the number of members ranked after each one (`rest`), the audience `size`, and the
    audience's number of `broad` accounts.
    """
    hashtag_counts = members.rows.groupBy("user_id").agg(F.count("*").alias("breadth"))
    with_breadth = materialize(
        members.rows.join(prepare_lookup(hashtag_counts, members), "user_id")
    )
    sizes = with_breadth.groupBy("hashtag").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("breadth") > BROAD_ACCOUNT).alias("broad"),
    )
    return materialize(
        number_rows(with_breadth, ["hashtag"], ["breadth", "user_id"])
        .join(
            prepare_lookup(sizes.filter(F.col("size") >= min_accounts), members),
            "hashtag",
        )
        .withColumn("rest", F.col("size") - F.col("position"))
        .select("hashtag", "user_id", "size", "broad", "rest")
    )


def _build_join_sides(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build sides `a` and `b` of the self-join, both keyed by the `size_class` of `a`."""
    side_columns = members.drop("user_id").columns
    a, b = (
        members.withColumnsRenamed({name: f"{name}_{side}" for name in side_columns})
        for side in "ab"
    )
    min_size_a = _max_count_below_share("size_b", threshold) + 1
    compatible_buckets = F.sequence(
        _size_bucket(min_size_a), _size_bucket(F.col("size_b"))
    )
    return (
        a.withColumn("size_class", _size_bucket(F.col("size_a"))),
        b.withColumn("size_class", F.explode(compatible_buckets)),
    )


def _join_candidates(
    a: DataFrame, b: DataFrame, join_key: str, threshold: Fraction
) -> DataFrame:
    return (
        a.join(b, [join_key, "size_class"])
        .filter(F.struct("size_a", "hashtag_a") < F.struct("size_b", "hashtag_b"))
        .filter(F.col("size_a") > _max_count_below_share("size_b", threshold))
    )


def _find_selective_account_candidates(
    members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs whose prefixes share a selective account.

    Each prefix is long enough that the suffix alone cannot meet the threshold.
    """
    a, b = _build_join_sides(members.filter("rest >= broad"), threshold)
    suffix_size_a, suffix_size_b = (
        F.greatest(_max_count_below_share(f"size_{side}", threshold), f"broad_{side}")
        for side in "ab"
    )
    a = a.filter(F.col("rest_a") >= suffix_size_a)
    b = b.filter(F.col("rest_b") >= suffix_size_b)
    # Positional filter: any other shared account follows the last match and is in one side's suffix.
    max_suffix_size = F.max(F.greatest(suffix_size_a, suffix_size_b))
    max_remaining_overlap = F.least(F.min("rest_a"), F.min("rest_b"), max_suffix_size)
    return (
        _join_candidates(a, b, "user_id", threshold)
        .groupBy(*_PAIR)
        .agg((F.count("*") + max_remaining_overlap).alias("at_most"))
        .filter(_meets_jaccard_threshold(F.col("at_most"), threshold))
        .drop("at_most")
    )


def _find_broad_account_candidates(
    members: DataFrame, threshold: Fraction, min_accounts: int
) -> DataFrame:
    """Find candidate pairs that could meet the threshold through broad accounts alone.

    Accounts are hashed into buckets, with more buckets for larger audiences. By the pigeonhole
    principle, three of the first 2 * num_buckets + 1 shared accounts fall into the same bucket,
    so triples are only generated within a bucket.
    """
    signature_size = min(
        3, math.ceil(_min_overlap_ratio(threshold) * max(min_accounts, 1))
    )
    a, b = (
        side.withColumn(
            "least", F.greatest(F.pow(2, F.col("size_class") - 1), F.lit(min_accounts))
        )
        for side in _build_join_sides(members.filter("rest < broad"), threshold)
    )
    class_overlap_cutoff = _max_count_below_share(
        "least", _min_overlap_ratio(threshold)
    )
    num_buckets = F.greatest(F.floor(class_overlap_cutoff / 2), F.lit(1))

    def build_signatures(df: DataFrame, side: str, overlap_cutoff: Column) -> DataFrame:
        audience_columns = [f"hashtag_{side}", f"size_{side}", "size_class"]
        df = (
            df.filter(F.col(f"broad_{side}") > overlap_cutoff)
            .filter(
                F.col(f"rest_{side}")
                >= overlap_cutoff - num_buckets * (signature_size - 1)
            )
            .groupBy(
                *audience_columns,
                F.pmod(F.xxhash64("user_id"), num_buckets).alias("team"),
            )
            .agg(F.sort_array(F.collect_list(F.xxhash64("user_id"))).alias("accounts"))
        )
        for _ in range(signature_size):
            df = df.select(
                "*", F.posexplode("accounts").alias("place", "account")
            ).select(
                *audience_columns,
                F.xxhash64("team", "account").alias("team"),
                F.slice("accounts", F.col("place") + 2, F.size("accounts")).alias(
                    "accounts"
                ),
            )
        return df.drop("accounts")

    a = build_signatures(
        a, "a", _max_count_below_share("size_a", _min_overlap_ratio(threshold))
    )
    b = build_signatures(
        b,
        "b",
        F.greatest(_max_count_below_share("size_b", threshold), class_overlap_cutoff),
    )
    return _join_candidates(a, b, "team", threshold).select(*_PAIR)
