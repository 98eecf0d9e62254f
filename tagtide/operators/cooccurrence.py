"""Hashtag co-occurrence analysis: pair counts, lift and frequent itemsets."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.operators.tweets import deduplicate_tweets, explode_mentions
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)
from tagtide.session import shuffle_partitions

MIN_LINK_TWEETS = 3

# Baskets above this size are pruned and repartitioned to spread pair generation across tasks.
_LARGE_BASKET_SIZE = 16
# That costs an extra pass, which is skipped if no basket is huge and large baskets are rare.
_HUGE_BASKET_SIZE = 256
_MEAN_PAIRS_THRESHOLD = 16


def build_hashtag_baskets(tweets: DataFrame) -> MaterializedResult:
    """Deduplicate archived tweets and group them with `build_baskets`."""
    return build_baskets(deduplicate_tweets(tweets))


def build_baskets(hashtag_sets: DataFrame) -> MaterializedResult:
    """Group non-empty sorted `hashtags` sets into baskets, each with an id and a `tweets` count.

    Identical sets collapse to one row, however often a campaign repeats them.
    """
    basket_size = F.size("hashtags").cast("long")
    return materialize_with_metrics(
        hashtag_sets.groupBy("hashtags")
        .agg(F.min("record_id").alias("basket"), F.count("*").alias("tweets"))
        .filter(basket_size > 0),
        tagged_tweets=sum_or_zero("tweets"),
        pairs=sum_or_zero(basket_size * (basket_size - 1) / 2),
        huge_baskets=F.count_if(basket_size > _HUGE_BASKET_SIZE),
    )


def compute_hashtag_support(baskets: MaterializedResult, min_tweets: int) -> DataFrame:
    """Return a lookup of `tweets` counts for hashtags found in at least `min_tweets` tweets."""
    support = (
        explode_mentions(baskets.rows)
        .groupBy("hashtag")
        .agg(F.sum("tweets").alias("tweets"))
    )
    return prepare_lookup(support.filter(F.col("tweets") >= min_tweets), baskets)


def _filter_basket_items(baskets: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Filter each basket to the items present in `hashtags`."""
    return (
        explode_mentions(baskets)
        .join(hashtags, "hashtag", "semi")
        .groupBy("basket", "tweets")
        .agg(F.sort_array(F.collect_list("hashtag")).alias("hashtags"))
    )


def _explode_with_suffix(df: DataFrame) -> DataFrame:
    """Explode `hashtags` into one row per `hashtag`, leaving the items after it in `hashtags`."""
    suffix = F.slice("hashtags", F.col("place") + 2, F.size("hashtags"))
    return (
        df.select("*", F.posexplode("hashtags").alias("place", "hashtag"))
        .withColumn("hashtags", suffix)
        .drop("place")
    )


def count_pairs(
    baskets: MaterializedResult, min_tweets: int = MIN_LINK_TWEETS
) -> DataFrame:
    """Count `pair_tweets` for each pair `hashtag_a` < `hashtag_b` in at least `min_tweets` tweets.

    Pairs are generated within each distinct basket and partially aggregated before the shuffle,
    which avoids a join on hashtag.
    """
    return (
        _explode_pair_prefixes(baskets, min_tweets)
        .select(
            F.col("hashtag").alias("hashtag_a"),
            F.explode("hashtags").alias("hashtag_b"),
            "tweets",
        )
        .groupBy("hashtag_a", "hashtag_b")
        .agg(F.sum("tweets").alias("pair_tweets"))
        .filter(F.col("pair_tweets") >= min_tweets)
    )


def _explode_pair_prefixes(baskets: MaterializedResult, min_tweets: int) -> DataFrame:
    """Apply `_explode_with_suffix`, pruning infrequent hashtags from large baskets if needed."""
    metrics = baskets.measures
    if (
        not metrics["huge_baskets"]
        and metrics["pairs"] <= _MEAN_PAIRS_THRESHOLD * baskets.count
    ):
        return _explode_with_suffix(baskets.rows)
    is_large = F.size("hashtags") > _LARGE_BASKET_SIZE
    pruned = _filter_basket_items(
        baskets.rows.filter(is_large), compute_hashtag_support(baskets, min_tweets)
    )
    num_partitions = shuffle_partitions(pruned.sparkSession)
    repartitioned = _explode_with_suffix(pruned).repartition(
        num_partitions, "basket", "hashtag"
    )
    return _explode_with_suffix(baskets.rows.filter(~is_large)).unionByName(
        repartitioned
    )


def compute_pair_lift(
    tweets: DataFrame, min_tweets: int = MIN_LINK_TWEETS
) -> DataFrame:
    """Return frequent pairs with `lift`, the ratio of observed to expected co-occurrence."""
    baskets = build_hashtag_baskets(tweets)
    support = compute_hashtag_support(baskets, min_tweets)
    tagged_count = baskets.measures["tagged_tweets"]
    lift = (F.col("pair_tweets") / F.col("tweets_a")) * (
        tagged_count / F.col("tweets_b")
    )
    return (
        count_pairs(baskets, min_tweets)
        .join(support.toDF("hashtag_a", "tweets_a"), "hashtag_a")
        .join(support.toDF("hashtag_b", "tweets_b"), "hashtag_b")
        .select(
            "hashtag_a",
            "hashtag_b",
            "pair_tweets",
            "tweets_a",
            "tweets_b",
            lift.alias("lift"),
        )
    )


def build_hashtag_edges(
    tweets: DataFrame, min_tweets: int = MIN_LINK_TWEETS
) -> DataFrame:
    """Build the co-occurrence graph as an edge list of `source`, `target` and `weight`."""
    return count_pairs(build_hashtag_baskets(tweets), min_tweets).toDF(
        "source", "target", "weight"
    )


def find_frequent_itemsets(
    tweets: DataFrame,
    max_size: int = 5,
    min_tweets: int = 5,
    min_support: float = 0.0005,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` hashtags that meet both `min_tweets` and `min_support`.

    As in Apriori, itemsets grow by one hashtag per pass and each basket extends only its
    frequent ones. MLlib's FP-growth has no size limit: a single long, frequently posted list
    would make it enumerate every subset of that list.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    baskets = build_hashtag_baskets(tweets)
    tagged_count = baskets.measures["tagged_tweets"]
    min_count = max(min_tweets, ceil(tagged_count * Fraction(str(min_support))))

    def extend_itemsets(df: DataFrame) -> DataFrame:
        # Set the partition count explicitly: the input size understates the exploded size.
        repartitioned = df.repartition(
            shuffle_partitions(tweets.sparkSession), "chosen", "hashtags"
        )
        return _explode_with_suffix(repartitioned).select(
            F.array_append("chosen", F.col("hashtag")).alias("chosen"),
            "hashtags",
            "tweets",
        )

    pruned = _filter_basket_items(
        baskets.rows, compute_hashtag_support(baskets, min_count)
    )
    prefixes = extend_itemsets(
        pruned.withColumn("chosen", F.array().cast("array<string>"))
    )
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        candidates = extend_itemsets(
            materialize(
                prefixes.filter(F.size("hashtags") > 0)
                .groupBy("chosen", "hashtags")
                .agg(F.sum("tweets").alias("tweets"))
            )
        )
        support = candidates.groupBy("chosen").agg(F.sum("tweets").alias("tweets"))
        frequent = materialize_with_metrics(
            support.filter(F.col("tweets") >= min_count)
        )
        itemsets_by_size.append(frequent.rows)
        if not frequent.count:
            break
        prefixes = candidates.join(frequent.lookup, "chosen", "semi")
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        F.col("chosen").alias("hashtags"),
        F.size("chosen").alias("set_size"),
        "tweets",
        F.try_divide("tweets", F.lit(tagged_count)).alias("support"),
    )
