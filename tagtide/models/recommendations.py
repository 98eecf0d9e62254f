"""Recommend hashtags that an account has not used yet but is likely to use.

Association rules are mined from hashtag co-occurrence, and candidates are scored by applying
the rules to the hashtags an account has already used. Unlike matrix factorization, this never
scores every account-hashtag pair: the cost scales with the hashtags that accounts actually used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import fixed_point_sum
from tagtide.functions.text import array_or_empty
from tagtide.graph.edges import to_directed_edges
from tagtide.models.training import rank_top_hashtags
from tagtide.operators.cooccurrence import (
    build_baskets,
    compute_hashtag_support,
    count_pairs,
)
from tagtide.operators.ranking import number_rows
from tagtide.operators.tweets import deduplicate_tweets, has_author, explode_mentions
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)
from tagtide.session import shuffle_partitions

# Smoothing pseudocount for confidence: extra tweets assumed to contain only the source hashtag.
_PRIOR_TWEETS = 10
_MIN_RULE_TWEETS = 2
_PAGE_SIZE = 1000


def recommend_hashtags(
    tweets: DataFrame, limit: int = 10, min_confidence: float = 0.02
) -> DataFrame:
    """Return `recommendations`, best first, for each account that has used a hashtag.

    If the rules yield fewer than `limit`, pad the list with the hashtags with the most authors.
    """
    authored_tweets = materialize(
        deduplicate_tweets(tweets.filter(has_author()), "user_id")
    )
    usage = materialize_with_metrics(
        explode_mentions(authored_tweets)
        .groupBy("user_id", "hashtag")
        .agg(F.count("*").alias("tweets"))
    )
    rule_candidates = (
        usage.rows.withColumnRenamed("hashtag", "source")
        .join(
            prepare_lookup(
                _mine_association_rules(build_baskets(authored_tweets), min_confidence)
            ),
            "source",
        )
        .select(
            "user_id",
            F.col("target").alias("hashtag"),
            (F.col("tweets") * F.col("confidence")).alias("score"),
        )
    )
    accounts = usage.rows.groupBy("user_id").agg(F.count("*").alias("used_hashtags"))
    candidates = (
        rule_candidates.unionByName(
            _get_popular_candidates(usage, accounts, limit), allowMissingColumns=True
        )
        .groupBy("user_id", "hashtag")
        .agg(
            fixed_point_sum(F.col("score")).alias("score"),
            F.min("position").alias("popularity"),
        )
        .join(usage.rows, ["user_id", "hashtag"], "anti")
    )
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("popularity")]
    top_hashtags = rank_top_hashtags(candidates, "user_id", order, limit)
    return accounts.join(top_hashtags, "user_id", "left").select(
        "user_id", array_or_empty(F.col("best")).alias("recommendations")
    )


def _mine_association_rules(
    baskets: MaterializedResult, min_confidence: float
) -> DataFrame:
    """Return `source` -> `target` rules with a smoothed `confidence` of at least `min_confidence`."""
    pair_counts = count_pairs(baskets, _MIN_RULE_TWEETS).toDF(
        "source", "target", "together"
    )
    confidence = F.col("together") / (F.col("tweets") + _PRIOR_TWEETS)
    return (
        to_directed_edges(pair_counts)
        .join(
            compute_hashtag_support(baskets, _MIN_RULE_TWEETS).toDF("source", "tweets"),
            "source",
        )
        .select("source", "target", confidence.alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _get_popular_candidates(
    usage: MaterializedResult, accounts: DataFrame, limit: int
) -> DataFrame:
    """Return enough of the most popular hashtags per account to include `limit` unused ones.

    A bot account can need millions of candidates, so they are distributed across tasks in pages.
    """
    author_counts = usage.rows.groupBy("hashtag").count()
    ranking = number_rows(author_counts, [], [F.desc("count"), "hashtag"]).drop("count")
    max_position = F.col("used_hashtags") + limit
    page = F.sequence(
        "page_start", F.least(F.col("page_start") + _PAGE_SIZE - 1, max_position)
    )
    return (
        accounts.withColumn(
            "page_start",
            F.explode(F.sequence(F.lit(1), max_position, F.lit(_PAGE_SIZE))),
        )
        .repartition(shuffle_partitions(accounts.sparkSession), "user_id", "page_start")
        .select("user_id", F.explode(page).alias("position"))
        .join(prepare_lookup(ranking, usage), "position")
    )
