"""Hashtag engagement metrics and trends by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.operators.ranking import top_per_group
from tagtide.operators.tweets import (
    deduplicate_tweets,
    null_if_negative,
    explode_mentions,
    select_timestamped_tweets,
)
from tagtide.scratch import prepare_lookup, materialize_with_metrics


def compute_daily_engagement(tweets: DataFrame) -> DataFrame:
    """Compute tweet, like and retweet totals and the exact median likes per day and hashtag.

    The median is computed from a histogram to limit skew: a hot hashtag's task holds one row per
    distinct like count rather than one per tweet.
    """
    reactions = deduplicate_tweets(
        select_timestamped_tweets(tweets),
        F.to_date("event_time").alias("event_date"),
        null_if_negative("likes").alias("likes"),
        null_if_negative("retweets").alias("retweets"),
    )
    histogram = (
        explode_mentions(reactions)
        .groupBy("event_date", "hashtag", "likes")
        .agg(
            F.count("*").alias("tweets"),
            F.count("likes").alias("known"),
            F.sum("retweets").alias("retweets"),
        )
    )
    window_spec = Window.partitionBy("event_date", "hashtag")
    # Zero if exactly half of the non-null values are at or below this row's, positive if more are.
    median_offset = F.sum("known").over(window_spec.orderBy("likes")) * 2 - F.sum(
        "known"
    ).over(window_spec)

    def min_likes_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("likes")))

    median = (
        min_likes_where(F.col("balance") >= 0) + min_likes_where(F.col("balance") > 0)
    ) / 2
    return (
        histogram.withColumn("balance", median_offset)
        .groupBy("event_date", "hashtag")
        .agg(
            F.sum("tweets").alias("tweets"),
            sum_or_zero(F.col("likes") * F.col("known")).alias("total_likes"),
            sum_or_zero("retweets").alias("total_retweets"),
            median.alias("median_likes"),
        )
    )


def get_top_tweets(tweets: DataFrame, limit: int = 3) -> DataFrame:
    """Return each hashtag's top tweets by likes plus retweets.

    Ranking shuffles only ids and scores; content is joined back afterwards for the top tweets.
    """
    likes = F.coalesce(null_if_negative("likes"), F.lit(0))
    retweets = F.coalesce(null_if_negative("retweets"), F.lit(0))
    scored = explode_mentions(
        deduplicate_tweets(tweets, (likes + retweets).alias("reactions"))
    )
    top_tweets = materialize_with_metrics(
        top_per_group(scored, ["hashtag"], [F.desc("reactions"), "record_id"], limit)
    )
    texts = tweets.select("record_id", "user_id", "content")
    top_texts = texts.join(top_tweets.lookup, "record_id", "semi").distinct()
    return top_texts.join(top_tweets.lookup, "record_id").select(
        "hashtag", "position", "record_id", "user_id", "content", "reactions"
    )


def compute_local_trends(tweets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top hashtags per location and day, with `lift`: local share over global share."""
    located_tweets = select_timestamped_tweets(tweets.filter(F.col("location") != ""))
    mention_counts = materialize_with_metrics(
        explode_mentions(located_tweets)
        .groupBy(F.to_date("event_time").alias("event_date"), "location", "hashtag")
        .agg(F.count("*").alias("mentions"))
    )
    marginal_keys = {
        "of_hashtag": ["event_date", "hashtag"],
        "of_place": ["event_date", "location"],
        "of_day": ["event_date"],
    }
    ranked = top_per_group(
        mention_counts.rows,
        marginal_keys["of_place"],
        [F.desc("mentions"), "hashtag"],
        limit,
    )
    for total_col, keys in marginal_keys.items():
        totals = mention_counts.rows.groupBy(*keys).agg(
            F.sum("mentions").alias(total_col)
        )
        ranked = ranked.join(prepare_lookup(totals, mention_counts), keys)
    lift = (F.col("mentions") / F.col("of_place")) / (
        F.col("of_hashtag") / F.col("of_day")
    )
    return ranked.select(
        "event_date", "location", "position", "hashtag", "mentions", lift.alias("lift")
    )
