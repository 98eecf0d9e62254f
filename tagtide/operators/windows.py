"""Hashtag counts and summaries per tumbling event-time window.

These operators expect tweets with `event_time` and `hashtags` columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score, sum_or_zero
from tagtide.functions.text import sorted_distinct_hashtags, array_or_empty
from tagtide.functions.times import MINUTE, WINDOW, period_start, truncate_to_second
from tagtide.operators.tweets import explode_mentions


def with_window_start(
    tweets: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Add `window_start`, the start of the window containing each row's event time."""
    return tweets.withColumn(
        "window_start", period_start("event_time", window_duration)
    )


def window_end(window_duration: timedelta = WINDOW) -> Column:
    """Derive the `window_end` column from `window_start`."""
    return (F.col("window_start") + window_duration).alias("window_end")


def hashtag_counts(tweets: DataFrame, window_duration: timedelta = WINDOW) -> DataFrame:
    """Count mentions per window and hashtag; `timestamp` is the latest arrival, to the second."""
    counts = (
        explode_mentions(with_window_start(tweets, window_duration))
        .groupBy("window_start", "hashtag")
        .agg(F.count("*").alias("count"), F.max("arrived_at").alias("last_arrival"))
    )
    return to_count_rows(counts, window_duration)


def to_count_rows(counts: DataFrame, window_duration: timedelta = WINDOW) -> DataFrame:
    """Convert hashtag aggregates with `count` and `last_arrival` to the count table schema."""
    return counts.filter(F.col("hashtag").isNotNull()).select(
        "window_start",
        window_end(window_duration),
        "hashtag",
        "count",
        truncate_to_second(F.col("last_arrival")).alias("timestamp"),
    )


def with_written_at(tweets: DataFrame) -> DataFrame:
    """Add `written_at`, the end of the clock minute in which each row arrived."""
    return tweets.withColumn("written_at", period_start("arrived_at", MINUTE) + MINUTE)


def count_hashtags_by_minute(tweets: DataFrame) -> DataFrame:
    """Compute the streaming count log in batch: mentions per arrival minute, window and hashtag."""
    mentions = explode_mentions(with_written_at(with_window_start(tweets)))
    return to_count_log_rows(
        mentions.groupBy("written_at", "window_start", "hashtag").count()
    )


def to_count_log_rows(counts: DataFrame) -> DataFrame:
    """Convert hashtag counts per `written_at` and window to the count log schema."""
    return counts.filter(F.col("hashtag").isNotNull()).select(
        F.col("written_at").alias("timestamp"),
        "hashtag",
        "count",
        "window_start",
        window_end(),
    )


def explode_count_events(tweets: DataFrame) -> DataFrame:
    """Explode each tweet into one row per mention plus a sentinel row with a null `hashtag`.

    Grouping these rows by window and hashtag gives tweet and mention counts in a single pass.
    """
    hashtags_with_sentinel = F.concat(
        F.array(F.lit(None).cast("string")), array_or_empty(F.col("hashtags"))
    )
    return (
        tweets.select(
            "*", F.posexplode(hashtags_with_sentinel).alias("place", "hashtag")
        )
        .filter((F.col("place") == 0) | F.col("hashtag").isNotNull())
        .drop("place", "hashtags")
    )


def count_tweets_and_mentions(tweets: DataFrame) -> DataFrame:
    """Compute `count` and `last_arrival` of `explode_count_events` rows per window and hashtag."""
    grouped_events = explode_count_events(with_window_start(tweets)).groupBy(
        "window_start", "hashtag"
    )
    return grouped_events.agg(
        F.count("*").alias("count"), F.max("arrived_at").alias("last_arrival")
    )


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a window's `explode_count_events` counts."""
    is_mention = F.col("hashtag").isNotNull()
    return [
        sum_or_zero(F.when(~is_mention, F.col("count"))).alias("total_tweets"),
        F.count("hashtag").alias("unique_hashtags"),
        top_name_by_score("hashtag", "count").alias("most_popular_hashtag"),
        F.max(F.when(is_mention, F.col("count")).otherwise(0)).alias("top_count"),
    ]


def summarize_windows(
    tweets: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Return each window's tweet count, distinct hashtag count, and top hashtag with its count.

    The first shuffle is by window and hashtag, so a skewed window is spread across all tasks.
    """
    counts = (
        explode_count_events(with_window_start(tweets, window_duration))
        .groupBy("window_start", "hashtag")
        .count()
    )
    return counts.groupBy("window_start", window_end(window_duration)).agg(
        *summary_aggregates()
    )


def count_hashtag_lists(
    tweets: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Count tweets, distinct hashtag lists and distinct hashtag sets per window."""
    list_counts = (
        with_window_start(tweets, window_duration)
        .groupBy("window_start", "hashtags")
        .count()
    )
    return list_counts.groupBy("window_start").agg(
        F.sum("count").alias("total_tweets"),
        F.count("hashtags").alias("unique_lists"),
        F.count_distinct(sorted_distinct_hashtags(F.col("hashtags"))).alias(
            "unique_sets"
        ),
    )
