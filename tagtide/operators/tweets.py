"""Tweet preprocessing transformations shared by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import (
    sorted_distinct_hashtags,
    array_or_empty,
    extract_plain_words,
)
from tagtide.functions.times import parse_time
from tagtide.operators.messages import with_column_no_pushdown


def select_timestamped_tweets(tweets: DataFrame) -> DataFrame:
    """Parse archived tweets' `timestamp` into `event_time`, dropping rows where it is invalid."""
    parsed_tweets = with_column_no_pushdown(
        tweets, "event_time", parse_time(F.col("timestamp"))
    )
    return parsed_tweets.filter(F.col("event_time").isNotNull())


def deduplicate_tweets(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `record_id`, with `columns` and sorted, distinct `hashtags`.

    Rows that share a `record_id` are exact duplicates, so `distinct()` is sufficient, and only
    the selected columns are shuffled.
    """
    hashtags = array_or_empty(sorted_distinct_hashtags(F.col("hashtags"))).alias(
        "hashtags"
    )
    return tweets.select("record_id", hashtags, *columns).distinct()


def tokenize_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """Apply `deduplicate_tweets` and add `words`, the text's distinct words excluding hashtags."""
    words = extract_plain_words(F.col("content"))
    return (
        deduplicate_tweets(tweets, "content", *columns)
        .withColumn("words", words)
        .drop("content")
    )


def explode_mentions(tweets: DataFrame) -> DataFrame:
    """Explode `hashtags` into one row per non-null `hashtag`."""
    exploded = tweets.withColumn("hashtag", F.explode("hashtags")).drop("hashtags")
    return exploded.filter(F.col("hashtag").isNotNull())


def has_author() -> Column:
    """Return a predicate matching rows with a non-null, non-empty `user_id`."""
    return F.col("user_id") != ""


def null_if_negative(column: str) -> Column:
    """Cast a likes or retweets column to long, treating negative values as unknown (null)."""
    return F.when(F.col(column) >= 0, F.col(column).cast("long"))
