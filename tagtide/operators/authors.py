"""Author analytics per hashtag: concentration, adoption and coordinated posting.

Tweets without an author are excluded from all author metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score
from tagtide.functions.text import sha256_digest, array_or_empty
from tagtide.operators.ranking import top_per_group
from tagtide.operators.tweets import (
    deduplicate_tweets,
    has_author,
    explode_mentions,
    select_timestamped_tweets,
)
from tagtide.operators.windows import with_window_start
from tagtide.scratch import prepare_lookup, materialize


def compute_author_concentration(tweets: DataFrame) -> DataFrame:
    """Compute each hashtag's author count, top author's share and Herfindahl-Hirschman index."""
    total_tweets = F.sum("tweets")
    return (
        explode_mentions(deduplicate_tweets(tweets.filter(has_author()), "user_id"))
        .groupBy("hashtag", "user_id")
        .agg(F.count("*").alias("tweets"))
        .groupBy("hashtag")
        .agg(
            total_tweets.alias("tweets"),
            F.count("*").alias("authors"),
            top_name_by_score("user_id", "tweets").alias("top_author"),
            (F.max("tweets") / total_tweets).alias("top_share"),
            (F.sum(F.pow("tweets", 2)) / F.pow(total_tweets, 2)).alias("concentration"),
        )
    )


def rank_hashtags_by_authors(tweets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each window's top hashtags by distinct authors, which no single account can skew."""
    hashtag_stats = (
        explode_mentions(
            with_window_start(select_timestamped_tweets(tweets.filter(has_author())))
        )
        .groupBy("window_start", "hashtag")
        .agg(
            F.count_distinct("user_id").alias("authors"), F.count("*").alias("mentions")
        )
    )
    ranked = top_per_group(
        hashtag_stats, ["window_start"], [F.desc("authors"), "hashtag"], limit
    )
    return ranked.select("window_start", "position", "hashtag", "authors", "mentions")


def compute_daily_adoption(tweets: DataFrame) -> DataFrame:
    """Count new, returning and cumulative authors per hashtag and day."""
    active_days = (
        explode_mentions(select_timestamped_tweets(tweets.filter(has_author())))
        .groupBy("hashtag", "user_id")
        .agg(F.sort_array(F.collect_set(F.to_date("event_time"))).alias("days"))
        .select("hashtag", F.posexplode("days").alias("earlier_days", "event_date"))
    )
    daily = active_days.groupBy("hashtag", "event_date").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("earlier_days") == 0).alias("new_authors"),
        F.count_if(F.col("earlier_days") > 0).alias("returning_authors"),
    )
    cumulative_window = Window.partitionBy("hashtag").orderBy("event_date")
    return daily.withColumn(
        "total_authors", F.sum("new_authors").over(cumulative_window)
    )


def _find_coordination_candidates(tweets: DataFrame, min_accounts: int) -> DataFrame:
    """Add `window_start` and keep rows whose text may occur `min_accounts` times in that window.

    Nearly all texts are unique, so the first pass shuffles only their hashes. The full texts
    are grouped only for hashes that meet the threshold.
    """
    windowed = with_window_start(
        select_timestamped_tweets(tweets.filter(F.trim("content") != ""))
    )
    hashed = windowed.withColumn("hash", F.xxhash64("window_start", "content"))
    frequent_hashes = (
        hashed.groupBy("hash").count().filter(F.col("count") >= min_accounts)
    )
    return hashed.join(
        prepare_lookup(frequent_hashes.select("hash")), "hash", "semi"
    ).drop("hash")


def find_coordinated_rows(tweets: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Return `event_time`, `arrived_at` and `hashtags` for every row that is a coordinated post.

    Duplicates and rows without an author are returned, but do not count toward `min_accounts`.
    """
    output_cols = ["event_time", "arrived_at", "hashtags"]
    group_keys = ["window_start", "digest"]
    candidates = materialize(
        _find_coordination_candidates(tweets, min_accounts)
        .withColumn("digest", sha256_digest(F.col("content")))
        .select(*group_keys, "user_id", *output_cols)
    )
    authors = candidates.filter(has_author()).select(*group_keys, "user_id").distinct()
    coordinated = (
        authors.groupBy(*group_keys).count().filter(F.col("count") >= min_accounts)
    )
    return candidates.join(prepare_lookup(coordinated), group_keys, "semi").select(
        *output_cols
    )


def coordinated_posts(tweets: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Find texts posted by at least `min_accounts` accounts within one window."""
    group_keys = ["window_start", "content"]
    candidates = _find_coordination_candidates(
        tweets.filter(has_author()), min_accounts
    )
    posts = materialize(
        deduplicate_tweets(candidates, *group_keys, "user_id", "event_time")
    )
    post_stats = posts.groupBy(*group_keys).agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count("*").alias("tweets"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    hashtags = (
        explode_mentions(posts)
        .groupBy(*group_keys)
        .agg(F.collect_set("hashtag").alias("hashtags"))
    )
    return (
        post_stats.filter(F.col("accounts") >= min_accounts)
        .join(hashtags, group_keys, "left")
        .withColumn("hashtags", F.sort_array(array_or_empty(F.col("hashtags"))))
    )
