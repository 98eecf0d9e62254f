"""Approximate aggregations using fixed-size sketches, built before the shuffle and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import HOUR, SECOND, period_start, seconds_between
from tagtide.operators.series import explode_rollup_periods
from tagtide.operators.tweets import (
    has_author,
    explode_mentions,
    select_timestamped_tweets,
)
from tagtide.operators.windows import with_window_start, explode_count_events

# 2 ** 13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13
_LIST_STANDARD_ERROR = 0.05
_QUANTILE_ACCURACY = 10_000


def _distinct_sketch(values: Column) -> Column:
    """Build a HyperLogLog sketch, hashing values first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _SKETCH_BITS
    )


def _author() -> Column:
    return F.when(has_author(), F.col("user_id"))


def estimate_list_counts(tweets: DataFrame) -> DataFrame:
    """Count tweets and estimate the number of distinct hashtag lists per window."""
    # Spark skips null elements when hashing an array, so serialize to JSON to preserve them.
    approx_list_count = F.approx_count_distinct(
        F.to_json("hashtags"), _LIST_STANDARD_ERROR
    )
    return (
        with_window_start(select_timestamped_tweets(tweets))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("total_tweets"), approx_list_count.alias("unique_lists")
        )
    )


def estimate_reach(tweets: DataFrame) -> DataFrame:
    """Count mentions and estimate the number of distinct authors per hashtag."""
    approx_author_count = F.hll_sketch_estimate(_distinct_sketch(_author()))
    return (
        explode_mentions(tweets)
        .groupBy("hashtag")
        .agg(F.count("*").alias("mentions"), approx_author_count.alias("authors"))
    )


def build_window_sketches(tweets: DataFrame) -> DataFrame:
    """Count tweets and build mergeable hashtag and author sketches per window."""
    is_tweet = F.col("hashtag").isNull()
    return (
        explode_count_events(with_window_start(select_timestamped_tweets(tweets)))
        .groupBy("window_start")
        .agg(
            F.count_if(is_tweet).alias("tweets"),
            _distinct_sketch(F.col("hashtag")).alias("hashtag_sketch"),
            _distinct_sketch(F.when(is_tweet, _author())).alias("author_sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `build_window_sketches` output to window, hour, day and all-time counts."""
    measures = ["tweets", "hashtag_sketch", "author_sketch"]
    window_sketches = sketches.select(
        F.lit("window").alias("grain"),
        F.col("window_start").alias("period_start"),
        *measures,
    )
    rollup_sketches = sketches.withColumn(
        "hour", period_start("window_start", HOUR)
    ).select(explode_rollup_periods("hour"), *measures)
    return (
        window_sketches.unionByName(rollup_sketches)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tweets").alias("tweets"),
            F.hll_sketch_estimate(F.hll_union_agg("hashtag_sketch")).alias("hashtags"),
            F.hll_sketch_estimate(F.hll_union_agg("author_sketch")).alias("authors"),
        )
    )


def estimate_arrival_delays(tweets: DataFrame) -> DataFrame:
    """Compute approximate delay quantiles and the maximum delay per arrival hour, in seconds."""
    delay = seconds_between(F.col("event_time"), period_start("arrived_at", SECOND))
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        select_timestamped_tweets(tweets)
        .withColumn("delay", delay)
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("tweets"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )
