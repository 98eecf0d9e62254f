"""Compare tweet arrival time with event time to measure late data and clock skew."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score
from tagtide.functions.times import DAY, WATERMARK_DELAY, seconds_between
from tagtide.operators.tweets import has_author
from tagtide.operators.windows import (
    with_window_start,
    explode_count_events,
    window_end,
)


def measure_window_completeness(
    tweets: DataFrame, grace: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return each window's tweet count and top hashtag at its end, after `grace`, and with all data.

    Shows how long a dashboard should mark a window's live metrics as provisional.
    """
    stage_counts = {
        "at_end": F.count_if(F.col("arrived_at") < window_end()),
        "after_grace": F.count_if(F.col("arrived_at") < window_end() + grace),
        "finally": F.count("*"),
    }
    is_tweet = F.col("hashtag").isNull()

    def build_metrics(stage: str) -> list[Column]:
        has_mentions = F.bool_or(~is_tweet & (F.col(stage) > 0))
        return [
            F.sum(F.when(is_tweet, F.col(stage))).alias(f"tweets_{stage}"),
            F.when(has_mentions, top_name_by_score("hashtag", stage)).alias(
                f"top_{stage}"
            ),
        ]

    return (
        explode_count_events(with_window_start(tweets))
        .groupBy("window_start", "hashtag")
        .agg(*(count.alias(stage) for stage, count in stage_counts.items()))
        .groupBy("window_start")
        .agg(*(metric for stage in stage_counts for metric in build_metrics(stage)))
    )


def detect_clock_skew(
    tweets: DataFrame, unset_after: timedelta = 365 * DAY
) -> DataFrame:
    """Find accounts with event times after arrival, or more than `unset_after` before it.

    Future timestamps advance the watermark and cause other tweets to be dropped as late; use
    their maximum lead to tune a stream's `max_earliness`. Timestamps from unset clocks open
    windows in the distant past.
    """
    event_time = F.col("event_time")
    arrived_at = F.col("arrived_at")
    is_early = event_time > arrived_at
    return (
        tweets.filter(has_author())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("tweets"),
            F.count_if(is_early).alias("early_tweets"),
            F.max(F.when(is_early, seconds_between(arrived_at, event_time))).alias(
                "lead_seconds"
            ),
            F.count_if(event_time < arrived_at - unset_after).alias(
                "unset_clock_tweets"
            ),
        )
        .filter(F.col("early_tweets") + F.col("unset_clock_tweets") > 0)
    )
