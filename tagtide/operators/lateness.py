"""Late data analysis: use arrival times to simulate what a watermark would drop.

These operators model a stream that triggers once per clock minute. Each tweet is compared with a
watermark that trails the maximum event time of all earlier minutes. Results depend only on the
data, not on the micro-batch boundaries of a real run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.functions.times import (
    MINUTE,
    WATERMARK_DELAY,
    period_start,
    seconds_between,
)
from tagtide.operators.windows import with_window_start, window_end
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 10, 15, 30, 60, 360, 1440)


def with_arrival_minute(df: DataFrame) -> DataFrame:
    """Add `minute`, the arrival time truncated to the minute."""
    return df.withColumn("minute", period_start("arrived_at", MINUTE))


def with_high_water_mark(df: DataFrame) -> DataFrame:
    """Add `high_water`: the maximum `event_time` of any earlier `minute`, null for the first.

    The running maximum is partitioned by day and carried forward between days, so each task
    processes at most one day of minutes or one row per day.
    """
    max_per_minute = materialize_with_metrics(
        df.groupBy("minute").agg(F.max("event_time").alias("latest"))
    )
    minutes = max_per_minute.rows.withColumn("day", F.to_date("minute"))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_max = (
        minutes.groupBy("day")
        .agg(F.max("latest").alias("latest"))
        .select(
            "day",
            F.max("latest").over(preceding_rows.orderBy("day")).alias("before_today"),
        )
    )
    intraday_max = F.max("latest").over(
        preceding_rows.partitionBy("day").orderBy("minute")
    )
    high_water_marks = minutes.join(prior_days_max, "day").select(
        "minute", F.greatest("before_today", intraday_max).alias("high_water")
    )
    return df.join(prepare_lookup(high_water_marks, max_per_minute), "minute")


def is_late(delay: timedelta = WATERMARK_DELAY) -> Column:
    """Check whether the watermark (`high_water` minus `delay`) has closed the row's window."""
    return F.coalesce(window_end() <= F.col("high_water") - delay, F.lit(False))


def find_late_tweets(
    tweets: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the distinct timestamped tweets that arrived late, with their window and watermark."""
    watermark = F.col("high_water") - delay
    return (
        with_high_water_mark(with_arrival_minute(with_window_start(tweets)))
        .filter(is_late(delay))
        .select(
            *tweets.columns,
            "window_start",
            watermark.alias("watermark"),
            seconds_between(window_end(), watermark).alias("seconds_behind"),
        )
        .distinct()
    )


def sweep_watermark_delays(
    tweets: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the dropped tweets and affected windows for each candidate watermark delay."""
    arrival_counts = materialize(
        with_arrival_minute(with_window_start(tweets))
        .groupBy("minute", "window_start")
        .agg(F.count("*").alias("tweets"), F.max("event_time").alias("event_time"))
    )
    dropped_aggs = [
        F.sum(F.when(is_late(minutes * MINUTE), F.col("tweets"))).alias(
            f"dropped_{minutes}"
        )
        for minutes in delay_minutes
    ]
    per_window = (
        with_high_water_mark(arrival_counts)
        .groupBy("window_start")
        .agg(F.sum("tweets").alias("tweets"), *dropped_aggs)
    )

    def build_drop_metrics(minutes: int) -> Column:
        dropped_tweets = sum_or_zero(f"dropped_{minutes}")
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            dropped_tweets.alias("dropped_tweets"),
            F.count(f"dropped_{minutes}").alias("affected_windows"),
            F.coalesce(dropped_tweets / F.sum("tweets"), F.lit(0.0)).alias(
                "dropped_share"
            ),
        )

    return per_window.agg(
        F.array(*map(build_drop_metrics, delay_minutes)).alias("sweep")
    ).select(F.inline("sweep"))
