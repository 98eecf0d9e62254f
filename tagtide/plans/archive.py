"""Windowed count, summary and late-data queries over the tweet archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.times import DAY
from tagtide.jobs.mention_index import MentionIndex
from tagtide.operators import arrivals, lateness, sketches, windows
from tagtide.operators.tweets import select_timestamped_tweets
from tagtide.plans.fragments import (
    ARCHIVED_TWEETS,
    count_log_sql,
    window_counts_sql,
    window_summaries_sql,
    with_high_water_mark_sql,
)
from tagtide.scratch import new_work_dir, write_and_read
from tagtide.sources.datasets import Dataset


def _load_timestamped_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_timestamped_tweets(Dataset(spark, data_dir).tweets())


def window_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per 15-minute window and hashtag."""
    return windows.hashtag_counts(_load_timestamped_tweets(spark, data_dir)).drop(
        "timestamp"
    )


WINDOW_HASHTAG_COUNTS_SQL = f"SELECT * FROM {window_counts_sql(ARCHIVED_TWEETS)}"


def minute_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute count log that a stream would have written for the archive."""
    return windows.count_hashtags_by_minute(_load_timestamped_tweets(spark, data_dir))


MINUTE_HASHTAG_COUNTS_SQL = f"SELECT * FROM {count_log_sql(ARCHIVED_TWEETS)}"


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tweet count, distinct hashtag count and top hashtag per 15-minute window."""
    return windows.summarize_windows(_load_timestamped_tweets(spark, data_dir))


WINDOW_SUMMARY_SQL = f"SELECT * FROM {window_summaries_sql(ARCHIVED_TWEETS)}"


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day from its tweets, since distinct counts cannot be summed across windows."""
    return windows.summarize_windows(_load_timestamped_tweets(spark, data_dir), DAY)


DAILY_SUMMARY_SQL = f"""
    WITH by_day AS (
        SELECT hashtags, event_time::DATE::TIMESTAMP AS window_start,
               event_time::DATE + INTERVAL 1 DAY AS window_end
        FROM {ARCHIVED_TWEETS})
    SELECT * FROM {window_summaries_sql("by_day")}"""


def window_hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of distinct hashtag lists and hashtag sets per window."""
    return windows.count_hashtag_lists(_load_timestamped_tweets(spark, data_dir))


WINDOW_HASHTAG_LISTS_SQL = f"""
    SELECT window_start, count(*) AS total_tweets, count(DISTINCT hashtags) AS unique_lists,
           count(DISTINCT list_sort(list_distinct(hashtags))) AS unique_sets
    FROM {ARCHIVED_TWEETS} GROUP BY ALL"""


def window_hashtag_lists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hashtag lists per window, with a standard error of 5%."""
    return sketches.estimate_list_counts(Dataset(spark, data_dir).tweets())


def distinct_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hashtags and authors per window, hour, day and all time.

    The per-window sketches are persisted and then rolled up.
    """
    window_sketches = sketches.build_window_sketches(Dataset(spark, data_dir).tweets())
    return sketches.roll_up_sketches(
        write_and_read(window_sketches, new_work_dir(spark, "sketches"))
    )


def hashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mention table, with one row per entry in each tweet's hashtag list."""
    index = MentionIndex(spark, new_work_dir(spark, "mentions"))
    index.build(Dataset(spark, data_dir).tweets())
    return index.lookup()


HASHTAG_MENTIONS_SQL = f"""
    SELECT DISTINCT * FROM (
        SELECT record_id, generate_subscripts(hashtags, 1)::INTEGER AS position,
               unnest(hashtags) AS hashtag, event_time, user_id, location
        FROM {ARCHIVED_TWEETS})
    WHERE hashtag IS NOT NULL"""


def late_tweet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets that a 10-minute watermark would drop and save the full rows for backfill."""
    late_tweets = lateness.find_late_tweets(_load_timestamped_tweets(spark, data_dir))
    return write_and_read(late_tweets, new_work_dir(spark, "late-tweets")).select(
        "record_id",
        "arrived_at",
        "event_time",
        "window_start",
        "watermark",
        "seconds_behind",
    )


LATE_TWEET_AUDIT_SQL = f"""
    SELECT DISTINCT record_id, arrived_at, event_time, window_start,
           high_water - INTERVAL 10 MINUTE AS watermark,
           date_diff('second', window_end, watermark) AS seconds_behind
    FROM {with_high_water_mark_sql(ARCHIVED_TWEETS)} WHERE window_end <= watermark"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets that each candidate watermark delay would drop."""
    return lateness.sweep_watermark_delays(_load_timestamped_tweets(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""
    SELECT delay_minutes, count(record_id) AS dropped_tweets,
           count(DISTINCT window_start) AS affected_windows,
           dropped_tweets / greatest((SELECT count(*) FROM {ARCHIVED_TWEETS}), 1) AS dropped_share
    FROM (SELECT unnest([0, 1, 5, 10, 15, 30, 60, 360, 1440]) AS delay_minutes)
    LEFT JOIN {with_high_water_mark_sql(ARCHIVED_TWEETS)}
        ON date_diff('second', window_end, high_water) >= 60 * delay_minutes
    GROUP BY delay_minutes"""


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delays of tweets per arrival hour."""
    return sketches.estimate_arrival_delays(Dataset(spark, data_dir).tweets())


def window_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tweet count and top hashtag at window end, 10 minutes later, and with all data."""
    return arrivals.measure_window_completeness(
        _load_timestamped_tweets(spark, data_dir)
    )


def _summaries_after_sql(minutes: int) -> str:
    cutoff = f"window_end + INTERVAL {minutes} MINUTE"
    return window_summaries_sql(f"(FROM {ARCHIVED_TWEETS} WHERE arrived_at < {cutoff})")


WINDOW_SETTLING_SQL = f"""
    SELECT window_start,
           coalesce(e.total_tweets, 0) AS tweets_at_end, e.most_popular_hashtag AS top_at_end,
           coalesce(g.total_tweets, 0) AS tweets_after_grace,
           g.most_popular_hashtag AS top_after_grace,
           f.total_tweets AS tweets_finally, f.most_popular_hashtag AS top_finally
    FROM {window_summaries_sql(ARCHIVED_TWEETS)} f
    LEFT JOIN {_summaries_after_sql(0)} e USING (window_start)
    LEFT JOIN {_summaries_after_sql(10)} g USING (window_start)"""


def sender_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose clocks run ahead or were never set."""
    return arrivals.detect_clock_skew(_load_timestamped_tweets(spark, data_dir))


SENDER_CLOCK_AUDIT_SQL = f"""
    SELECT user_id, count(*) AS tweets, count(*) FILTER (event_time > arrived_at) AS early_tweets,
           max(date_sub('second', arrived_at, event_time))
               FILTER (event_time > arrived_at) AS lead_seconds,
           count(*) FILTER (event_time < arrived_at - INTERVAL 365 DAY) AS unset_clock_tweets
    FROM {ARCHIVED_TWEETS} WHERE user_id <> ''
    GROUP BY user_id HAVING early_tweets + unset_clock_tweets > 0"""
