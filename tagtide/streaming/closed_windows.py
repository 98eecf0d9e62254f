"""Final window summaries, each emitted once when the watermark passes the end of the window."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import WATERMARK_DELAY, WINDOW, to_interval_string
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.windows import (
    with_window_start,
    summary_aggregates,
    explode_count_events,
    window_end,
)
from tagtide.schemas import SUMMARY_ROW
from tagtide.streaming.runtime import (
    StreamSettings,
    start_append_stream,
    with_watermark,
)


def start_closed_summaries(
    records: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append a `SUMMARY_ROW` for each window that closes, then evict its state.

    A window closes when the latest event time is `max_lateness` past its end. For this job,
    `max_lateness` defaults to ten minutes.
    """
    if settings.max_lateness is None:
        settings = replace(settings, max_lateness=WATERMARK_DELAY)
    tweets = with_watermark(
        with_window_start(decode_timed_tweets(records)), "event_time", settings
    )
    summaries = (
        explode_count_events(tweets)
        .groupBy(
            F.window("instant", to_interval_string(WINDOW)), "window_start", "hashtag"
        )
        .count()
        .groupBy("window", "window_start")
        .agg(*summary_aggregates())
        .withColumn("window_end", window_end())
    )
    return start_append_stream(summaries.select(*SUMMARY_ROW.names), path, settings)
