"""Check parity between streaming and batch results for the same records, after dropping late data.

The stream aggregates its records by arrival minute, and the watermark is applied to those
counts (see `operators.lateness`). Spark's own watermark advances once per micro-batch, so the
records it drops would depend on processing speed rather than on the data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import WATERMARK_DELAY
from tagtide.operators.lateness import (
    with_arrival_minute,
    is_late,
    with_high_water_mark,
)
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.windows import (
    with_window_start,
    summary_aggregates,
    explode_count_events,
    summarize_windows,
)
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import StreamSettings, start_merge_stream
from tagtide.tables.layouts import Layout
from tagtide.tables.parquet import ParquetTable


def _merge_arrival_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*ARRIVAL_COUNTS.key).agg(
        F.sum("count").alias("count"), F.max("event_time").alias("event_time")
    )


ARRIVAL_COUNTS = Layout(
    schema_of(
        minute=TIME, window_start=TIME, hashtag=TEXT, count=LONG, event_time=TIME
    ),
    key=("minute", "window_start", "hashtag"),
    merge=_merge_arrival_counts,
)


def start_arrival_counts(
    records: DataFrame, tallies: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Count tweets and mentions per arrival minute and window into an `ARRIVAL_COUNTS` table."""
    events = explode_count_events(
        with_arrival_minute(with_window_start(decode_timed_tweets(records)))
    )
    increments = events.withColumn("count", F.lit(1)).select(
        *ARRIVAL_COUNTS.schema.names
    )
    return start_merge_stream(increments, tallies, settings)


def compare_with_batch(
    tallies: DataFrame, records: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compare each window's tweet count and top hashtag: streamed `tallies` vs. batch `records`."""
    stream_summaries = (
        with_high_water_mark(tallies)
        .filter(~is_late(delay))
        .groupBy("window_start", "hashtag")
        .agg(F.sum("count").alias("count"))
        .groupBy("window_start")
        .agg(*summary_aggregates())
    )
    stream_df, batch_df = (
        summaries.select(
            "window_start",
            F.col("total_tweets").alias(f"{side}_tweets"),
            F.col("most_popular_hashtag").alias(f"{side}_top_hashtag"),
        )
        for side, summaries in [
            ("stream", stream_summaries),
            ("batch", summarize_windows(decode_timed_tweets(records))),
        ]
    )
    same_top_hashtag = F.col("stream_top_hashtag").eqNullSafe(
        F.col("batch_top_hashtag")
    )
    return (
        stream_df.join(batch_df, "window_start", "full")
        .fillna(0, ["stream_tweets", "batch_tweets"])
        .select(
            "window_start",
            "stream_tweets",
            "batch_tweets",
            "stream_top_hashtag",
            "batch_top_hashtag",
            (F.col("stream_tweets") == F.col("batch_tweets")).alias(
                "same_record_count"
            ),
            same_top_hashtag.alias("same_top_hashtag"),
        )
    )
