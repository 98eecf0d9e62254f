"""Counts and summaries per arrival minute, for consumers that need incremental results.

A write covers all records that arrived in one clock minute and is timestamped with its end.
Grouping by arrival time rather than by trigger keeps the logs deterministic when a job catches
up on a backlog or a minute spans two micro-batches. Here `max_lateness` also applies to
arrival time, so it bounds the state without dropping tweets with old event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.functions.text import sha256_digest
from tagtide.functions.times import MINUTE
from tagtide.operators.messages import encode_messages, decode_timed_tweets
from tagtide.operators.windows import (
    to_count_log_rows,
    with_window_start,
    with_written_at,
    explode_count_events,
)
from tagtide.schemas import COUNT_MESSAGE, SUMMARY_MESSAGE, SUMMARY_ROW, TIME, schema_of
from tagtide.streaming.runtime import (
    BatchWriter,
    Output,
    StreamSettings,
    is_new_key,
    compute_running_counts,
    start_update_stream,
    make_concurrent_writer,
)
from tagtide.streaming.summaries import RunningSummaries
from tagtide.tables.layouts import Layout, Table, WriteId

SUMMARY_LOG = Layout(
    StructType(schema_of(written_at=TIME).fields + SUMMARY_ROW.fields),
    key=("written_at", "window_start"),
)


def start_minute_logs(
    records: DataFrame,
    counts: Output | None,
    summaries: Output | None,
    settings: StreamSettings,
    summary_log: Table | None = None,
) -> StreamingQuery:
    """Write per-minute counts, summaries or both from a single read of the tweet stream.

    counts: a `COUNT_LOG` table that receives each write's mentions per window and hashtag.
    summaries: a `WINDOW_SUMMARIES` table that holds each window's latest write. Every write's
        summary is published. `unique_hashtags` is the number of distinct hashtag lists.
    summary_log: a `SUMMARY_LOG` table that stores every write's summary. Requires `summaries`.
    """
    if not summaries and (summary_log or not counts):
        raise ValueError(
            "give counts, summaries or both; a summary log needs summaries"
        )
    tweets = with_written_at(with_window_start(decode_timed_tweets(records)))
    key_cols = ["written_at", "window_start", "hashtag"]
    events = explode_count_events(tweets)
    writers = [_make_count_writer(counts)] if counts else []
    if summaries:
        key_cols = [*key_cols, "list"]
        events = _explode_count_events_with_lists(tweets)
        writers.append(
            _make_summary_writer(records.sparkSession, settings, summaries, summary_log)
        )
    running_counts = compute_running_counts(
        events, key_cols, settings, is_new_key(), period=("arrived_at", MINUTE)
    )
    return start_update_stream(
        running_counts, make_concurrent_writer(*writers), settings
    )


def with_last_write_flag(summary_log: DataFrame) -> DataFrame:
    """Add `is_last` to flag each window's latest write, the one stored in the summary table."""
    last_writes = summary_log.groupBy("window_start").agg(
        F.max("written_at").alias("last_write")
    )
    return summary_log.join(last_writes, "window_start").select(
        *summary_log.columns,
        (F.col("written_at") == F.col("last_write")).alias("is_last"),
    )


def _explode_count_events_with_lists(tweets: DataFrame) -> DataFrame:
    """Apply `explode_count_events` and add a row for each tweet that has a hashtag list.

    The extra row holds the digest of that list in the `list` column.
    """
    events = explode_count_events(
        tweets.withColumn("list", sha256_digest(F.to_json("hashtags")))
    )
    null_digest = F.lit(None).cast("binary")
    is_tweet_with_list = F.col("hashtag").isNull() & F.col("list").isNotNull()
    digests = F.when(is_tweet_with_list, F.array(null_digest, "list")).otherwise(
        F.array(null_digest)
    )
    return events.withColumn("list", F.explode(digests))


def _make_count_writer(counts: Output) -> BatchWriter:
    counts.table.create()

    def write_batch(updates: DataFrame, write_id: WriteId) -> None:
        counts.write(to_count_log_rows(updates), COUNT_MESSAGE, write_id)

    return write_batch


def _make_summary_writer(
    spark: SparkSession,
    settings: StreamSettings,
    summaries: Output,
    summary_log: Table | None,
) -> BatchWriter:
    summaries.table.create()
    if summary_log:
        summary_log.create()
    running_summaries = RunningSummaries(spark, settings, SUMMARY_LOG.key, "list")

    def write_batch(updates: DataFrame, write_id: WriteId) -> None:
        minute_summaries = running_summaries.advance(updates, write_id).persist()
        try:
            updated_summaries = minute_summaries.join(
                updates.select(*SUMMARY_LOG.key).distinct(), [*SUMMARY_LOG.key]
            )
            latest = F.max_by(F.struct(*SUMMARY_ROW.names), "written_at").alias(
                "latest"
            )
            summaries.table.upsert(
                minute_summaries.groupBy("window_start").agg(latest).select("latest.*"),
                write_id,
            )
            if summary_log:
                summary_log.upsert(updated_summaries, write_id)
            summaries.topic.publish(
                encode_messages(updated_summaries, SUMMARY_MESSAGE, "window_start")
            )
        finally:
            minute_summaries.unpersist()

    return write_batch
