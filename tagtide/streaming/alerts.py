"""Detect new hashtags and volume spikes by comparing the live stream with stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import WINDOW
from tagtide.operators.history import select_positive_volumes
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.tweets import explode_mentions
from tagtide.operators.windows import with_window_start
from tagtide.schemas import DOUBLE, LONG, TEXT, TIME, schema_of
from tagtide.scratch import prepare_lookup
from tagtide.streaming.runtime import (
    StreamSettings,
    compute_running_counts,
    start_merge_stream,
    start_update_stream,
)
from tagtide.tables.layouts import Layout, Table, WriteId
from tagtide.tables.parquet import ParquetTable


def _merge_occurrences(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("hashtag").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("first_arrival").alias("first_arrival"),
        F.sum("mentions").alias("mentions"),
    )


NEW_HASHTAGS = Layout(
    schema_of(
        hashtag=TEXT, first_time=TIME, last_time=TIME, first_arrival=TIME, mentions=LONG
    ),
    key=("hashtag",),
    merge=_merge_occurrences,
)

SPIKE_ALERTS = Layout(
    schema_of(window_start=TIME, hashtag=TEXT, count=LONG, baseline=DOUBLE),
    key=("window_start", "hashtag"),
)


def start_new_hashtags(
    records: DataFrame,
    stored_counts: DataFrame,
    table: ParquetTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain running aggregates in a `NEW_HASHTAGS` table for hashtags not in `stored_counts`."""
    known_hashtags = prepare_lookup(stored_counts.select("hashtag").distinct())
    occurrences = explode_mentions(decode_timed_tweets(records)).select(
        "hashtag",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.col("arrived_at").alias("first_arrival"),
        F.lit(1).alias("mentions"),
    )

    def aggregate_new_hashtags(batch: DataFrame) -> DataFrame:
        return _merge_occurrences(batch).join(known_hashtags, "hashtag", "anti")

    return start_merge_stream(
        occurrences, table, settings, condense=aggregate_new_hashtags
    )


def start_spike_alerts(
    records: DataFrame,
    stored_counts: DataFrame,
    alerts: Table,
    settings: StreamSettings,
    min_count: int = 5,
    factor: int = 5,
) -> StreamingQuery:
    """Upsert a `SPIKE_ALERTS` row for each count above `factor` times the hashtag's stored mean.

    An alert is created in the micro-batch that crosses the threshold and updated as the count grows.
    """
    alerts.create()
    volumes = select_positive_volumes(stored_counts)
    num_windows = max(volumes.select("window_start").distinct().count(), 1)
    history = prepare_lookup(
        volumes.groupBy("hashtag").agg(F.sum("volume").alias("stored_volume"))
    )
    counts = compute_running_counts(
        explode_mentions(with_window_start(decode_timed_tweets(records))),
        ["window_start", "hashtag"],
        settings,
        period=("event_time", WINDOW),
    )

    def write_batch(updates: DataFrame, write_id: WriteId) -> None:
        stored_volume = F.coalesce("stored_volume", F.lit(0))
        spikes = (
            updates.filter(F.col("count") >= min_count)
            .join(history, "hashtag", "left")
            .filter(F.col("count") * num_windows > stored_volume * factor)
        )
        alerts.upsert(
            spikes.withColumn("baseline", stored_volume / num_windows), write_id
        )

    return start_update_stream(counts, write_batch, settings)
