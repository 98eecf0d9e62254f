"""Shared streaming utilities: settings, query lifecycle helpers and running counts."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tagtide.functions.times import MINUTE, as_instant, to_interval_string
from tagtide.operators.messages import encode_messages
from tagtide.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    shuffle_partitions,
    run_concurrently,
)
from tagtide.sources.topics import Topic
from tagtide.tables.layouts import Table, WriteId
from tagtide.tables.parquet import ParquetTable

BatchWriter = Callable[[DataFrame, WriteId], None]

MAX_LISTED_WINDOWS = 1000

# Keep state on executor disks rather than on the heap, and upload only changes on commit.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    checkpoint: the job's dedicated directory on durable storage; a restart resumes from it.
    trigger_interval: the time between micro-batches.
    drain: process the available records and then stop, instead of running indefinitely.
    max_lateness: how long state is retained for late records. With None, every record is counted
        however late it is, and the state grows with the job's result. Otherwise a watermark evicts
        old state and drops later records. Do not add or remove it once a checkpoint exists.
    max_earliness: when a watermark is set, exclude tweets whose event time is more than this far
        ahead of their arrival; `archive.start_early_tweets` quarantines them. Without it, a single
        producer whose clock is a year ahead closes every window of that year.
    """

    checkpoint: str
    trigger_interval: timedelta = MINUTE
    drain: bool = False
    max_lateness: timedelta | None = None
    max_earliness: timedelta | None = None


@dataclass(frozen=True)
class Output:
    """A result table and the topic to which every written row is published.

    journal: the write-ahead log directory for jobs that increment the table's totals.
    """

    table: Table
    topic: Topic
    journal: str | None = None

    def write(
        self, df: DataFrame, schema: StructType, write_id: WriteId | None = None
    ) -> None:
        """Upsert, then publish, so that no message refers to a row that was never stored."""
        self.table.upsert(df, write_id)
        self.announce(df, schema)

    def announce(self, df: DataFrame, schema: StructType) -> None:
        """Publish rows that are already stored in the table, using the message `schema`."""
        self.topic.publish(encode_messages(df, schema, *self.table.layout.key))


def start(
    stream: DataFrame, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    """Start the `writer` for `stream` with the checkpoint and trigger from `settings`."""
    if settings.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=to_interval_string(settings.trigger_interval)
        )
    spark = stream.sparkSession
    partition_conf = {SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
    with default_settings(spark, _STATE_DEFAULTS | partition_conf):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def start_append_stream(
    stream: DataFrame,
    path: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append the stream's rows to a Parquet directory with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return start(stream, writer.partitionBy(*partition_by), settings)


def start_foreach_batch(
    stream: DataFrame, write_batch: BatchWriter, settings: StreamSettings
) -> StreamingQuery:
    """Call `write_batch` on each non-empty micro-batch. A failed batch is replayed on restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            write_batch(batch_df, _make_write_id(batch_df, batch_id))

    return start(stream, stream.writeStream.foreachBatch(process_batch), settings)


def start_merge_stream(
    stream: DataFrame,
    table: ParquetTable,
    settings: StreamSettings,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge each micro-batch, exactly once, into a table whose layout defines `merge`.

    `condense` aggregates a micro-batch into table rows and defaults to that merge function. The
    table is the job's only state, so late records are always counted and no eviction is needed.
    """
    table.create()
    condense = condense or table.layout.merge
    return start_foreach_batch(
        stream,
        lambda batch_df, write_id: table.upsert(condense(batch_df), write_id),
        settings,
    )


def start_update_stream(
    aggregates: DataFrame, write_batch: BatchWriter, settings: StreamSettings
) -> StreamingQuery:
    """Call `write_batch` with the rows of a streaming aggregation updated by each micro-batch."""

    def process_batch(updated_df: DataFrame, batch_id: int) -> None:
        updated_df.persist()
        try:
            # count() evaluates every partition, which is required for the state to be committed.
            if updated_df.count():
                write_batch(updated_df, _make_write_id(updated_df, batch_id))
        finally:
            updated_df.unpersist()

    writer = aggregates.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(aggregates, writer, settings)


def make_concurrent_writer(*writers: BatchWriter) -> BatchWriter:
    """Return a writer that runs independent `writers` concurrently and fails if any of them does."""

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        run_concurrently(
            batch_df.sparkSession,
            *(partial(writer, batch_df, write_id) for writer in writers),
        )

    return write_batch


def _make_write_id(batch_df: DataFrame, batch_id: int) -> WriteId:
    """Pair the query and batch IDs. A new checkpoint resets batch IDs but gets a new query ID."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return WriteId(query_id, batch_id)


def await_all(*queries: StreamingQuery, at_most: timedelta | None = None) -> None:
    """Wait until all queries finish, one fails or the timeout expires, then stop them all."""
    deadline = (
        float("inf") if at_most is None else time.monotonic() + at_most.total_seconds()
    )
    running = list(queries)
    try:
        while running and time.monotonic() < deadline:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def with_watermark(
    stream: DataFrame, time_column: str, settings: StreamSettings
) -> DataFrame:
    """Derive an `instant` column from `time_column` and watermark it with a `max_lateness` delay.

    A new query's watermark starts at the Unix epoch, so earlier timestamps, which unset clocks in
    time zones behind UTC do send, would be late immediately. They are clamped to just after the
    epoch and expire with it instead.
    """
    event_time = F.col(time_column)
    if settings.max_earliness is not None:
        stream = stream.filter(
            event_time <= F.col("arrived_at") + settings.max_earliness
        )
    instant = F.greatest(as_instant(event_time), F.timestamp_seconds(F.lit(1)))
    delay = to_interval_string(settings.max_lateness)
    return stream.withColumn("instant", instant).withWatermark("instant", delay)


def compute_running_counts(
    events: DataFrame,
    keys: Sequence[str],
    settings: StreamSettings,
    *extra_aggs: Column,
    period: tuple[str, timedelta],
) -> DataFrame:
    """Compute the running `count` of events per key, along with any `extra_aggs`.

    `period` gives the time column and the duration of the window that each key belongs to. With
    `max_lateness` set, a key's state is evicted that long after its window ends.
    """
    group_columns: list[Column | str] = list(keys)
    if settings.max_lateness is not None:
        time_column, duration = period
        events = with_watermark(events, time_column, settings)
        group_columns.append(F.window("instant", to_interval_string(duration)))
    # In a stream, current_timestamp is fixed per micro-batch and stays the same on replay.
    timestamped_df = events.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*group_columns)
        .agg(F.count("*").alias("count"), *extra_aggs)
        .drop("window")
    )


def is_new_key() -> Column:
    """Return a `compute_running_counts` aggregate that is true in a key's first micro-batch."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def filter_to_affected_windows(table: Table, updated_df: DataFrame) -> DataFrame:
    """Return the table's rows for the windows present in `updated_df`.

    A micro-batch usually affects few windows. Pushing them down as a filter lets the scan drop all
    other rows before the table's parts are merged; a large backlog falls back to a semi join.
    """
    windows = updated_df.select("window_start").distinct()
    window_rows = windows.select(F.col("window_start").cast("string")).take(
        MAX_LISTED_WINDOWS + 1
    )
    if not 0 < len(window_rows) <= MAX_LISTED_WINDOWS:
        return table.read().join(windows, "window_start", "semi")
    return table.read_windows([row.window_start for row in window_rows])
