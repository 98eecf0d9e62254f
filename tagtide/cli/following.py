"""CLI commands that run streaming analyses alongside the counting job and show their results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.cli.invocation import Invocation
from tagtide.schemas import SUMMARY_ROW
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC, TWEET_TOPIC
from tagtide.streaming import (
    alerts,
    closed_windows,
    deduplication,
    episodes,
    heavy_hitters,
    leaderboard,
    monitor,
    result_join,
)
from tagtide.streaming.runtime import await_all
from tagtide.tables.layouts import COUNT_TABLE, SUMMARY_TABLE, Layout


def _read_tweets(call: Invocation) -> list[DataFrame]:
    return [call.source.stream()]


def _read_tweets_and_history(call: Invocation) -> list[DataFrame]:
    return [call.source.stream(), call.counts.table.read()]


def _read_result_topics(call: Invocation) -> list[DataFrame]:
    return [call.counts.topic.stream(), call.summaries.topic.stream()]


def _read_all_topics(call: Invocation) -> list[DataFrame]:
    workspace = call.work
    if workspace.kafka_servers:
        topics = monitor.subscribe_to_all_topics(call.spark, workspace.kafka_servers)
        return [replace(topics, options=workspace.kafka_options).stream()]
    return [reduce(DataFrame.union, _read_tweets(call) + _read_result_topics(call))]


class StreamingAnalysis(NamedTuple):
    """A streaming job definition, started with `start(*inputs, target, settings)`.

    target: the layout of the table the job maintains, or the schema of the rows it appends.
    report: an optional transform that prepares the stored output for display.
    """

    start: Callable[..., StreamingQuery]
    inputs: Callable[[Invocation], list[DataFrame]]
    target: Layout | StructType
    report: Callable[[DataFrame], DataFrame] | None = None


ANALYSES = {
    "leaderboard": StreamingAnalysis(
        leaderboard.start_leaderboard, _read_tweets, leaderboard.LEADERBOARD
    ),
    "episodes": StreamingAnalysis(
        episodes.start_episodes, _read_tweets, episodes.EPISODES
    ),
    "distinct_counts": StreamingAnalysis(
        deduplication.start_distinct_counts,
        _read_tweets,
        deduplication.DISTINCT_TWEET_COUNTS,
    ),
    "heavy_hashtags": StreamingAnalysis(
        heavy_hitters.start_heavy_hitters,
        _read_tweets,
        heavy_hitters.COUNTERS,
        heavy_hitters.heavy_hashtags,
    ),
    "closed_windows": StreamingAnalysis(
        closed_windows.start_closed_summaries, _read_tweets, SUMMARY_ROW
    ),
    "new_hashtags": StreamingAnalysis(
        alerts.start_new_hashtags, _read_tweets_and_history, alerts.NEW_HASHTAGS
    ),
    "spike_alerts": StreamingAnalysis(
        alerts.start_spike_alerts, _read_tweets_and_history, alerts.SPIKE_ALERTS
    ),
    "result_pairs": StreamingAnalysis(
        result_join.start_result_join, _read_result_topics, result_join.RESULT_PAIR
    ),
    "topic_offsets": StreamingAnalysis(
        monitor.start_monitor,
        _read_all_topics,
        monitor.OFFSET_BLOCKS,
        monitor.partition_report,
    ),
}

RESULTS = (COUNT_TABLE, SUMMARY_TABLE, *ANALYSES)


def follow(call: Invocation) -> None:
    """Run streaming analyses, each writing to a sink named after it. If one fails, all stop."""
    queries = [
        _start_analysis(call, name) for name in dict.fromkeys(call.options.analyses)
    ]
    await_all(*queries, *call.keep_early_tweets(), at_most=call.options.duration)


def watch(call: Invocation) -> None:
    """Monitor all three topics, then report message volume and missing offsets per partition."""
    await_all(_start_analysis(call, "topic_offsets"), at_most=call.options.duration)
    _read_result(call, "topic_offsets").orderBy("topic", "msg_partition").show(
        1000, truncate=False
    )


def show(call: Invocation) -> None:
    """Print rows from a result table or streaming analysis, even while its job is running."""
    options = call.options
    _read_result(call, options.result).filter(options.where).show(
        options.rows, truncate=False
    )


def _start_analysis(call: Invocation, name: str) -> StreamingQuery:
    start, read_inputs, target, _ = ANALYSES[name]
    workspace = call.work
    sink = (
        workspace.table(name, target)
        if isinstance(target, Layout)
        else workspace.path(name)
    )
    return start(*read_inputs(call), sink, call.settings(name))


def _read_result(call: Invocation, name: str) -> DataFrame:
    if name not in ANALYSES:
        return (call.counts if name == COUNT_TABLE else call.summaries).table.read()
    _, _, target, build_report = ANALYSES[name]
    if isinstance(target, Layout):
        stored_df = call.work.table(name, target).read()
    else:
        stored_df = call.spark.read.schema(target).parquet(call.work.path(name))
    result = build_report(stored_df) if build_report else stored_df
    return (
        _mask_expected_offset_gaps(call, result) if name == "topic_offsets" else result
    )


def _mask_expected_offset_gaps(call: Invocation, report: DataFrame) -> DataFrame:
    """Set `missing_offsets` to null for file-based topics that have offset gaps by design."""
    topics = map(call.work.topic, (TWEET_TOPIC, COUNT_TOPIC, SUMMARY_TOPIC))
    expects_contiguous = ~F.col("topic").isin(
        [topic.name for topic in topics if topic.skips_offsets()]
    )
    return report.withColumn(
        "missing_offsets", F.when(expects_contiguous, F.col("missing_offsets"))
    )
