"""Sessionize hashtag mentions into episodes of continuous activity that fixed windows would split.

Spark's session windows either emit a session only after the watermark closes it, or rewrite
every session on every trigger. Episodes can be merged in any order, so each micro-batch is
merged into a table instead. This keeps open episodes visible and includes late mentions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import MINUTE, period_start
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.tweets import explode_mentions
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import StreamSettings, start_merge_stream
from tagtide.tables.layouts import Layout
from tagtide.tables.parquet import ParquetTable

SESSION_GAP = 15 * MINUTE


def _episode_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("mentions").alias("mentions"),
    ]


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each hashtag's activity intervals that overlap or are at most `SESSION_GAP` apart.

    Intervals that start in the same time bucket of that length always merge. Pre-aggregating
    them leaves at most one row per bucket to sort, even for the most frequent hashtag.
    """
    pre_aggregated = spells.groupBy(
        "hashtag", period_start("first_time", SESSION_GAP)
    ).agg(*_episode_aggregates())
    window_spec = Window.partitionBy("hashtag").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pre_aggregated.withColumn(
            "resumes", F.col("first_time") > max_previous_end + SESSION_GAP
        )
        .withColumn("episode", F.count_if("resumes").over(window_spec))
        .groupBy("hashtag", "episode")
        .agg(*_episode_aggregates())
        .drop("episode")
    )


EPISODES = Layout(
    schema_of(hashtag=TEXT, first_time=TIME, last_time=TIME, mentions=LONG),
    key=("hashtag", "first_time"),
    merge=join_spells,
)


def start_episodes(
    records: DataFrame, episodes: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain each hashtag's episodes, including open ones, in an `EPISODES` table."""
    mention_intervals = explode_mentions(decode_timed_tweets(records)).select(
        "hashtag",
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("mentions"),
    )
    return start_merge_stream(mention_intervals, episodes, settings)
