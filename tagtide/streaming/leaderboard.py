"""Live hashtag leaderboard over a one-hour window that slides every 15 minutes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import HOUR, WINDOW, to_interval_string
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.ranking import top_per_group
from tagtide.operators.tweets import explode_mentions
from tagtide.operators.windows import window_end
from tagtide.schemas import INT, LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import (
    StreamSettings,
    filter_to_affected_windows,
    compute_running_counts,
    start_update_stream,
)
from tagtide.tables.layouts import Layout, Table, WriteId

LEADERBOARD = Layout(
    schema_of(
        window_start=TIME, window_end=TIME, position=INT, hashtag=TEXT, count=LONG
    ),
    key=("window_start", "position"),
)


def start_leaderboard(
    records: DataFrame,
    board: Table,
    settings: StreamSettings,
    size: int = 10,
    length: timedelta = HOUR,
    slide: timedelta = WINDOW,
) -> StreamingQuery:
    """Maintain the top `size` hashtags per sliding window in a `LEADERBOARD` table.

    Counts never decrease, so only a window's previous top hashtags and those just updated need
    to be ranked. Rows are keyed by position, so a hashtag that drops out is overwritten.
    """
    board.create()
    window = F.window(
        "event_time", to_interval_string(length), to_interval_string(slide)
    )
    mentions = explode_mentions(
        decode_timed_tweets(records).withColumn("window_start", window["start"])
    )
    if settings.max_lateness is not None:
        # State eviction is based on a window's first slide, so extend it to cover the full window.
        settings = replace(
            settings, max_lateness=settings.max_lateness + length - slide
        )
    key_cols = ["window_start", "hashtag"]
    counts = compute_running_counts(
        mentions, key_cols, settings, period=("window_start", slide)
    )

    def get_top_hashtags(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["window_start"], [F.desc("count"), "hashtag"], size
        )

    def write_batch(updates: DataFrame, write_id: WriteId) -> None:
        candidates = (
            filter_to_affected_windows(board, updates)
            .select(*key_cols, "count")
            .union(get_top_hashtags(updates).select(*key_cols, "count"))
            .groupBy(*key_cols)
            .agg(F.max("count").alias("count"))
        )
        board.upsert(
            get_top_hashtags(candidates).select("*", window_end(length)), write_id
        )

    return start_update_stream(counts, write_batch, settings)
