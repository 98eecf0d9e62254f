"""Count hashtags after deduplicating messages resent by the producer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.text import sha256_digest
from tagtide.functions.times import WINDOW
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.tweets import explode_mentions
from tagtide.operators.windows import with_window_start, window_end
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import (
    StreamSettings,
    is_new_key,
    compute_running_counts,
    start_update_stream,
)
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable


def _merge_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("window_start", window_end(), "hashtag")
    return grouped.agg(F.sum("count").alias("count"))


DISTINCT_TWEET_COUNTS = Layout(
    schema_of(window_start=TIME, window_end=TIME, hashtag=TEXT, count=LONG),
    key=("window_start", "hashtag"),
    merge=_merge_counts,
)


def start_distinct_counts(
    records: DataFrame, counts: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate records by payload and add their mentions to a `DISTINCT_TWEET_COUNTS` table.

    Payload digests are tracked with a stateful aggregation rather than `dropDuplicates`: partial
    aggregation combines duplicates before the shuffle instead of sending them all to one task.
    """
    counts.create()
    tweets = with_window_start(decode_timed_tweets(records)).withColumn(
        "digest", sha256_digest(F.col("value"))
    )
    key_cols = ["digest", "window_start", "hashtags"]
    payload_counts = compute_running_counts(
        tweets, key_cols, settings, is_new_key(), period=("event_time", WINDOW)
    )

    def write_batch(updates: DataFrame, write_id: WriteId) -> None:
        new_payloads = updates.filter("is_new").withColumn("count", F.lit(1))
        counts.upsert(_merge_counts(explode_mentions(new_payloads)), write_id)

    return start_update_stream(payload_counts, write_batch, settings)
