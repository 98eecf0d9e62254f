"""Estimate the most frequent hashtags in an unbounded stream using a fixed number of counters.

The state is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters, each underestimates the true count by at most 1 / (k + 1) of all mentions,
regardless of record order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.tweets import explode_mentions
from tagtide.schemas import LONG, TEXT, schema_of
from tagtide.streaming.runtime import StreamSettings, start_foreach_batch
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable

CAPACITY = 1000

# One row per counter, plus a row with a null hashtag that holds the exact total of mentions.
COUNTERS = Layout(schema_of(hashtag=TEXT, count=LONG), key=("hashtag",))


def merge_counters(
    counters: DataFrame, new_mentions: DataFrame, capacity: int
) -> DataFrame:
    """Merge mentions into a summary, then decrement all counters until at most `capacity` remain."""
    batch_counts = (
        new_mentions.groupBy("hashtag").count().rollup("hashtag").sum("count")
    )
    is_total = F.col("hashtag").isNull()
    sort_order = [is_total.desc(), F.desc("count")]
    top_counters = (
        counters.union(batch_counts)
        .groupBy("hashtag")
        .agg(F.sum("count").alias("count"))
        .orderBy(*sort_order)
        .limit(capacity + 2)
    )
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("count", capacity + 2).over(global_window), F.lit(0)
    )
    decremented_count = F.col("count") - F.when(is_total, 0).otherwise(decrement)
    return top_counters.withColumn("count", decremented_count).filter(
        F.col("count") > 0
    )


def start_heavy_hitters(
    records: DataFrame,
    counters: ParquetTable,
    settings: StreamSettings,
    capacity: int = CAPACITY,
) -> StreamingQuery:
    """Maintain a `COUNTERS` table of at most `capacity` hashtags."""
    counters.create()

    def write_batch(batch: DataFrame, write_id: WriteId) -> None:
        counters.replace(merge_counters(counters.read(), batch, capacity), write_id)

    hashtags = explode_mentions(decode_timed_tweets(records)).select("hashtag")
    return start_foreach_batch(hashtags, write_batch, settings)


def heavy_hashtags(
    counters: DataFrame, min_share: float = 0.005, capacity: int = CAPACITY
) -> DataFrame:
    """Return every hashtag with at least `min_share` of all mentions.

    The result may include false positives within the error bound.
    """
    total = counters.filter(F.col("hashtag").isNull()).agg(F.max("count")).scalar()
    return counters.select(
        "hashtag",
        F.col("count").alias("estimated_mentions"),
        total.alias("total_mentions"),
    ).filter(
        F.col("hashtag").isNotNull()
        & (
            F.col("estimated_mentions")
            >= F.col("total_mentions") * (min_share - 1 / capacity)
        )
    )
