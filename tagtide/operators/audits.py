"""Reconcile the result tables with each other and with the published messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score
from tagtide.functions.times import WINDOW, period_start, seconds_between
from tagtide.operators.history import compute_window_volumes
from tagtide.operators.messages import delivery_order
from tagtide.operators.repairs import decode_count_messages


def _is_distinct_from(left: str, right: str) -> Column:
    return ~F.col(left).eqNullSafe(F.col(right))


def audit_summaries(counts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compare each window's stored summary with one recomputed from `counts` and add a `status`."""
    recomputed = (
        compute_window_volumes(counts)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("counted_hashtags"),
            top_name_by_score("hashtag", "volume").alias("counted_top"),
        )
    )
    stored = summaries.select(
        "window_start",
        F.col("unique_hashtags").alias("stored_hashtags"),
        F.col("most_popular_hashtag").alias("stored_top"),
        F.lit(True).alias("is_stored"),
    )
    status = (
        F.when(F.col("is_stored").isNull(), "no_summary")
        .when(F.col("counted_hashtags").isNull(), "no_counts")
        .when(_is_distinct_from("counted_top", "stored_top"), "top_differs")
        .when(
            _is_distinct_from("counted_hashtags", "stored_hashtags"), "number_differs"
        )
        .otherwise("equal")
    )
    return recomputed.join(stored, "window_start", "full").select(
        "window_start",
        "counted_hashtags",
        "stored_hashtags",
        "counted_top",
        "stored_top",
        status.alias("status"),
    )


def reconcile_counts(count_records: DataFrame, counts: DataFrame) -> DataFrame:
    """Return published counts that are missing or mismatched in the count table, with a `status`."""
    published = (
        decode_count_messages(count_records)
        .filter("is_valid")
        .groupBy("timestamp", "hashtag", "window_start")
        .agg(F.max_by("count", delivery_order()).cast("long").alias("message_count"))
    )
    stored = counts.select(
        "timestamp",
        "hashtag",
        F.col("count").alias("stored_count"),
        F.col("window_start").alias("stored_window_start"),
        F.lit(True).alias("is_stored"),
    )
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(_is_distinct_from("window_start", "stored_window_start"), "other_window")
        .when(_is_distinct_from("message_count", "stored_count"), "count_differs")
    )
    return (
        published.join(stored, ["timestamp", "hashtag"], "left")
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .drop("is_stored")
    )


def find_key_collisions(count_log: DataFrame) -> DataFrame:
    """Find (timestamp, hashtag) keys that span multiple windows and collide in `STORED_COUNTS`.

    That table is last-write-wins, and row order within a write is undefined.
    `min_lost_mentions` is a lower bound on the loss, assuming the largest count is retained.
    """
    return (
        count_log.groupBy("timestamp", "hashtag")
        .agg(
            F.count("*").alias("windows"),
            F.sum("count").alias("mentions"),
            (F.sum("count") - F.max("count")).alias("min_lost_mentions"),
        )
        .filter(F.col("windows") > 1)
    )


def find_storage_gaps(
    counts: DataFrame, summaries: DataFrame, longer_than: timedelta = WINDOW
) -> DataFrame:
    """Find time ranges with no writes to the count table or no windows in the summary table.

    A qualifying gap cannot fit inside a period of length `longer_than`, so rows are first
    aggregated to each period's min and max timestamps, and only those aggregates are sorted.
    """
    timestamps = counts.select(
        F.lit("stored_counts").alias("table_name"), F.col("timestamp").alias("time")
    ).union(summaries.select(F.lit("stored_summaries"), "window_start"))
    period_bounds = timestamps.groupBy(
        "table_name", period_start("time", longer_than)
    ).agg(F.min("time").alias("first_after"), F.max("time").alias("last"))
    gap_start = F.lag("last").over(Window.partitionBy("table_name").orderBy("last"))
    return (
        period_bounds.select(
            "table_name", gap_start.alias("last_before"), "first_after"
        )
        .filter(F.col("first_after") > F.col("last_before") + longer_than)
        .withColumn(
            "gap_seconds", seconds_between(F.col("last_before"), F.col("first_after"))
        )
    )
