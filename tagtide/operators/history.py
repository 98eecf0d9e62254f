"""Analyses of the stored count table, which has one row per write, window and hashtag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.ranking import sort_and_number, top_per_group
from tagtide.scratch import prepare_lookup, materialize_with_metrics

NO_HASHTAG = "None"


def _get_top_rows(df: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with `position`, limiting before the single-partition window."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")


def top_hashtags(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hashtags by maximum count; `windows_appeared` is each one's row count."""
    per_hashtag = counts.groupBy("hashtag").agg(
        F.count("*").alias("windows_appeared"), F.max("count").alias("max_count")
    )
    order_by = [
        F.desc_nulls_last("max_count"),
        F.desc("windows_appeared"),
        F.asc("hashtag"),
    ]
    return _get_top_rows(per_hashtag, order_by, limit)


def active_windows(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the windows with the most rows. `unique_hashtags` counts a hashtag once per write."""
    per_window = counts.groupBy("window_start", "window_end").agg(
        F.count("*").alias("unique_hashtags"), F.max("count").alias("max_hashtag_count")
    )
    order_by = [
        F.desc("unique_hashtags"),
        F.asc_nulls_last("window_start"),
        F.asc_nulls_last("window_end"),
    ]
    return _get_top_rows(per_window, order_by, limit)


def _compute_peak_counts(counts: DataFrame) -> DataFrame:
    per_window = counts.groupBy("window_start", "hashtag")
    return per_window.agg(F.max("count").alias("count"), F.count("*").alias("records"))


def _count_desc_order() -> list[Column]:
    return [F.desc_nulls_last("count"), F.asc("hashtag")]


def hashtag_trends(counts: DataFrame) -> DataFrame:
    """Return each hashtag's peak count, `records` and `position` per window, in time order."""
    trends = sort_and_number(
        _compute_peak_counts(counts), ["window_start"], _count_desc_order()
    )
    return trends.withColumn("position", F.col("position").cast("int"))


def get_earliest_trends(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows of `hashtag_trends` without a full sort."""
    earliest = (
        _compute_peak_counts(counts)
        .orderBy("window_start", *_count_desc_order())
        .limit(limit)
    )
    numbered = top_per_group(earliest, ["window_start"], _count_desc_order(), limit)
    return numbered.drop("records").orderBy("window_start", "position")


def sum_counts_by_hashtag(counts: DataFrame) -> DataFrame:
    """Return each hashtag's number of `records` and total count (null if all counts are null)."""
    return counts.groupBy("hashtag").agg(
        F.count("*").alias("records"), F.sum("count").alias("total_count")
    )


def hashtag_rankings(counts: DataFrame) -> DataFrame:
    """Rank every hashtag by total and by maximum count, and compute the gap between the ranks.

    Ranks are computed from a histogram, so only distinct values are sorted. Their cardinality is
    low: d distinct counts require a total of about d * d / 2 mentions.
    """
    hashtag_stats = materialize_with_metrics(
        counts.filter(F.col("count").isNotNull())
        .groupBy("hashtag")
        .agg(F.sum("count").alias("total_count"), F.max("count").alias("max_count"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("measure").orderBy(F.desc("value"))
    )
    ranks = prepare_lookup(
        hashtag_stats.rows.unpivot([], ["total_count", "max_count"], "measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumn("rank", cumulative_count - F.col("count") + 1),
        hashtag_stats,
    )
    ranked = hashtag_stats.rows
    for measure, rank_col in [
        ("total_count", "rank_by_sum"),
        ("max_count", "rank_by_max"),
    ]:
        rank_lookup = ranks.filter(F.col("measure") == measure)
        ranked = ranked.join(
            rank_lookup.select("value", "rank").toDF(measure, rank_col), measure
        )
    return ranked.select(
        *hashtag_stats.rows.columns,
        "rank_by_sum",
        "rank_by_max",
        (F.col("rank_by_sum") - F.col("rank_by_max")).alias("rank_gap"),
    )


def compact_counts(counts: DataFrame) -> DataFrame:
    """Aggregate to one row per window and hashtag with its total, maximum and latest count."""
    return counts.groupBy("window_start", "hashtag").agg(
        F.max("window_end").alias("window_end"),
        F.count("*").alias("writes"),
        F.sum("count").alias("total_count"),
        F.max("count").alias("max_count"),
        F.max_by("count", "timestamp").alias("latest_count"),
        F.max("timestamp").alias("last_write"),
    )


def compute_window_totals(counts: DataFrame) -> DataFrame:
    """Sum a count log per window and hashtag, using the last write time as the timestamp."""
    totals = compact_counts(counts.filter(F.col("window_start").isNotNull()))
    renamed = totals.withColumnsRenamed(
        {"last_write": "timestamp", "total_count": "count"}
    )
    return renamed.select(*counts.columns)


def select_positive_volumes(counts: DataFrame) -> DataFrame:
    """Select positive counts with a window as `volume`. Window and hashtag pairs may repeat."""
    valid_counts = counts.filter(
        F.col("window_start").isNotNull() & (F.col("count") > 0)
    )
    return valid_counts.select(
        "window_start", "hashtag", F.col("count").alias("volume")
    )


def compute_window_volumes(counts: DataFrame) -> DataFrame:
    """Sum each hashtag's positive counts per window as `volume`.

    This is the input to the trend operators. Even a hot hashtag has at most one row per window,
    so they can process its whole time series in a single task.
    """
    per_window = select_positive_volumes(counts).groupBy("window_start", "hashtag")
    return per_window.agg(F.sum("volume").alias("volume"))
