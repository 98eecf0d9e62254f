"""Time series operations on the hashtag volumes from `history.compute_window_volumes`."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import HOUR, period_start
from tagtide.operators.ranking import number_rows
from tagtide.operators.trends import (
    ranking_order,
    hashtag_range_frame,
    series_window_spec,
)
from tagtide.schemas import TIME
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics
from tagtide.session import shuffle_partitions

MAX_MAJOR_HASHTAGS = 1000
_CORRELATION_EPSILON = 1e-9
_PRODUCT_SUMS_SCHEMA = (
    "a int, b int, shared_hours long, ab double, aa double, bb double"
)


def explode_rollup_periods(hour_col: str) -> Column:
    """Explode `hour_col` into hourly, daily and all-time rows of `grain` and `period_start`."""
    period_starts = {
        "hour": F.col(hour_col),
        "day": F.to_date(hour_col),
        "all": F.lit(None),
    }
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(grain).alias("grain"), start.cast(TIME).alias("period_start")
                )
                for grain, start in period_starts.items()
            )
        )
    )


def _with_hour(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("hour", period_start("window_start", HOUR))


def roll_up_volumes(volumes: DataFrame) -> DataFrame:
    """Roll up each hashtag's volume and share of total volume by hour, by day and for all time.

    All three grains share a single shuffle by hashtag.
    """
    rolled_up = materialize_with_metrics(
        _with_hour(volumes.repartition("hashtag"))
        .select("*", explode_rollup_periods("hour"))
        .groupBy("grain", "period_start", "hashtag")
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("windows"))
    )
    periods = rolled_up.rows.withColumn("period", F.struct("grain", "period_start"))
    totals = periods.groupBy("period").agg(F.sum("volume").alias("period_volume"))
    return (
        periods.join(prepare_lookup(totals, rolled_up), "period")
        .withColumn("share", F.col("volume") / F.col("period_volume"))
        .drop("period", "period_volume")
    )


def zero_fill_windows(volumes: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Return the volume of each of `hashtags` in every observed window, filling gaps with 0.

    Each row generates the zero rows up to its hashtag's next row. This runs after the
    repartition by hashtag, so the zero rows are never shuffled between executors.
    """
    window_index = materialize_with_metrics(
        number_rows(volumes.select("window_start").distinct(), [], ["window_start"])
    )
    window_spec = Window.partitionBy("hashtag").orderBy("position")
    fill_start = F.when(F.lag("position").over(window_spec).isNull(), 1).otherwise(
        F.col("position")
    )
    fill_end = F.lead("position", default=window_index.count + 1).over(window_spec) - 1
    volume = F.when(F.col("position") == F.col("filled"), F.col("volume")).otherwise(0)
    return (
        volumes.join(hashtags, "hashtag", "semi")
        .join(window_index.lookup, "window_start")
        .repartition(shuffle_partitions(volumes.sparkSession), "hashtag")
        .select(
            "hashtag",
            "position",
            "volume",
            F.sequence(fill_start, fill_end).alias("filled"),
        )
        .withColumn("filled", F.explode("filled"))
        .join(window_index.lookup.withColumnRenamed("position", "filled"), "filled")
        .select("hashtag", "window_start", volume.alias("volume"))
    )


def build_top_series(volumes: DataFrame, limit: int = 10) -> DataFrame:
    """Build zero-filled series for the top hashtags, with one-hour rolling and cumulative sums."""
    volumes = materialize(volumes)
    totals = volumes.groupBy("hashtag").agg(F.sum("volume").alias("volume"))
    top_hashtags = F.broadcast(
        totals.orderBy(*ranking_order()).limit(limit).select("hashtag")
    )
    trailing_hour = hashtag_range_frame(timedelta.resolution - HOUR, timedelta(0))
    return zero_fill_windows(volumes, top_hashtags).withColumns(
        {
            "hour_volume": F.sum("volume").over(trailing_hour),
            "running_volume": F.sum("volume").over(series_window_spec("hashtag")),
        }
    )


def compute_correlations(volumes: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly volumes for every pair of major hashtags.

    A major hashtag has at least 0.1% of total volume, so there are at most 1,000 and each hour
    is a vector with one entry per hashtag. Each task computes matrix products over its own hours
    and the partial results are summed, which avoids a self-join. Only hourly sums are used, so
    the output of `history.select_positive_volumes` is also a valid input.
    """
    hourly = materialize(
        _with_hour(volumes)
        .groupBy("hour", "hashtag")
        .agg(F.sum("volume").alias("volume"))
    )
    major_hashtags = materialize(_select_major_hashtags(hourly))
    hourly_vectors = (
        hourly.join(
            F.broadcast(major_hashtags.select("hashtag", "index")), "hashtag", "left"
        )
        .withColumn(
            "cell", F.when(F.col("index").isNotNull(), F.struct("index", "volume"))
        )
        .groupBy("hour")
        .agg(F.collect_list("cell").alias("cells"))
        .select("cells.index", "cells.volume")
    )
    means = np.array(
        [row.mean for row in major_hashtags.orderBy("index").take(MAX_MAJOR_HASHTAGS)]
    )
    num_hashtags = len(means)

    def compute_product_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cross_products = np.zeros((num_hashtags, num_hashtags))
        shared_hours = np.zeros((num_hashtags, num_hashtags))
        for batch in batches:
            matrix = np.zeros((len(batch), num_hashtags))
            for row, (indices, values) in enumerate(
                zip(batch["index"], batch["volume"])
            ):
                matrix[row, indices] = values
            centred, present = matrix - means, np.sign(matrix)
            cross_products += centred.T @ centred
            shared_hours += present.T @ present
        a, b = np.triu_indices(num_hashtags, 1)
        sum_squares = cross_products.diagonal()
        yield pd.DataFrame(
            {
                "a": a,
                "b": b,
                "shared_hours": shared_hours[a, b].astype(np.int64),
                "ab": cross_products[a, b],
                "aa": sum_squares[a],
                "bb": sum_squares[b],
            }
        )

    pairs = (
        hourly_vectors.mapInPandas(compute_product_sums, _PRODUCT_SUMS_SCHEMA)
        .groupBy("a", "b")
        .agg(
            F.sum("shared_hours").alias("shared_hours"),
            F.try_divide(F.sum("ab"), F.sqrt(F.sum("aa") * F.sum("bb"))).alias("r"),
        )
    )
    for side in ("a", "b"):
        name_lookup = major_hashtags.select(
            F.col("index").alias(side), F.col("hashtag").alias(f"hashtag_{side}")
        )
        pairs = pairs.join(F.broadcast(name_lookup), side)
    correlation = F.when(F.abs("r") <= _CORRELATION_EPSILON, 0.0).otherwise(F.col("r"))
    return pairs.select(
        "hashtag_a", "hashtag_b", "shared_hours", correlation.alias("correlation")
    )


def _select_major_hashtags(hourly: DataFrame) -> DataFrame:
    """Return the major hashtags with their mean hourly volume and an `index` ordered by name."""
    total_volume = hourly.agg(F.sum("volume")).scalar()
    num_hours = hourly.agg(F.count_distinct("hour")).scalar()
    return (
        hourly.groupBy("hashtag")
        .agg(F.sum("volume").alias("volume"))
        .where(F.col("volume") * MAX_MAJOR_HASHTAGS >= total_volume)
        .select(
            "hashtag",
            (F.row_number().over(Window.orderBy("hashtag")) - 1).alias("index"),
            (F.col("volume") / num_hours).alias("mean"),
        )
    )
