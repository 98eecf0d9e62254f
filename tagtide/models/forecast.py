"""Forecast each hashtag's volume one window ahead.

All hashtags share one linear model. Its features are a hashtag's mean level, ln(1 + volume), over
lookback periods from the last window to its full history, and at the same hour on other days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide.functions.times import DAY, HOUR, WINDOW, to_microseconds
from tagtide.models.training import (
    feature_vector,
    fit_and_save,
    log_to_count,
    latest_midnight,
)
from tagtide.operators.series import zero_fill_windows
from tagtide.operators.trends import series_window_spec
from tagtide.scratch import materialize

MIN_ACTIVE_WINDOWS = 24

_ZERO_OFFSET = timedelta(0)
_HORIZONS = {
    "last_window": WINDOW,
    "last_hour": HOUR,
    "last_4_hours": 4 * HOUR,
    "last_day": DAY,
}
_FEATURES = (*_HORIZONS, "whole_past", "same_hour")


def established_hashtags(
    volumes: DataFrame, min_windows: int = MIN_ACTIVE_WINDOWS
) -> DataFrame:
    """Return hashtags with enough history to train on: at least `min_windows` active windows."""
    return (
        volumes.groupBy("hashtag")
        .count()
        .filter(F.col("count") >= min_windows)
        .select("hashtag")
    )


def build_forecast_examples(volumes: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Build one row per window for each of `hashtags`, with features from earlier windows only.

    Rolling means use differences of cumulative sums, since Spark would re-aggregate a sliding
    frame for every row.
    """

    def frame_older_than(age: timedelta, *partition_cols: Column) -> WindowSpec:
        end = -to_microseconds(age) - 1
        return series_window_spec("hashtag", *partition_cols).rangeBetween(
            Window.unboundedPreceding, end
        )

    def rolling_mean(lookback: timedelta) -> Column:
        level_sum, window_count = (
            agg.over(frame_older_than(_ZERO_OFFSET))
            - agg.over(frame_older_than(lookback))
            for agg in (F.sum("level"), F.count("level"))
        )
        return F.try_divide(level_sum, window_count)

    features = {name: rolling_mean(lookback) for name, lookback in _HORIZONS.items()}
    features["whole_past"] = F.avg("level").over(frame_older_than(_ZERO_OFFSET))
    features["same_hour"] = F.avg("level").over(
        frame_older_than(_ZERO_OFFSET, F.hour("window_start"))
    )
    return (
        zero_fill_windows(volumes, hashtags)
        .withColumn("level", F.log1p("volume"))
        .withColumns(features)
        .withColumns(
            {name: F.coalesce(name, "whole_past", F.lit(0.0)) for name in features}
        )
        .drop("level")
    )


def train_forecaster(examples: DataFrame, model_path: str) -> None:
    """Fit the model on `build_forecast_examples` rows and save it."""
    regression = LinearRegression(solver="normal", regParam=1e-4)
    fit_and_save(regression, examples, _FEATURES, F.log1p("volume"), model_path)


def forecast(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the actual `volume` and saved model's `forecast` per `build_forecast_examples` row."""
    model = LinearRegressionModel.load(model_path)
    return model.transform(examples.select("*", feature_vector(_FEATURES))).select(
        "window_start",
        "hashtag",
        "volume",
        log_to_count("prediction").alias("forecast"),
    )


def backtest_forecaster(volumes: DataFrame, model_path: str) -> DataFrame:
    """Train on the windows before the latest date, then forecast that date's windows."""
    volumes = materialize(volumes)
    is_training = F.col("window_start") < latest_midnight(volumes, "window_start")
    hashtags = established_hashtags(volumes.filter(is_training))
    examples = materialize(build_forecast_examples(volumes, hashtags))
    train_forecaster(examples.filter(is_training), model_path)
    return forecast(examples.filter(~is_training), model_path)
