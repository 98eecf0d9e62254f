"""Predict which hashtags outside a window's top-N chart will enter it within the next hour.

The model is a logistic regression on how close a hashtag is to the chart cutoff, its recent
volume, and how often it has charted before.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import DAY, HOUR
from tagtide.models.training import (
    UNTIL_CONVERGED,
    feature_vector,
    fit_and_save,
    latest_midnight,
)
from tagtide.operators.ranking import top_per_group
from tagtide.operators.trends import (
    ranking_order,
    hashtag_range_frame,
    series_window_spec,
)
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics

HORIZON = HOUR

_FEATURES = (
    "level",
    "entry_level",
    "level_hour",
    "level_day",
    "level_ever",
    "charted_hour",
    "charted_day",
    "charted_ever",
    "active_ever",
)


def build_breakout_examples(volumes: DataFrame, chart_size: int = 10) -> DataFrame:
    """Build features and the `broke_out` label for hashtags outside each window's chart.

    Only the label uses windows later than the row's own.
    """
    chart = materialize_with_metrics(
        top_per_group(volumes, ["window_start"], ranking_order(), chart_size)
    )
    cutoff_df = chart.rows.groupBy("window_start").agg(
        F.log1p(F.min("volume")).alias("entry_level")
    )
    times_charted = F.count("position")
    zero_offset = timedelta(0)
    columns = {
        "broke_out": times_charted.over(
            hashtag_range_frame(timedelta.resolution, HORIZON)
        )
        > 0,
        "level": F.log1p("volume"),
        "active_ever": F.log1p(F.count("*").over(series_window_spec("hashtag"))),
    }
    lookback_windows = {
        "hour": hashtag_range_frame(-HOUR, zero_offset),
        "day": hashtag_range_frame(-DAY, zero_offset),
        "ever": series_window_spec("hashtag"),
    }
    for name, window_spec in lookback_windows.items():
        columns[f"level_{name}"] = F.log1p(F.sum("volume").over(window_spec))
        columns[f"charted_{name}"] = F.log1p(times_charted.over(window_spec))
    return (
        volumes.join(chart.lookup.drop("volume"), ["window_start", "hashtag"], "left")
        .withColumns(columns)
        .filter(F.col("position").isNull())
        .join(prepare_lookup(cutoff_df, chart), "window_start")
        .drop("position")
    )


def train_breakout_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model on `build_breakout_examples` rows whose label is known, and save it."""
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=UNTIL_CONVERGED
    )
    fit_and_save(regression, examples, _FEATURES, F.col("broke_out"), model_path)


def predict_breakouts(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's `probability` for each `build_breakout_examples` row."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(examples.select("*", feature_vector(_FEATURES))).select(
        "window_start",
        "hashtag",
        "volume",
        "broke_out",
        vector_to_array("probability")[1].alias("probability"),
    )


def backtest_breakouts(volumes: DataFrame, model_path: str) -> DataFrame:
    """Train on labels that are final before the latest date, then predict that date's windows."""
    volumes = materialize(volumes)
    split_time = latest_midnight(volumes, "window_start")
    examples = materialize(build_breakout_examples(volumes))
    train_breakout_model(
        examples.filter(F.col("window_start") + HORIZON < split_time), model_path
    )
    return predict_breakouts(
        examples.filter(F.col("window_start") >= split_time), model_path
    )
