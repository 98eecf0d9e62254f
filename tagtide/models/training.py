"""Shared helpers for model training and scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.ranking import top_per_group

# MLlib requires an iteration limit; this one is so high that the convergence tolerance ends the fit.
UNTIL_CONVERGED = 2**31 - 1

_MAX_LOG_COUNT = math.log(2**63)


def latest_midnight(df: DataFrame, time_col: str) -> Column:
    """Return the start of the latest date in `time_col` as a literal, or null if `df` is empty."""
    return F.lit(df.agg(F.to_date(F.max(time_col))).first()[0]).cast("timestamp_ntz")


def hold_out_latest_day(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tweets into (train, test), holding out the latest arrival date as the test set."""
    is_train = F.col("arrived_at") < latest_midnight(tweets, "arrived_at")
    return tweets.filter(is_train), tweets.filter(~is_train)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named numeric columns into the `features` vector that MLlib expects."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    return array_to_vector(values).alias("features")


def log_to_count(prediction_col: str) -> Column:
    """Convert a predicted ln(1 + count) to a finite, non-negative count."""
    return F.expm1(
        F.least(F.greatest(prediction_col, F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    path: str,
) -> None:
    """Fit a model and save it to `path`. `examples` is scanned multiple times.

    If `examples` is empty, the model is fitted to a single row of zeros and predicts zero, so
    that a job does not fail on a table's first day.
    """
    train_df = examples.select(*features, label.cast("double").alias("label"))
    if train_df.isEmpty():
        zeros = (F.lit(0.0).alias(name) for name in train_df.columns)
        train_df = train_df.sparkSession.range(1).select(*zeros)
    estimator.fit(train_df.select(feature_vector(features), "label")).save(path)


def rank_top_hashtags(
    scored: DataFrame, group_col: str, order: Sequence[Column], limit: int
) -> DataFrame:
    """Collect the top `limit` hashtags per `group_col`, sorted by `order`, into the array `best`."""
    ranked = F.sort_array(F.collect_list(F.struct("position", "hashtag")))
    return (
        top_per_group(scored, [group_col], [*order, "hashtag"], limit)
        .groupBy(group_col)
        .agg(ranked["hashtag"].alias("best"))
    )
