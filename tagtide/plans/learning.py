"""Plans that train and save ML models. Predictive models score the held-out last day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import (
    breakouts,
    forecast,
    likes,
    recommendations,
    rhythms,
    suggestions,
    topics,
)
from tagtide.models.training import hold_out_latest_day
from tagtide.operators.history import compute_window_volumes
from tagtide.operators.tweets import has_author
from tagtide.scratch import new_work_dir, write_and_read
from tagtide.sources.datasets import Dataset


def hashtag_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each established hashtag's volume one window ahead."""
    volumes = compute_window_volumes(Dataset(spark, data_dir).stored_counts())
    return forecast.backtest_forecaster(volumes, new_work_dir(spark, "forecast-model"))


def breakout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a hashtag outside the top 10 enters it within an hour."""
    volumes = compute_window_volumes(Dataset(spark, data_dir).stored_counts())
    return breakouts.backtest_breakouts(volumes, new_work_dir(spark, "breakout-model"))


def daily_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group established hashtags into four clusters by hour-of-day usage profile."""
    volumes = compute_window_volumes(Dataset(spark, data_dir).stored_counts())
    return rhythms.cluster_daily_profiles(
        volumes, new_work_dir(spark, "rhythm-profiles")
    )


def likes_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tweet's like count from its author, hashtags, text, location and time."""
    tweets = Dataset(spark, data_dir).tweets()
    return likes.backtest_likes(tweets, new_work_dir(spark, "likes-model"))


def hashtag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five hashtags for each tweet based on its text."""
    tweets = Dataset(spark, data_dir).tweets()
    return suggestions.backtest_suggestions(
        tweets, new_work_dir(spark, "suggestion-model")
    )


def user_hashtag_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 hashtags per user, excluding those the user has already used."""
    train_df, _ = hold_out_latest_day(
        Dataset(spark, data_dir).tweets().filter(has_author())
    )
    recommendations_df = recommendations.recommend_hashtags(train_df)
    return write_and_read(recommendations_df, new_work_dir(spark, "recommendations"))


def trend_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each trending hashtag's topics with their top terms."""
    tweets = Dataset(spark, data_dir).tweets()
    return topics.fit_hashtag_topics(tweets, new_work_dir(spark, "topic-model"))
