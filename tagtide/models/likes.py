"""Predict the number of likes a tweet will receive.

Authors, hashtags, words, places and hours are target-encoded. The effect of an attribute value
is the mean deviation of its tweets' ln(1 + likes) from the global mean, smoothed towards zero
for rare values. A linear model then combines the five types of effect. The effects are stored
in a table and joined at scoring time, so the model scales to hundreds of millions of accounts.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.models.training import (
    feature_vector,
    fit_and_save,
    log_to_count,
    hold_out_latest_day,
)
from tagtide.operators.tweets import null_if_negative, tokenize_tweets
from tagtide.scratch import materialize

# Maximum number of effect rows to broadcast, at 40 bytes each.
MAX_BROADCAST_EFFECTS = 750_000

_KINDS = ("author", "hashtags", "words", "place", "hour")
_FEATURES = (*(f"{kind}_effect" for kind in _KINDS), "hashtag_count", "word_count")
_FOLDS = 5
# Smoothing pseudocount: the number of average tweets added to each attribute value.
_PRIOR_TWEETS = 3


def train_likes_model(tweets: DataFrame, model_path: str) -> None:
    """Train the model on tweets with a known like count and save it.

    The weights are fitted on out-of-fold effects to avoid target leakage: including a tweet's
    own likes in its effects would make rare attributes look far more predictive than they are.
    """
    attributes = materialize(_extract_attributes(tweets.filter(F.col("likes") >= 0)))
    global_mean = attributes.agg(F.avg(F.log1p("likes"))).first()[0]
    attribute_rows = _explode_attributes(attributes).withColumn(
        "fold", F.pmod(F.xxhash64("record_id"), F.lit(_FOLDS))
    )
    fold_stats = materialize(
        attribute_rows.groupBy("trait", "fold").agg(
            F.count("*").alias("tweets"),
            F.sum(F.log1p("likes") - F.lit(global_mean)).alias("excess"),
        )
    )
    effects = fold_stats.groupBy("trait").agg(
        _effect(F.sum("excess"), F.sum("tweets")), F.sum("tweets").alias("tweets")
    )
    effects.write.parquet(f"{model_path}/effects")

    residual_sum, tweet_count = (
        F.sum(name).over(Window.partitionBy("trait")) - F.col(name)
        for name in ("excess", "tweets")
    )
    out_of_fold = materialize(
        fold_stats.select("trait", "fold", _effect(residual_sum, tweet_count), "tweets")
    )
    examples = materialize(
        _build_examples(_join_effects(attribute_rows, out_of_fold, ["trait", "fold"]))
    )
    regression = LinearRegression(solver="normal", regParam=1e-3)
    fit_and_save(
        regression, examples, _FEATURES, F.log1p("likes"), f"{model_path}/weights"
    )


def predict_likes(tweets: DataFrame, model_path: str) -> DataFrame:
    """Return each tweet's actual `likes`, if known, and the saved model's `predicted_likes`."""
    effects = tweets.sparkSession.read.parquet(f"{model_path}/effects")
    model = LinearRegressionModel.load(f"{model_path}/weights")
    attribute_rows = _explode_attributes(materialize(_extract_attributes(tweets)))
    examples = _build_examples(_join_effects(attribute_rows, effects, ["trait"]))
    return model.transform(examples.select("*", feature_vector(_FEATURES))).select(
        "record_id", "likes", log_to_count("prediction").alias("predicted_likes")
    )


def backtest_likes(tweets: DataFrame, model_path: str) -> DataFrame:
    """Train on tweets before the latest arrival date and predict likes for that date."""
    train_df, test_df = hold_out_latest_day(tweets)
    train_likes_model(train_df, model_path)
    return predict_likes(test_df, model_path)


def _extract_attributes(tweets: DataFrame) -> DataFrame:
    """Return one row per tweet, with an array column for each attribute type in `_KINDS`."""
    return tokenize_tweets(tweets, "user_id", "location", "arrived_at", "likes").select(
        "record_id",
        null_if_negative("likes").alias("likes"),
        F.array("user_id").alias("author"),
        "hashtags",
        "words",
        F.array(F.lower(F.trim("location"))).alias("place"),
        F.array(F.hour("arrived_at").cast("string")).alias("hour"),
    )


def _explode_attributes(attributes: DataFrame) -> DataFrame:
    """Explode to one row per tweet and attribute value; `kind` is an index into `_KINDS`."""
    return (
        attributes.select("*", F.posexplode(F.array(*_KINDS)).alias("kind", "values"))
        .withColumn("value", F.explode("values"))
        .select(
            "record_id", "likes", "kind", F.xxhash64("kind", "value").alias("trait")
        )
    )


def _effect(residual_sum: Column, tweets: Column) -> Column:
    return (residual_sum / (tweets + _PRIOR_TWEETS)).alias("effect")


def _join_effects(
    attribute_rows: DataFrame, effects: DataFrame, key: list[str]
) -> DataFrame:
    """Left-join each attribute's `effect`, which is null for unseen values.

    The join key is skewed: a few common words, places and hours account for most rows. Their
    effects are broadcast, so only rows with rare attribute values are shuffled.
    """
    effect_count, total_rows = effects.agg(F.count("*"), F.sum("tweets")).first()
    if effect_count <= MAX_BROADCAST_EFFECTS:
        return attribute_rows.join(F.broadcast(effects.drop("tweets")), key, "left")
    is_common = F.col("tweets") >= total_rows / MAX_BROADCAST_EFFECTS
    joined = attribute_rows.join(
        F.broadcast(effects.filter(is_common).drop("tweets")), key, "left"
    )
    unmatched = joined.filter(F.col("effect").isNull()).drop("effect")
    return joined.filter(F.col("effect").isNotNull()).unionByName(
        unmatched.join(effects.filter(~is_common).drop("tweets"), key, "left")
    )


def _build_examples(attribute_effects: DataFrame) -> DataFrame:
    """Aggregate attribute effects into one row of `_FEATURES` per tweet."""
    is_kind = {kind: F.col("kind") == index for index, kind in enumerate(_KINDS)}
    effect_columns = (
        F.coalesce(F.avg(F.when(condition, F.col("effect"))), F.lit(0.0)).alias(
            f"{kind}_effect"
        )
        for kind, condition in is_kind.items()
    )
    return attribute_effects.groupBy("record_id", "likes").agg(
        *effect_columns,
        F.log1p(F.count_if(is_kind["hashtags"])).alias("hashtag_count"),
        F.log1p(F.count_if(is_kind["words"])).alias("word_count"),
    )
