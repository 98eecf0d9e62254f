"""Suggest hashtags for a tweet based on its words.

The model is a table of word-to-hashtag association rules. A rule's weight is a smoothed
P(hashtag | word) - P(hashtag), and a tweet's candidate hashtags are ranked by the sum of their
weights. Common words do not raise the probability of any hashtag, so they produce no rules
and add no rows to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import fixed_point_sum
from tagtide.functions.text import array_or_empty
from tagtide.models.training import rank_top_hashtags, hold_out_latest_day
from tagtide.operators.tweets import explode_mentions, tokenize_tweets
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics

# Smoothing pseudocount for weights: extra uninformative tweets assumed to contain the word.
_PRIOR_TWEETS = 20


def train_suggester(
    tweets: DataFrame, model_path: str, min_weight: float = 0.02
) -> None:
    """Mine and save the rules with at least two supporting tweets and at least `min_weight`."""
    tokenized = materialize(tokenize_tweets(tweets))
    share = (F.count("*") / max(tokenized.count(), 1)).alias("share")
    hashtag_shares = materialize_with_metrics(
        explode_mentions(tokenized).groupBy("hashtag").agg(share)
    )
    hashtag_shares.rows.write.parquet(f"{model_path}/hashtags")
    tokens = tokenized.select(F.explode("words").alias("word"), "hashtags")
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("word_tweets"))
    excess_count = F.col("count") - F.col("word_tweets") * F.col("share")
    weight = excess_count / (F.col("word_tweets") + _PRIOR_TWEETS)
    rules = (
        explode_mentions(tokens)
        .groupBy("word", "hashtag")
        .count()
        .filter(F.col("count") >= 2)
        .join(prepare_lookup(word_counts), "word")
        .join(hashtag_shares.lookup, "hashtag")
        .select("word", "hashtag", weight.alias("weight"))
        .filter(F.col("weight") >= min_weight)
    )
    rules.write.parquet(f"{model_path}/rules")


def suggest_hashtags(tweets: DataFrame, model_path: str, limit: int = 5) -> DataFrame:
    """Return each tweet's `suggestions`, best first, padded with the most frequent hashtags."""
    reader = tweets.sparkSession.read
    most_frequent = reader.parquet(f"{model_path}/hashtags").orderBy(
        F.desc("share"), "hashtag"
    )
    fallback = F.lit([row.hashtag for row in most_frequent.take(limit)]).cast(
        "array<string>"
    )
    tokenized = materialize(tokenize_tweets(tweets))
    scores = (
        tokenized.select("record_id", F.explode("words").alias("word"))
        .join(prepare_lookup(reader.parquet(f"{model_path}/rules")), "word")
        .groupBy("record_id", "hashtag")
        .agg(fixed_point_sum(F.col("weight")).alias("score"))
    )
    top_hashtags = rank_top_hashtags(scores, "record_id", [F.desc("score")], limit)
    padded = F.slice(F.array_union(array_or_empty(F.col("best")), fallback), 1, limit)
    return tokenized.join(top_hashtags, "record_id", "left").select(
        "record_id", padded.alias("suggestions")
    )


def backtest_suggestions(tweets: DataFrame, model_path: str) -> DataFrame:
    """Train on tweets before the latest arrival date and suggest hashtags for that date."""
    train_df, test_df = hold_out_latest_day(tweets)
    train_suggester(train_df, model_path)
    return suggest_hashtags(test_df, model_path)
