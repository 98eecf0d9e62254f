"""Hashtag data quality checks: spelling variants and mismatches with the tweet text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score
from tagtide.functions.text import (
    normalize_hashtag,
    sorted_distinct_hashtags,
    extract_hashtags,
    array_or_empty,
)
from tagtide.operators.messages import with_column_no_pushdown
from tagtide.operators.tweets import explode_mentions


def find_spelling_variants(tweets: DataFrame) -> DataFrame:
    """Find hashtags with multiple spellings and report the most frequent spelling of each.

    Mentions are aggregated first, so each distinct spelling is normalized only once.
    """
    spelling_counts = explode_mentions(tweets).groupBy("hashtag").count()
    return (
        with_column_no_pushdown(
            spelling_counts, "canonical", normalize_hashtag(F.col("hashtag"))
        )
        .filter(F.col("canonical") != "")
        .groupBy("canonical")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("mentions"),
            top_name_by_score("hashtag", "count").alias("top_spelling"),
            F.max("count").alias("top_mentions"),
        )
        .filter(F.col("spellings") >= 2)
    )


def find_content_mismatches(tweets: DataFrame) -> DataFrame:
    """Find tweets whose text and `hashtags` array disagree, with the hashtags unique to each."""
    content_hashtags = array_or_empty(extract_hashtags(F.col("content")))
    listed_hashtags = array_or_empty(F.col("hashtags"))
    return (
        with_column_no_pushdown(tweets, "written", content_hashtags)
        .select(
            "record_id",
            sorted_distinct_hashtags(F.array_except("written", listed_hashtags)).alias(
                "only_in_content"
            ),
            sorted_distinct_hashtags(F.array_except(listed_hashtags, "written")).alias(
                "only_in_list"
            ),
        )
        .filter(F.size("only_in_content") + F.size("only_in_list") > 0)
        .distinct()
    )
