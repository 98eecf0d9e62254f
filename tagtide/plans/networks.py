"""Plans for hashtag network analysis: co-occurrence, audience overlap and concurrent bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.graph.communities import detect_communities
from tagtide.graph.components import connected_components
from tagtide.graph.pagerank import pagerank
from tagtide.operators import audiences, cooccurrence, stories
from tagtide.plans.fragments import mentions_sql, deduplicate_tweets_sql
from tagtide.sources.datasets import Dataset

_USES = f"uses AS (SELECT record_id, hashtag FROM {mentions_sql(deduplicate_tweets_sql('tweets'))})"

_PAIRS = """pairs AS (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS pair_tweets
    FROM uses a JOIN uses b ON a.record_id = b.record_id AND a.hashtag <> b.hashtag
    GROUP BY ALL HAVING pair_tweets >= 3)"""

_TAGGED_TWEETS = "(SELECT count(DISTINCT record_id) FROM uses)"


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.build_hashtag_edges(Dataset(spark, data_dir).tweets())


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for hashtag pairs that co-occur in at least three tweets."""
    return cooccurrence.compute_pair_lift(Dataset(spark, data_dir).tweets())


HASHTAG_PAIRS_SQL = f"""
    WITH {_USES}, {_PAIRS}, singles AS (SELECT hashtag, count(*) AS tweets FROM uses GROUP BY ALL)
    SELECT pairs.*, a.tweets AS tweets_a, b.tweets AS tweets_b,
           pair_tweets * {_TAGGED_TWEETS} / (tweets_a * tweets_b) AS lift
    FROM pairs JOIN singles a ON a.hashtag = hashtag_a JOIN singles b ON b.hashtag = hashtag_b
    WHERE hashtag_a < hashtag_b"""


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five hashtags."""
    return cooccurrence.find_frequent_itemsets(Dataset(spark, data_dir).tweets())


FREQUENT_HASHTAG_SETS_SQL = f"""
    WITH RECURSIVE {_USES},
    held (record_id, hashtags) AS (
        SELECT record_id, [hashtag] FROM uses
        UNION ALL
        SELECT held.record_id, list_append(hashtags, hashtag)
        FROM held JOIN uses ON uses.record_id = held.record_id AND hashtag > hashtags[-1]
        QUALIFY count(*) OVER (PARTITION BY hashtags, hashtag)
            >= greatest(5, {_TAGGED_TWEETS} / 2000))
    SELECT hashtags, len(hashtags)::INTEGER AS set_size, count(*) AS tweets,
           count(*) / {_TAGGED_TWEETS} AS support
    FROM held WHERE len(hashtags) BETWEEN 2 AND 5 GROUP BY hashtags"""


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph."""
    components = connected_components(_links(spark, data_dir))
    return components.select("node", "group", "size").toDF(
        "hashtag", "component", "component_size"
    )


HASHTAG_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_USES}, {_PAIRS},
    reachable (hashtag, other) AS (
        SELECT hashtag_a, hashtag_a FROM pairs
        UNION
        SELECT hashtag_b, other FROM reachable JOIN pairs ON hashtag = hashtag_a
        WHERE other < hashtag_b)
    SELECT hashtag, min(other) AS component,
           count(*) OVER (PARTITION BY component) AS component_size
    FROM reachable GROUP BY hashtag"""


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's weighted PageRank in the co-occurrence graph."""
    return pagerank(_links(spark, data_dir)).withColumnRenamed("node", "hashtag")


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the hashtag co-occurrence graph."""
    communities = detect_communities(_links(spark, data_dir))
    return communities.toDF("hashtag", "strength", "community", "community_size")


def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtag pairs with audience Jaccard similarity >= 0.5, with no false negatives."""
    return audiences.find_similar_audiences(Dataset(spark, data_dir).tweets())


AUDIENCE_OVERLAP_APPROX_SQL = f"""
    WITH members AS (
        SELECT hashtag, user_id, count(*) OVER (PARTITION BY hashtag) AS accounts
        FROM {mentions_sql("tweets")} WHERE user_id <> ''
        GROUP BY hashtag, user_id QUALIFY accounts >= 5)
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS shared_authors,
           count(*) / (a.accounts + b.accounts - count(*)) AS jaccard
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.hashtag < b.hashtag
    GROUP BY a.hashtag, b.hashtag, a.accounts, b.accounts HAVING jaccard >= 0.5"""


def trend_story_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly clusters of co-bursting hashtags as they grow, split, merge and fade."""
    tweets = Dataset(spark, data_dir).tweets()
    return stories.track_stories(
        tweets, known_since=tweets.agg(F.min("arrived_at")).first()[0]
    )
