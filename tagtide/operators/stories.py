"""Track stories (groups of hashtags that burst together) across windows.

Within a window, bursting hashtags that co-occur in tweets form a cluster. Clusters in consecutive
windows are linked if they share a hashtag, and each set of linked clusters forms a story.
Both groupings are connected components, each computed for all windows at once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import HOUR, TIME_FORMAT
from tagtide.graph.components import connected_components
from tagtide.operators.cooccurrence import build_baskets, count_pairs
from tagtide.operators.trends import detect_bursts
from tagtide.operators.tweets import (
    deduplicate_tweets,
    explode_mentions,
    select_timestamped_tweets,
)
from tagtide.operators.windows import with_window_start
from tagtide.schemas import TIME
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)


def track_stories(
    tweets: DataFrame,
    window_duration: timedelta = HOUR,
    min_tweets: int = 3,
    min_score: float = 2.0,
    min_overlap: float = 0.1,
    known_since: datetime | None = None,
) -> DataFrame:
    """Return one row per window and bursting hashtag in a story, with its cluster.

    A burst requires at least `min_tweets` tweets and a `trends.detect_bursts` score of at least
    `min_score`, based on the hashtag's history from `known_since` on. Two hashtags are linked if
    they co-occur in at least two tweets and in at least a `min_overlap` fraction of each one's
    tweets. Stories made up only of single-hashtag clusters are excluded.

    A story is identified by `story_start` (its first window) and `story` (its smallest hashtag in
    that window). A `cluster` is identified by its smallest hashtag. `change` is the cluster's
    transition from the previous window: born, merged, split, grew, shrank or held. `fades` is true
    if the cluster has no successor. Every window is scored; if `known_since` is set,
    `baseline_windows` shows which scores have an incomplete baseline.
    """
    windowed_tweets = materialize(
        deduplicate_tweets(
            with_window_start(select_timestamped_tweets(tweets), window_duration),
            "window_start",
        )
    )
    mentions = explode_mentions(windowed_tweets)
    volumes = mentions.groupBy("window_start", "hashtag").agg(
        F.count("*").alias("volume")
    )
    bursts = detect_bursts(
        volumes, min_tweets, min_score, window_duration, known_since=known_since
    )
    metric_columns = ["volume", "baseline_windows"] if known_since else ["volume"]
    burst_nodes = materialize_with_metrics(bursts.select(_node(), *metric_columns))
    members = materialize(
        _find_components(
            burst_nodes.rows,
            _build_cooccurrence_edges(mentions, burst_nodes, min_overlap),
        )
        .select("node", F.col("group").alias("cluster"))
        .join(burst_nodes.lookup, "node")
    )
    clusters = members.groupBy("cluster").agg(F.sum("volume").alias("cluster_volume"))
    transitions = materialize(_link_consecutive_clusters(members, window_duration))
    story_clusters = _classify_cluster_changes(clusters, transitions).join(
        _assign_stories(members, transitions), "cluster"
    )
    return members.join(prepare_lookup(story_clusters, burst_nodes), "cluster").select(
        F.col("story.window_start").alias("story_start"),
        F.col("story.hashtag").alias("story"),
        "node.window_start",
        F.col("cluster.hashtag").alias("cluster"),
        "change",
        "fades",
        "cluster_volume",
        "node.hashtag",
        *metric_columns,
    )


def _node() -> Column:
    return F.struct("window_start", "hashtag").alias("node")


def _encode_node(column: str) -> Column:
    """Encode a node as an order-preserving string: fixed-width window start, then hashtag."""
    return F.concat(
        F.col(column)["window_start"].cast("string"), F.col(column)["hashtag"]
    ).alias(column)


def _decode_node(column: str) -> Column:
    window_start = F.substring(column, 1, len(TIME_FORMAT)).cast(TIME)
    hashtag = F.substr(column, F.lit(len(TIME_FORMAT) + 1))
    return F.struct(window_start.alias("window_start"), hashtag.alias("hashtag")).alias(
        column
    )


def _find_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find connected components, treating each isolated node as its own component."""
    edges_with_loops = edges.union(nodes.select("node", "node")).toDF(
        "source", "target"
    )
    members = connected_components(
        edges_with_loops.select(_encode_node("source"), _encode_node("target"))
    )
    return members.select(_decode_node("node"), _decode_node("group"))


def _build_cooccurrence_edges(
    mentions: DataFrame, burst_nodes: MaterializedResult, min_overlap: float
) -> DataFrame:
    bursts_per_tweet = (
        mentions.select("record_id", _node())
        .join(burst_nodes.lookup, "node", "semi")
        .groupBy("record_id")
        .agg(F.sort_array(F.collect_list("node")).alias("hashtags"))
    )
    volumes = burst_nodes.lookup.select("node", "volume")
    return (
        count_pairs(build_baskets(bursts_per_tweet), min_tweets=2)
        .join(volumes.toDF("hashtag_a", "volume_a"), "hashtag_a")
        .join(volumes.toDF("hashtag_b", "volume_b"), "hashtag_b")
        .filter(
            F.col("pair_tweets") / F.greatest("volume_a", "volume_b") >= min_overlap
        )
        .select("hashtag_a", "hashtag_b")
    )


def _link_consecutive_clusters(
    members: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Return (`parent`, `cluster`) pairs from consecutive windows that share a hashtag."""
    current_members = members.select("node.*", "cluster")
    previous_members = current_members.withColumn(
        "window_start", F.col("window_start") + window_duration
    )
    return (
        previous_members.withColumnRenamed("cluster", "parent")
        .join(current_members, ["window_start", "hashtag"])
        .select("parent", "cluster")
        .distinct()
    )


def _assign_stories(members: DataFrame, transitions: DataFrame) -> DataFrame:
    """Map each `cluster` to its `story`, keeping only stories with a multi-hashtag cluster."""
    is_representative = F.col("node") == F.col("cluster")
    stories = _find_components(members.filter(is_representative), transitions).toDF(
        "cluster", "story"
    )
    multi_hashtag_clusters = (
        members.filter(~is_representative).select("cluster").distinct()
    )
    return stories.join(
        stories.join(multi_hashtag_clusters, "cluster").select("story").distinct(),
        "story",
    )


def _classify_cluster_changes(clusters: DataFrame, transitions: DataFrame) -> DataFrame:
    child_counts = transitions.groupBy("parent").agg(F.count("*").alias("children"))
    parent_stats = (
        transitions.join(child_counts, "parent")
        .join(clusters.toDF("parent", "parent_volume"), "parent")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("parents"),
            F.max("children").alias("siblings"),
            F.sum("parent_volume").alias("parent_volume"),
        )
    )
    change_type = (
        F.when(F.col("parents").isNull(), "born")
        .when(F.col("parents") > 1, "merged")
        .when(F.col("siblings") > 1, "split")
        .when(F.col("cluster_volume") > F.col("parent_volume"), "grew")
        .when(F.col("cluster_volume") < F.col("parent_volume"), "shrank")
        .otherwise("held")
    )
    return (
        clusters.join(parent_stats, "cluster", "left")
        .join(child_counts.withColumnRenamed("parent", "cluster"), "cluster", "left")
        .withColumns({"change": change_type, "fades": F.col("children").isNull()})
        .select(*clusters.columns, "change", "fades")
    )
