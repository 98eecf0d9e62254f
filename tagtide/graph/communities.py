"""Louvain community detection (Blondel et al., 2008) using joins and aggregations.

In each sweep, nodes move to the neighbouring community with the highest modularity gain. The
communities then become the nodes of a coarser graph, and the process repeats. Moves are
synchronous, so two neighbours could swap communities indefinitely. To prevent this oscillation,
each sweep ranks the communities and only allows moves to a higher-ranked one. Ranking is by
strength in a level's first sweep and pseudo-random afterwards. The pair of nodes with the highest
mutual gain therefore always merges, so the graph shrinks at every level.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.graph.edges import (
    to_directed_edges,
    compose_labels,
    assign_group_ids,
    relabel_edges,
)
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each `node` in `edges` with its `strength`, community (`group`) and community `size`.

    The algorithm stops only when no merge of two communities would increase modularity. It
    advances to the next level once the total gain of all candidate moves falls below `min_gain`
    or stops decreasing between sweeps.
    """
    labels = _community_labels(materialize(to_directed_edges(edges)), min_gain)
    return assign_group_ids(labels).select("node", "strength", "group", "size")


def _community_labels(
    edges: DataFrame, min_gain: float, seed: int = 0
) -> MaterializedResult:
    strengths = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    labels = materialize_with_metrics(
        strengths.withColumn("label", F.col("node")), volume=sum_or_zero("strength")
    )
    volume, gains = labels.measures["volume"], []
    while volume and (
        not gains or min_gain < gains[-1] < min(gains[:-1], default=math.inf)
    ):
        updated_labels = _run_local_move_sweep(
            edges, labels, volume, seed + len(gains), is_first=not gains
        )
        labels = materialize_with_metrics(updated_labels, gain=F.sum("gain"))
        gains.append(2 * labels.measures["gain"] / volume)
    if not any(gains):
        return labels
    grouped_edges = relabel_edges(edges, labels).groupBy("source", "target")
    coarse_edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
    return compose_labels(
        labels, _community_labels(coarse_edges, min_gain, seed + len(gains))
    )


def _run_local_move_sweep(
    edges: DataFrame, labels: MaterializedResult, volume: int, seed: int, is_first: bool
) -> DataFrame:
    """Return the labels after one sweep, with each node's best possible `gain` in weight units."""
    memberships = labels.lookup.select("node", "label", "strength")
    # Sum each node's edge weights per neighbouring community, always including its own.
    community_weights = (
        edges.filter(F.col("source") != F.col("target"))
        .join(memberships.withColumnRenamed("node", "target"), "target")
        .select(F.col("source").alias("node"), F.col("label").alias("option"), "weight")
        .union(labels.rows.select("node", "label", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    community_strengths = (
        labels.rows.groupBy("label").sum("strength").toDF("option", "total")
    )
    is_current = F.col("option") == F.col("label")
    strength_without_node = F.col("total") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    move_score = (
        F.col("weight")
        - F.col("strength").cast("double") * strength_without_node / volume
    )
    best_moves = (
        community_weights.join(memberships, "node")
        .join(prepare_lookup(community_strengths, labels), "option")
        .groupBy("node", "label", "strength")
        .agg(
            F.max(
                F.struct(move_score.alias("merit"), is_current, "total", "option")
            ).alias("best"),
            F.max(F.when(is_current, move_score)).alias("own_merit"),
        )
    )
    if is_first:
        can_move = F.struct("best.total", "best.option") > F.struct(
            F.col("strength").alias("total"), F.col("label").alias("option")
        )
    else:
        can_move = F.xxhash64(F.lit(seed), "best.option") < F.xxhash64(
            F.lit(seed), "label"
        )
    return best_moves.select(
        "node",
        "strength",
        F.when(can_move, F.col("best.option")).otherwise(F.col("label")).alias("label"),
        (F.col("best.merit") - F.col("own_merit")).alias("gain"),
    )
