"""Weighted PageRank for undirected graphs.

The transition matrix of an undirected graph has real eigenvalues, so the second-order Richardson
method applies (Golub and Varga, 1961). Combining each update with the scores from two iterations
earlier shrinks the error by a factor of 0.56 instead of 0.85, requiring a quarter of the joins.

Scores and edges use a shuffle join, because a broadcast would send every score through the driver
on each iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.edges import to_directed_edges
from tagtide.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECK = 3


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` in `edges` with its degree (`links`) and `score`; scores sum to 1.

    Iteration stops once a standard power iteration changes no score by more than `tolerance`
    times the teleport term, which bounds each score's relative error by `tolerance`.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must lie in (0, 1) and tolerance must be at least 1e-9"
        )
    directed_edges = to_directed_edges(materialize(edges))
    nodes = materialize_with_metrics(
        directed_edges.groupBy("source").agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        ),
        mean_strength=F.avg("strength"),
    )
    # Zero-weight self-loops carry each node's earlier scores along with its incoming contributions.
    transitions = materialize(
        directed_edges.join(nodes.rows.hint("merge"), "source")
        .select(
            "source", "target", (F.col("weight") / F.col("strength")).alias("share")
        )
        .union(nodes.rows.select("source", "source", F.lit(0.0)))
    )
    # Scores are scaled to a mean of 1. Strength approximates the final score in an undirected graph.
    initial_score = (
        1
        - damping
        + damping * F.col("strength") / F.lit(nodes.measures["mean_strength"])
    )
    scores = nodes.rows.select(
        "source", initial_score.alias("score"), initial_score.alias("previous")
    )
    residual = math.inf if nodes.count else 0.0
    while residual > tolerance * (1 - damping):
        for _ in range(_STEPS_PER_CHECK - 1):
            scores = _run_iteration(transitions, scores, damping)
            # On large graphs, Spark splits skewed join partitions only if scores are read from files.
            scores = scores if nodes.is_small else materialize(scores)
        result = materialize_with_metrics(
            _run_iteration(transitions, scores, damping), movement=F.max("movement")
        )
        scores = result.rows
        residual = result.measures["movement"]
    return nodes.rows.join(scores.hint("merge"), "source").select(
        F.col("source").alias("node"),
        "links",
        F.try_divide("previous", F.lit(nodes.count)).alias("score"),
    )


def _run_iteration(
    transitions: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration; `movement` is the power-iteration residual of the `previous` scores."""
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    is_self_loop = F.col("source") == F.col("target")
    power_update = 1 - damping + damping * F.sum(F.col("score") * F.col("share"))
    current, previous = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("score", "previous")
    )
    return (
        transitions.join(scores.hint("merge"), "source")
        .groupBy("target")
        .agg(
            previous + relaxation * (power_update - previous),
            current,
            F.abs(power_update - current),
        )
        .toDF("source", "score", "previous", "movement")
    )
