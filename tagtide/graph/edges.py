"""Helpers for edge tables and label tables (rows of `node` and `label`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.scratch import MaterializedResult, prepare_lookup, materialize_with_metrics


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    attribute_columns = edges.drop("source", "target").columns
    return edges.select(F.inline(F.array(forward, backward)), *attribute_columns)


def relabel_edges(edges: DataFrame, labels: MaterializedResult) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    for endpoint in ("source", "target"):
        label_lookup = labels.lookup.select(F.col("node").alias(endpoint), "label")
        edges = (
            edges.join(label_lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def compose_labels(
    labels: MaterializedResult, coarse_labels: MaterializedResult
) -> MaterializedResult:
    """Map each label through `coarse_labels`, leaving unmatched labels unchanged."""
    label_lookup = coarse_labels.lookup.select("node", "label").toDF("label", "coarser")
    joined = labels.rows.join(label_lookup, "label", "left")
    return materialize_with_metrics(
        joined.withColumn("label", F.coalesce("coarser", "label")).drop("coarser")
    )


def assign_group_ids(labels: MaterializedResult) -> DataFrame:
    """Replace each label with its smallest node ID (`group`) and node count (`size`)."""
    groups = labels.rows.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return labels.rows.join(prepare_lookup(groups, labels), "label").drop("label")
