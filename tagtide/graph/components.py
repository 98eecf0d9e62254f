"""Connected components by randomised contraction.

Edges are partitioned by source, and each task contracts its local components into the node that
comes first in a pseudo-random order. The remaining edges between contracted nodes form a smaller
graph, which is processed recursively. Each pass removes a constant fraction of the nodes
regardless of graph topology (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Tasks process edges in chunks of bounded size, so a high-degree node may be
split across chunks; the next pass merges its partial components. Once the measured graph size is
small enough, a single task computes the final labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.edges import to_directed_edges, compose_labels, assign_group_ids
from tagtide.scratch import MaterializedResult, materialize, materialize_with_metrics
from tagtide.shipping import ship_library

EDGE_CHUNK_BYTES = 64 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its component's smallest node ID (`group`) and `size`.

    Node IDs must be strings or integers.
    """
    return assign_group_ids(component_labels(edges))


def component_labels(edges: DataFrame) -> MaterializedResult:
    """Return each `node` in `edges` with an arbitrary representative of its component as `label`."""
    ship_library(edges.sparkSession)
    return _compute_labels(
        materialize_with_metrics(edges.select("source", "target")), seed=0
    )


def find_component_roots(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node of a zero-indexed in-memory graph to the smallest index in its component."""
    roots = np.arange(num_nodes)
    while (roots[source] != roots[target]).any():
        endpoint_roots = roots[source], roots[target]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_labels(edges: MaterializedResult, seed: int) -> MaterializedResult:
    if edges.is_small:
        roots = _find_local_roots(
            edges.rows.coalesce(1), seed, portion_bytes=float("inf")
        )
        return materialize_with_metrics(
            roots.select("node", F.col("root").alias("label"))
        )
    partitioned_edges = (
        to_directed_edges(edges.rows)
        .hint("rebalance", "source")
        .sortWithinPartitions("source")
    )
    local_roots = materialize(
        _find_local_roots(partitioned_edges, seed, EDGE_CHUNK_BYTES)
    )
    source_root = F.max(F.when(F.col("is_source"), F.col("root")))
    labels = materialize_with_metrics(
        local_roots.groupBy("node").agg(source_root.alias("label"))
    )
    contracted_edges = materialize_with_metrics(
        local_roots.join(labels.lookup, "node")
        .filter(F.col("root") != F.col("label"))
        .select(F.least("root", "label"), F.greatest("root", "label"))
        .toDF("source", "target")
        .distinct()
    )
    if not contracted_edges.count:
        return labels
    return compose_labels(labels, _compute_labels(contracted_edges, seed + 1))


def _find_local_roots(edges: DataFrame, seed: int, portion_bytes: float) -> DataFrame:
    """Return each `node` and its `root` per chunk; `is_source` marks the chunk's source nodes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, portion_bytes):
            endpoints = pa.chunked_array(
                chunk["source"].chunks + chunk["target"].chunks
            )
            hashes = np.concatenate([chunk["source_lot"], chunk["target_lot"]])
            nodes = endpoints.take(np.argsort(hashes)).unique()
            source, target = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            roots = find_component_roots(source, target, len(nodes))
            is_source = np.bincount(source, minlength=len(nodes)) > 0
            yield pa.record_batch(
                {"node": nodes, "root": nodes.take(roots), "is_source": is_source}
            )

    node_type = edges.schema["source"].dataType.simpleString()
    hash_columns = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    return edges.withColumns(hash_columns).mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}, is_source boolean"
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], portion_bytes: float
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= portion_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
