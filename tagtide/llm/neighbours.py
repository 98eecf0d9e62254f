"""Candidate pair generation using the sorted neighbourhood method.

Each entry has a binary `label` (the sort key), an item `id`, and a binary `sketch` such that
similar items have a small Hamming distance. Entries are range-partitioned to handle skew: a label
shared by a third of all entries is spread over a third of the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.graph.components import find_component_roots
from tagtide.llm.arrays import binary_to_matrix
from tagtide.scratch import materialize


def max_sketch_distance(num_bits: int, flip_prob: float) -> float:
    """Return a Hamming distance threshold five standard deviations above the mean.

    Sketches whose bits differ with probability `flip_prob` exceed it a few times in a million.
    """
    return num_bits * flip_prob + 5 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))


@dataclass(frozen=True)
class Neighbourhood:
    """A sliding comparison window over entries sorted by label.

    reach: maps sorted labels to the number of following entries to compare with each entry, and
        the maximum sketch distance (global or per entry) for a pair to become a candidate.
    span: the number of entries of context that `reach` needs on either side.
    """

    reach: Callable[[pa.Array], tuple[np.ndarray, np.ndarray | float]]
    span: int

    def candidates(self, entries: DataFrame) -> DataFrame:
        """Return (`source`, `target`) edges connecting all candidates, at most one per entry."""
        sorted_entries = entries.select("label", "id", "sketch").orderBy("label", "id")
        scanned = materialize(self._scanned(sorted_entries))
        # Rescan the few boundary entries of each partition together to find cross-partition pairs.
        boundary_entries = (
            scanned.filter(F.col("root").isNull()).drop("root").repartition(1)
        )
        cross_partition = self._scanned(
            boundary_entries.sortWithinPartitions("label", "id")
        )
        edges = scanned.union(cross_partition).filter(F.col("id") != F.col("root"))
        canonical_edges = edges.select(F.least("id", "root"), F.greatest("id", "root"))
        return canonical_edges.toDF("source", "target").distinct()

    def _scanned(self, entries: DataFrame) -> DataFrame:
        return entries.mapInArrow(
            self._scan, "label binary, id long, sketch binary, root long"
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's edges, then the boundary entries of its first and last buckets.

        Boundary entries are marked with a null `root`.
        """
        head, tail, rows_seen = [], [], 0
        for batch in batches:
            if rows_seen < self.span:
                head.append(batch.slice(0, self.span - rows_seen))
            rows_seen += len(batch)
            window = pa.concat_batches([*tail, batch])
            tail = [window[-self.span :]]
            yield self._links(window)
        if head:
            trimmed_tail = [
                tail_batch[self.span - rows_seen :]
                for tail_batch in tail
                if rows_seen > self.span
            ]
            boundary = pa.concat_batches(head + trimmed_tail)
            bucket_idx = np.cumsum(np.roll(self.reach(boundary["label"])[0] == 0, 1))
            boundary = boundary.filter(
                (bucket_idx == bucket_idx[0]) | (bucket_idx == bucket_idx[-1])
            )
            yield boundary.append_column("root", pa.nulls(len(boundary), pa.int64()))

    def _links(self, window: pa.RecordBatch) -> pa.RecordBatch:
        sketches = binary_to_matrix(window["sketch"], np.uint64)
        lookahead, max_distance = np.broadcast_arrays(*self.reach(window["label"]))
        pairs = [np.zeros((2, 0), np.int64)]
        for step in range(1, lookahead.max() + 1):
            rows = np.flatnonzero(lookahead >= step)
            distances = np.bitwise_count(sketches[rows] ^ sketches[rows + step]).sum(
                axis=1
            )
            rows = rows[distances <= max_distance[rows]]
            pairs.append(np.stack([rows, rows + step]))
        roots = find_component_roots(*np.hstack(pairs), len(window))
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        ids = window["id"]
        nulls = pa.nulls(len(non_root_idx), pa.binary())
        columns = [nulls, ids.take(non_root_idx), nulls, ids.take(roots[non_root_idx])]
        return pa.record_batch(columns, ["label", "id", "sketch", "root"])
