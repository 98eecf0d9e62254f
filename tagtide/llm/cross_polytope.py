"""Near-duplicate detection for embeddings using cross-polytope LSH (Andoni et al., 2015).

Each hash function applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard
transforms) and returns the nearest signed axis. Several hashes form the bucket key for one table.
Multi-probe lookup also checks the next closest buckets, which reduces the number of tables needed.
Vectors that share a bucket become candidates and are verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import arrays
from tagtide.llm.corpus import prepare_workers
from tagtide.llm.families import SimilarityVerifier, find_duplicate_groups
from tagtide.llm.neighbours import Neighbourhood, max_sketch_distance
from tagtide.llm.vectors import is_valid_embedding, most_common_dimension
from tagtide.scratch import materialize

SKETCH_BITS = 512
# Buckets larger than this skip the sketch filter and are verified in full, block by block.
CROWDED_BUCKET_SIZE = 128

_ENTRIES_PER_BUCKET = 4
_VALUES_PER_BATCH = 2**17


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    width = len(columns)
    result = np.multiply(columns, width**-0.5, order="C")
    for stride in 2 ** np.arange(width.bit_length() - 1):
        upper, lower = result.reshape(width // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` hash tables, each combining `hashes` hash functions over `width` axes.

    Shorter vectors are zero-padded. Longer vectors are rotated first and then truncated to
    `width`, which approximately preserves the collision probability.
    """

    width: int
    hashes: int
    tables: int
    probes: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        vectors: int,
        threshold: float,
        false_negative_rate: float,
        probes: int,
    ) -> CrossPolytopeLSH:
        """Choose enough hashes to keep buckets small and enough tables for `false_negative_rate`.

        Per-table recall is estimated from random pairs whose similarity equals the threshold.
        """
        width = max(64, 1 << (dimension - 1).bit_length())
        num_hashes = math.ceil(
            math.log(2 + vectors * probes / _ENTRIES_PER_BUCKET, 2 * width)
        )
        lsh = cls(width, num_hashes, 1, probes)
        left, noise = map(
            _normalize_rows, np.random.default_rng(0).normal(size=(2, 2000, width))
        )
        noise = _normalize_rows(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        collisions = lsh._probed(left, 0)[:, :, None] == lsh._probed(right, 0)[:, None]
        recall = np.clip(collisions.any(axis=(1, 2)).mean(), 0.001, 0.999)
        return replace(
            lsh, tables=math.ceil(math.log(false_negative_rate) / math.log1p(-recall))
        )

    def buckets(self, embeddings: pa.Array) -> pa.Array:
        """Return the list of 64-bit bucket keys to probe for each vector."""

        def compute_keys(vectors: np.ndarray) -> pa.Array:
            keys_by_table = [
                self._probed(vectors, table_idx) for table_idx in range(self.tables)
            ]
            return arrays.matrix_to_lists(np.hstack(keys_by_table).view(np.int64))

        return self._in_portions(embeddings, compute_keys)

    def sketches(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's sign bits for `SKETCH_BITS` pseudo-random hyperplanes."""

        def compute_sign_bits(vectors: np.ndarray) -> pa.Array:
            seeds = range(-math.ceil(SKETCH_BITS / self.width), 0)
            signs = np.hstack([self._rotated(vectors, seed) > 0 for seed in seeds])
            return arrays.pack_bits(signs[:, :SKETCH_BITS])

        return self._in_portions(embeddings, compute_sign_bits)

    def _in_portions(
        self, embeddings: pa.Array, func: Callable[[np.ndarray], pa.Array]
    ) -> pa.Array:
        """Apply `func` to small batches of unit vectors grouped by dimension."""
        lengths = embeddings.value_lengths().to_numpy()
        order = np.argsort(lengths, kind="stable")
        batch_ids = (
            np.cumsum(np.maximum(lengths[order], self.width)) // _VALUES_PER_BATCH
        )
        splits = np.flatnonzero(arrays.run_start_mask(lengths[order], batch_ids))[1:]
        matrices = (
            arrays.lists_to_matrix(embeddings.take(rows))
            for rows in np.split(order, splits)
        )
        results = [func(_normalize_rows(matrix)) for matrix in matrices]
        return pa.concat_arrays(results).take(np.argsort(order))

    def _probed(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        keys = arrays.splitmix64(np.full((len(vectors), 1), table_idx))
        costs = np.zeros(keys.shape)
        rows = np.arange(len(vectors))[:, None]
        for seed in range(table_idx * self.hashes, (table_idx + 1) * self.hashes):
            rotated = self._rotated(vectors, seed)
            axes = np.argpartition(-np.abs(rotated), self.probes, axis=1)[
                :, : self.probes
            ]
            coords = rotated[rows, axes]
            vertices = (2 * axes + (coords > 0)).astype(np.uint64)
            squared_gaps = (
                np.abs(coords).max(axis=1, keepdims=True) - np.abs(coords)
            ) ** 2
            costs = (costs[:, :, None] + squared_gaps[:, None]).reshape(
                len(vectors), -1
            )
            keys = arrays.splitmix64(keys[:, :, None] + vertices[:, None]).reshape(
                costs.shape
            )
            best_probes = np.argsort(costs, axis=1)[:, : self.probes]
            keys = keys[rows, best_probes]
            costs = costs[rows, best_probes]
        return keys

    def _rotated(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        padded_dim = max(self.width, 1 << (vectors.shape[1] - 1).bit_length())
        columns = np.zeros((padded_dim, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        bits = arrays.splitmix64(
            np.arange(3 * padded_dim) + 3 * padded_dim * seed
        ) & np.uint64(1)
        for signs in (1 - 2 * bits.astype(np.float32)).reshape(3, padded_dim, 1):
            columns = hadamard_transform(columns * signs)
        return columns[: self.width].T


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    false_negative_rate: float = 1e-4,
    probes: int = 3,
) -> DataFrame:
    """Group near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their cosine similarity is at least `threshold` and, when `within` is
    set, they have the same non-null value in that column. `component_id` is the smallest id in the
    connected component, and that row is marked `kept`. There are no false positives. A pair exactly
    at the threshold is missed at roughly `false_negative_rate`, regardless of table size; more
    similar pairs are missed less often.

    A row has no links if its id is null, or if its vector is null, empty, zero or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Duplicate rows are linked
    to each other like any other identical vectors.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    prepare_workers(embeddings.sparkSession)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        (F.col(within) if within else F.lit(True)).alias("scope"),
    )
    dimension = most_common_dimension(vectors_df)
    max_scope_size = (
        vectors_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = CrossPolytopeLSH.tuned(
        dimension, max_scope_size, threshold, false_negative_rate, probes
    )
    max_distance = max_sketch_distance(SKETCH_BITS, math.acos(threshold) / math.pi)

    def get_search_limits(labels: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = arrays.run_offsets(
            arrays.run_start_mask(arrays.binary_to_matrix(labels, np.uint64)[:, 0])
        )
        bucket_ids = arrays.offsets_to_row_indices(offsets)
        n_after = offsets[bucket_ids + 1] - 1 - np.arange(len(labels))
        oversized = np.diff(offsets)[bucket_ids] > CROWDED_BUCKET_SIZE
        return np.where(oversized, n_after > 0, n_after), np.where(
            oversized, np.inf, max_distance
        )

    def generate_candidates(items: DataFrame) -> DataFrame:
        return Neighbourhood(get_search_limits, CROWDED_BUCKET_SIZE).candidates(
            _build_hash_entries(items, lsh)
        )

    def add_content(items: DataFrame) -> DataFrame:
        return items.withColumns(
            {"content": F.col("embedding"), "bytes": 8 * F.size("embedding")}
        )

    digest = F.array(
        *(F.xxhash64(F.lit(salt), "scope", "embedding") for salt in range(2))
    )
    items = vectors_df.select(
        F.col("vec_id").alias("key"),
        F.when(is_valid_embedding() & F.col("scope").isNotNull(), digest).alias(
            "digest"
        ),
        F.xxhash64("scope", F.array_size("embedding")).alias("scope"),
        "embedding",
    )
    # By the triangle inequality, two vectors within half the threshold angle of a third are linked.
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    verifier = SimilarityVerifier(
        _cosine_similarities, lsh.buckets, threshold, core_threshold
    )
    return find_duplicate_groups(
        items, generate_candidates, add_content, verifier
    ).select(
        F.col("key").alias("vec_id"),
        "n_links",
        F.col("keeper").alias("component_id"),
        F.col("key").eqNullSafe(F.col("keeper")).alias("kept"),
    )


def _build_hash_entries(items: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = lsh.buckets(batch["embedding"])
            scopes = batch["scope"].to_numpy()[:, None]
            labels = (arrays.lists_to_matrix(keys, np.int64) ^ scopes).reshape(-1, 1)
            columns = {
                "id": batch["id"],
                "labels": arrays.ragged_to_lists(
                    arrays.matrix_to_binary(labels), keys.offsets
                ),
                "sketch": lsh.sketches(batch["embedding"]),
            }
            yield pa.record_batch(columns)

    schema = "id long, labels array<binary>, sketch binary"
    hashed = materialize(
        items.select("id", "scope", "embedding").mapInArrow(hash_vectors, schema)
    )
    return hashed.select(F.explode("labels").alias("label"), "id", "sketch")


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(embeddings: pa.Array, rows: int) -> np.ndarray:
    vectors = _normalize_rows(arrays.lists_to_matrix(embeddings))
    return vectors[:rows] @ vectors.T
