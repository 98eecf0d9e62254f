"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and is added, with the pivot's rank,
to the posting list of each one. A query scans the posting lists of its own nearest pivots to get
Spearman's footrule distance between the rankings, then reranks the closest rows by exact distance.

The index is partitioned into shards of bounded size. Rows with the same nearest pivot (`home`)
are co-located, and a query probes only the shards with rows assigned to its nearest pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm import arrays
from tagtide.llm.corpus import bounded_sample, prepare_workers
from tagtide.llm.vectors import is_valid_embedding
from tagtide.operators.ranking import number_rows, top_per_group
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics
from tagtide.session import shuffle_partitions

QUERIES_PER_BLOCK = 256
CALIBRATION_QUERIES = 300

_SHARD_SCHEMA = (
    "shard long, ids array<long>, vectors array<array<double>>, homes array<int>, "
    "posted_rows array<array<int>>, posted_positions array<array<short>>"
)
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_id long, distance double, probe long, candidate long"
)


class SearchParams(NamedTuple):
    """The number of pivots to probe (`probes`) and of rows to rerank per shard (`candidates`).

    `recall` is the fraction of true neighbours found with these settings, if measured.
    """

    probes: int
    candidates: int
    recall: float | None = None


@dataclass(frozen=True)
class Pivots:
    """Fixed reference `points`. A vector is represented by the `prefix` points nearest to it."""

    points: np.ndarray
    prefix: int

    @classmethod
    def spread_over(cls, sample: np.ndarray, num_pivots: int, prefix: int) -> Pivots:
        """Select pivots by farthest-point sampling, so duplicate vectors get only one pivot."""
        selected = []
        min_distances = np.full(len(sample), np.inf)
        while len(selected) < num_pivots and min_distances.max() > 0:
            selected.append(sample[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, _euclidean_distances(sample, selected[-1])
            )
        return cls(np.array(selected), min(prefix, len(selected)))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Return all pivot indices for each vector, sorted by increasing distance."""
        squared_norms = (self.points**2).sum(axis=1)
        chunks = np.array_split(vectors, len(vectors) // 512 + 1)
        rankings = [
            np.argsort(squared_norms - 2 * chunk @ self.points.T).astype(np.int32)
            for chunk in chunks
        ]
        return np.concatenate(rankings)

    def post(self, rows: pa.Table) -> pa.Table:
        """Build a shard as a single row: its vectors sorted by id, and a posting list per pivot."""
        rows = rows.sort_by("vec_id").combine_chunks().to_batches()[0]
        nearest_pivots = self.order(arrays.lists_to_matrix(rows["embedding"]))[
            :, : self.prefix
        ]
        posting_rows, ranks, offsets = _build_inverted_index(
            nearest_pivots, len(self.points)
        )
        columns = {
            "ids": rows["vec_id"],
            "vectors": rows["embedding"],
            "homes": rows["home"],
            "posted_rows": arrays.ragged_to_lists(posting_rows, offsets),
            "posted_positions": arrays.ragged_to_lists(ranks, offsets),
        }
        list_columns = {
            name: arrays.ragged_to_lists(column, [0, len(column)])
            for name, column in columns.items()
        }
        return pa.table({"shard": rows["shard"][:1], **list_columns})

    def footrules(self, rankings: np.ndarray, shard: dict[str, pa.Array]) -> np.ndarray:
        """Compute half the footrule distance from each query to each row of a shard.

        Pivots outside the prefix are ranked just after it, so only shared pivots reduce the
        distance.
        """
        max_distance = self.prefix * (self.prefix + 1) // 2
        distances = np.full((len(rankings), len(shard["ids"])), max_distance)
        for distance, ranking in zip(distances, rankings[:, : self.prefix]):
            rows = shard["posted_rows"].take(ranking)
            ranks = shard["posted_positions"].take(ranking)
            max_ranks = np.maximum(ranks.values, rows.value_parent_indices())
            distance -= np.bincount(
                rows.values, self.prefix - max_ranks, len(distance)
            ).astype(int)
        return distances

    def nearest(
        self, search_input: dict[str, pa.Array], num_candidates: int, k: int
    ) -> pa.RecordBatch:
        """Rerank one shard's top candidates and return the `k` nearest per query in a block."""
        ids = search_input["ids"].to_numpy()
        assigned_pivots = search_input["homes"].to_numpy()
        vectors = arrays.lists_to_matrix(search_input["vectors"])
        query_ids, queries = search_input["queries"].flatten()
        query_ids = query_ids.to_numpy()
        queries = arrays.lists_to_matrix(queries)
        rankings, results = self.order(queries), []
        footrules = self.footrules(rankings, search_input)
        for query_id, query, ranking, footrule in zip(
            query_ids, queries, rankings, footrules
        ):
            candidates = np.argsort(footrule, kind="stable")
            candidates = candidates[ids[candidates] != query_id][:num_candidates]
            distances = _euclidean_distances(vectors[candidates], query)
            top_k = np.lexsort((candidates, distances))[:k]
            rows = candidates[top_k]
            probe_ranks = np.argsort(ranking)[assigned_pivots[rows]]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows],
                    distances[top_k],
                    probe_ranks,
                    top_k,
                )
            )
        names = ["query_id", "vec_id", "distance", "probe", "candidate"]
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], names
        )


@dataclass(frozen=True)
class PermutationIndex:
    """One sub-index per dimension, since distance is only defined for equal-length vectors."""

    parts: list[_FixedDimensionIndex]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 1024,
        prefix: int = 128,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Index all valid rows, selecting each dimension's pivots from `4 * pivots` sampled rows.

        A row is skipped if its id is null, or if its vector is null, empty, zero, or has a null or
        non-finite component. Duplicate rows are all indexed.
        """
        prepare_workers(embeddings.sparkSession)
        dimension_rows = (
            embeddings.filter(is_valid_embedding())
            .select(F.array_size("embedding"))
            .distinct()
            .collect()
        )
        dimensions = sorted(dim for (dim,) in dimension_rows) or [1]
        return cls(
            [
                _FixedDimensionIndex.build(embeddings, dim, pivots, prefix, shard_rows)
                for dim in dimensions
            ]
        )

    def calibrate(self, k: int = 10, target_recall: float = 0.98) -> SearchParams:
        """Find search parameters that reach `target_recall` for every embedding dimension."""
        probes, candidates, recalls = zip(
            *(part.calibrate(k, target_recall) for part in self.parts)
        )
        return SearchParams(max(probes), max(candidates), min(recalls))

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Find each query's `k` nearest neighbours among vectors of the same dimension.

        Returns `query_id`, `rank`, `vec_id` and the exact Euclidean `distance`, with ties broken
        by the smaller id. Queries have the same schema as the indexed rows. Invalid queries return
        no results, and a query never matches its own id. Queries are deduplicated by id, keeping
        the smallest vector.
        """
        unique_queries = (
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        results = reduce(
            DataFrame.union,
            (part.found(unique_queries, k, params) for part in self.parts),
        )
        return results.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "distance"
        )


@dataclass(frozen=True)
class _FixedDimensionIndex:
    """The `pivots`, indexed `rows` and `shards` for a single embedding dimension."""

    pivots: Pivots
    rows: DataFrame
    shards: DataFrame
    shard_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        dimension: int,
        pivots: int,
        prefix: int,
        shard_rows: int,
    ) -> _FixedDimensionIndex:
        rows = _filter_valid_embeddings(embeddings, dimension)
        sampled_rows = bounded_sample(rows, F.xxhash64("vec_id"), 4 * pivots).collect()
        sample = np.array(
            [row.embedding for row in sampled_rows] or [[0.0] * dimension]
        )
        selected_pivots = Pivots.spread_over(sample, pivots, prefix)
        assigned = materialize(
            rows.withColumn("home", _nearest_pivots(selected_pivots, 1)[0])
        )
        shard_id = F.expr(f"(position - 1) div {shard_rows:d}")
        sharded = number_rows(assigned, [], ["home", "vec_id"]).withColumn(
            "shard", shard_id
        )
        shards = sharded.groupBy("shard").applyInArrow(
            lambda table: selected_pivots.post(table), _SHARD_SCHEMA
        )
        return cls(
            selected_pivots, assigned.drop("home"), materialize(shards), shard_rows
        )

    def calibrate(self, k: int = 10, target_recall: float = 0.98) -> SearchParams:
        """Find search parameters that reach `target_recall` on `CALIBRATION_QUERIES` sampled rows.

        Brute-force search provides the ground truth.
        """
        exhaustive_params = SearchParams(len(self.pivots.points), self.shard_rows)
        queries = bounded_sample(
            self.rows, F.xxhash64(F.lit(1), "vec_id"), CALIBRATION_QUERIES
        )
        ground_truth = self.found(queries, k, exhaustive_params)
        required = (
            np.array(ground_truth.select("probe", "candidate").collect() or [(0, 0)])
            + 1
        )
        limits = np.quantile(required, (1 + target_recall) / 2, axis=0, method="higher")
        probes, candidates = limits.tolist()
        return SearchParams(
            probes, max(candidates, k), float((required <= limits).all(axis=1).mean())
        )

    def found(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Find the `k` nearest neighbours of each query with this index's dimension.

        Each result includes the `probe` and `candidate` ranks at which it was found.
        """
        spark, pivots = queries.sparkSession, self.pivots
        queries_by_id = _filter_valid_embeddings(
            queries, pivots.points.shape[1]
        ).groupBy("vec_id")
        unique_queries = materialize_with_metrics(
            queries_by_id.agg(F.min("embedding").alias("embedding"))
        )
        pivot_shards = self.shards.select(
            "shard", F.explode(F.array_distinct("homes")).alias("home")
        )
        probed_pivot = F.explode(_nearest_pivots(pivots, params.probes)).alias("home")
        query_shards = unique_queries.rows.select("vec_id", probed_pivot).join(
            prepare_lookup(pivot_shards), "home"
        )
        block_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(unique_queries.count // QUERIES_PER_BLOCK + 1)
        )
        query_blocks = (
            query_shards.select("vec_id", "shard")
            .distinct()
            .join(unique_queries.lookup, "vec_id")
            .groupBy("shard", block_id)
            .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
            .select("shard", "queries")
        )
        search_inputs = query_blocks.repartition(
            shuffle_partitions(spark), "shard"
        ).join(self.shards, "shard")

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    search_input = {
                        name: batch[name][row_idx].values for name in batch.column_names
                    }
                    yield pivots.nearest(search_input, params.candidates, k)

        results = search_inputs.drop("shard").mapInArrow(
            search_shards, _SEARCH_RESULT_SCHEMA
        )
        return top_per_group(results, ["query_id"], ["distance", "vec_id"], k)


def _filter_valid_embeddings(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    valid = embeddings.filter(is_valid_embedding(dimension))
    return valid.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )


def _nearest_pivots(pivots: Pivots, k: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        return arrays.matrix_to_lists(
            pivots.order(arrays.lists_to_matrix(embeddings))[:, :k]
        )

    return find_nearest.asNondeterministic()("embedding")


def _build_inverted_index(
    nearest_pivots: np.ndarray, pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each pivot's posting list as ragged arrays: row indices, pivot ranks and offsets."""
    rows, ranks = np.divmod(
        np.argsort(nearest_pivots, axis=None, kind="stable"), nearest_pivots.shape[1]
    )
    offsets = arrays.sizes_to_offsets(
        np.bincount(nearest_pivots.ravel(), minlength=pivots)
    )
    return rows.astype(np.int32), ranks.astype(np.int16), offsets


def _euclidean_distances(vectors: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - origin) ** 2).sum(axis=1))
