"""Exact verification and grouping of near-duplicate candidates from a hashing scheme.

Exact duplicates are collapsed first. Each connected component of the candidate graph forms a
candidate group (`family`). Each member's content is shuffled to its group once and compared with
all other members, so a link is found even if hashing only connected the pair indirectly. Pairwise
results stay within a task.

A group too large for one task is split into blocks, and its most central member, the anchor, is
replicated to every block. Members connected through the anchor form the core and need no pairwise
comparison. Only non-core members are compared with every block. A large cluster of near duplicates
therefore takes linear time without losing any links.

A large group of mostly non-core members is first subdivided, if the item type supports an exact
split. A group that remains sparse, such as a long chain of revisions, is spread over many small
partitions (`halls`) instead of a single large one: each member is assigned to one partition per
hash bucket. This also takes linear time, and any two members sharing a bucket are still compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.graph.components import component_labels, find_component_roots
from tagtide.llm import arrays
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics
from tagtide.session import shuffle_partitions

BLOCK_ROWS = 512
BLOCK_BYTES = 4 * 2**20
# Subdividing a group costs about as much as comparing it with this many blocks of non-core members.
CHEAP_STRAY_BLOCKS = 8

# Partitions are sized at half a block so that few of them overflow.
_HALLS_PER_BLOCK = 2
_GROUPED = "id long, root long, n_links long"


@dataclass(frozen=True)
class SimilarityVerifier:
    """Verifies candidate pairs using an exact similarity measure.

    similarities: returns the similarity matrix of the first n contents against all contents.
    buckets: returns a list of 64-bit keys per content; similar contents share at least one key.
    threshold: minimum similarity for a link.
    core_threshold: similarity to the anchor at which any two members are guaranteed to be linked.
        If None, the core is the anchor's connected component, which determines the groups but not
        the link counts.
    divide: returns links between members that connect at least all similar pairs.
    """

    similarities: Callable[[pa.Array, int], np.ndarray]
    buckets: Callable[[pa.Array], pa.Array]
    threshold: float
    core_threshold: float | None = None
    divide: Callable[[DataFrame], DataFrame] | None = None

    def groups(self, family: pa.Table) -> pa.Table:
        """Return the component `root` and link count for each member of a full candidate group."""
        adjacency = self._matrix(family, len(family)) >= self.threshold
        np.fill_diagonal(adjacency, False)
        root = family["id"].take(
            find_component_roots(*np.nonzero(adjacency), len(family))
        )
        n_links = adjacency @ family["copies"].to_numpy()
        return pa.table({"id": family["id"], "root": root, "n_links": n_links})

    def anchor(self, block: pa.Table) -> pa.Table:
        """Return the most central member and the fraction of the block it matches (`reaches`)."""
        similarities = self._matrix(block, len(block))
        anchor_idx = np.median(similarities, axis=1).argmax()
        coverage = (similarities[anchor_idx] >= self.threshold).mean()
        return block.slice(anchor_idx, 1).append_column("reaches", [[coverage]])

    def core(self, block: pa.Table) -> pa.Table:
        """Return the block's core members, with the anchor as their `root`."""
        block = block.sort_by([("is_guest", "descending")])
        if self.core_threshold is None:
            in_core = self.groups(block)["root"].to_numpy() == block["id"][0].as_py()
        else:
            in_core = self._matrix(block, 1)[0] >= self.core_threshold
        members = block.slice(1).filter(in_core[1:]).select(["id", "copies"])
        return members.append_column("root", pa.repeat(block["id"][0], len(members)))

    def visits(self, table: pa.Table) -> pa.Table:
        """Find links between non-core query rows (`is_guest`) and a block's rows (`is_host`).

        A non-core member's links are counted only where it is a query row. A pair that shares
        several partitions is counted only in the first.
        """
        table = table.sort_by([("is_guest", "descending")])
        ids, copies, in_core = (
            table[name].to_numpy() for name in ("id", "copies", "in_core")
        )
        n_queries = int(table["is_guest"].to_numpy().sum())
        adjacency = (self._matrix(table, n_queries) >= self.threshold) & table[
            "is_host"
        ].to_numpy()
        adjacency &= ~arrays.overlap_matrix(table["earlier_halls"].combine_chunks())[
            :n_queries
        ]
        np.fill_diagonal(adjacency, False)
        query_idx, target_idx = np.nonzero(adjacency)
        root = ids[find_component_roots(query_idx, target_idx, len(ids))]
        n_links = np.append(
            adjacency @ copies, (copies[:n_queries] @ adjacency * in_core)[n_queries:]
        )
        has_links = (n_links > 0) | adjacency.any(axis=0)
        return pa.table({"id": ids, "root": root, "n_links": n_links}).filter(has_links)

    def _matrix(self, members: pa.Table, n_rows: int) -> np.ndarray:
        return self.similarities(members["content"].combine_chunks(), n_rows)


def find_duplicate_groups(
    items: DataFrame,
    generate_candidates: Callable[[DataFrame], DataFrame],
    add_content: Callable[[DataFrame], DataFrame],
    comparison: SimilarityVerifier,
) -> DataFrame:
    """Add `keeper`, the smallest key in each item's group, and `n_links` if it can be computed.

    items: rows with a `key` and a `digest` shared by exact duplicates. Items with a null digest
        are never linked.
    generate_candidates: returns candidate links (`source`, `target`) between items with an `id`.
    add_content: adds `content` and its size in `bytes` to those items.
    """
    items = materialize(items.withColumn("id", F.monotonically_increasing_id()))
    exact_duplicates = materialize_with_metrics(
        items.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    annotated = items.join(exact_duplicates.lookup, "digest", "left").withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    deduped = annotated.filter(
        F.col("digest").isNotNull() & (F.col("id") == F.col("original"))
    )

    members = add_content(
        _assign_candidate_groups(deduped, generate_candidates(deduped))
    )
    members = materialize(members.select("family", "id", "copies", "bytes", "content"))
    verified = materialize_with_metrics(
        _verify_candidates(members, comparison).withColumnRenamed("id", "original")
    )

    grouped = annotated.join(verified.lookup, "original", "left").withColumns(
        {
            "is_alone": F.col("root").isNull() & (F.col("copies") == 1),
            "root": F.coalesce("root", "original"),
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        }
    )
    min_keys = (
        grouped.filter(~F.col("is_alone"))
        .groupBy("root")
        .agg(F.min("key").alias("keeper"))
    )
    return grouped.join(prepare_lookup(min_keys), "root", "left").select(
        *items.drop("id").columns,
        F.coalesce("keeper", "key").alias("keeper"),
        *([] if comparison.core_threshold is None else ["n_links"]),
    )


def _assign_candidate_groups(items: DataFrame, links: DataFrame) -> DataFrame:
    components = (
        component_labels(links).lookup.select("node", "label").toDF("id", "family")
    )
    return items.join(components, "id")


def _verify_candidates(members: DataFrame, comparison: SimilarityVerifier) -> DataFrame:
    """Return each member's `id`, the `root` of its verified group and its `n_links`."""
    group_sizes = members.groupBy("family").agg(
        _required_block_count(F.col("bytes")).alias("blocks"),
        F.min("id").alias("first"),
    )
    large_groups = materialize_with_metrics(group_sizes.filter(F.col("blocks") > 1))
    small_group_rows = members.join(large_groups.lookup, "family", "left_anti")
    verified = _apply_per_group(
        small_group_rows, ["family"], comparison.groups, _GROUPED
    )
    if not large_groups.count:
        return verified
    block_rows = members.join(large_groups.lookup, "family")
    block_rows = block_rows.withColumns(
        {"block": _lot("blocks"), "is_guest": F.lit(False)}
    )
    schema = f"{block_rows.schema.toDDL()}, reaches double"
    sample = block_rows.filter(F.col("block") == _lot("blocks", "first"))
    is_sparse = F.col("blocks") * (1 - F.col("reaches")) > CHEAP_STRAY_BLOCKS
    anchors = _apply_per_group(sample, ["family"], comparison.anchor, schema)
    materialized_anchors = materialize_with_metrics(
        anchors, any_loose=F.bool_or(is_sparse)
    )
    anchors, any_sparse = (
        materialized_anchors.rows,
        materialized_anchors.measures["any_loose"],
    )
    if comparison.divide and any_sparse:
        sparse_groups = prepare_lookup(
            anchors.filter(is_sparse).select("family"), large_groups
        )
        any_sparse = False
        sparse_rows = members.join(sparse_groups, "family").drop("family")
        subdivided = materialize(
            _assign_candidate_groups(sparse_rows, comparison.divide(sparse_rows))
        )
        verified = verified.union(
            _verify_candidates(subdivided, replace(comparison, divide=None))
        )
        block_rows, anchors = (
            df.join(sparse_groups, "family", "left_anti")
            for df in (block_rows, anchors)
        )
    block_results = _verify_candidates_in_blocks(
        block_rows, anchors.drop("reaches"), comparison, any_sparse
    )
    return verified.union(block_results)


def _verify_candidates_in_blocks(
    block_rows: DataFrame,
    anchors: DataFrame,
    comparison: SimilarityVerifier,
    any_sparse: bool,
) -> DataFrame:
    anchors = anchors.withColumn("is_guest", F.lit(True)).withColumn(
        "block", _explode_range("blocks")
    )
    schema = "id long, copies long, root long"
    core = materialize_with_metrics(
        _apply_per_group(
            block_rows.union(anchors), ["family", "block"], comparison.core, schema
        )
    )
    core_sizes = core.rows.groupBy("root").agg(F.sum("copies").alias("size"))
    core_links = core.rows.join(prepare_lookup(core_sizes, core), "root").select(
        "id", "root", (F.col("size") - F.col("copies")).alias("n_links")
    )

    block_rows = block_rows.join(core.lookup.select("id", "root"), "id", "left")
    in_core = F.col("root").isNotNull().alias("in_core")
    block_rows = block_rows.select(
        "family", "blocks", "id", "copies", "bytes", "content", in_core
    )
    block_rows = (
        _assign_cheapest_partitions(block_rows, comparison)
        if any_sparse
        else _assign_single_partition(block_rows)
    )
    links = materialize(core_links.union(_stray_links(block_rows, comparison)))
    roots = component_labels(links.selectExpr("id AS source", "root AS target"))
    return (
        links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots.lookup.select("node", "label").toDF("id", "root"), "id")
        .select("id", "root", "n_links")
    )


def _assign_single_partition(members: DataFrame) -> DataFrame:
    return members.withColumn("halls", F.array(F.lit(0).cast("long")))


def _assign_cheapest_partitions(
    members: DataFrame, comparison: SimilarityVerifier
) -> DataFrame:
    """Assign partitions (`halls`) by hash bucket, unless a single partition shuffles less data."""

    @F.arrow_udf("array<long>")
    def compute_buckets(contents: pa.Array) -> pa.Array:
        return comparison.buckets(contents)

    def estimate_shuffle(df: DataFrame, output_col: str) -> DataFrame:
        return (
            _plan_block_comparisons(df)
            .groupBy("family")
            .agg(F.sum("traffic").alias(output_col))
        )

    n_partitions = _HALLS_PER_BLOCK * F.col("blocks") * F.size("buckets")
    partition_ids = F.array_distinct(
        F.transform("buckets", lambda key: F.pmod(key, n_partitions))
    )
    hashed = members.withColumn(
        "buckets", compute_buckets.asNondeterministic()("content")
    )
    partitioned = materialize(hashed.withColumn("halls", partition_ids).drop("buckets"))
    costs = estimate_shuffle(partitioned, "spread").join(
        estimate_shuffle(_assign_single_partition(partitioned), "together"), "family"
    )
    dense_groups = prepare_lookup(costs.filter("together <= spread").select("family"))
    dense_rows = _assign_single_partition(partitioned.join(dense_groups, "family"))
    return dense_rows.unionByName(partitioned.join(dense_groups, "family", "left_anti"))


def _stray_links(members: DataFrame, comparison: SimilarityVerifier) -> DataFrame:
    """Compare non-core members, in block-sized batches, with every block in their partition."""
    partitioned = (
        members.drop("blocks")
        .withColumn("hall", F.explode("halls"))
        .withColumn(
            "earlier_halls", F.filter("halls", lambda other: other < F.col("hall"))
        )
        .join(prepare_lookup(_plan_block_comparisons(members)), ["family", "hall"])
        .drop("halls", "traffic")
    )
    block_id = _lot("blocks")
    batch_id = F.when(~F.col("in_core"), _lot("parties"))
    flags = {
        "is_host": F.col("block") == block_id,
        "is_guest": F.col("party").eqNullSafe(batch_id),
    }
    targets = partitioned.withColumn("block", block_id).withColumn(
        "party", _explode_range("parties")
    )
    non_core = partitioned.filter(~F.col("in_core")).withColumn("party", batch_id)
    queries = non_core.withColumn("block", _explode_range("blocks")).filter(
        ~flags["is_host"]
    )
    combined = targets.unionByName(queries).withColumns(flags)
    return _apply_per_group(
        combined, ["family", "hall", "block", "party"], comparison.visits, _GROUPED
    )


def _plan_block_comparisons(members: DataFrame) -> DataFrame:
    """Plan the comparisons for each partition that has non-core members.

    Returns the block count (`blocks`), query batch count (`parties`) and shuffle bytes (`traffic`).
    """
    row_bytes = F.col("bytes")
    query_bytes = F.when(~F.col("in_core"), F.col("bytes"))
    n_blocks = _required_block_count(row_bytes)
    n_batches = _required_block_count(query_bytes)
    shuffle_bytes = F.sum(row_bytes) * n_batches.cast("double") + F.sum(query_bytes) * (
        n_blocks - 1.0
    )
    return (
        members.withColumn("hall", F.explode("halls"))
        .groupBy("family", "hall")
        .agg(
            n_blocks.alias("blocks"),
            n_batches.alias("parties"),
            shuffle_bytes.alias("traffic"),
        )
        .filter("parties > 0")
    )


def _required_block_count(row_bytes: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed for rows of these sizes."""
    fractional_blocks = F.greatest(
        F.count(row_bytes) / BLOCK_ROWS, F.sum(row_bytes) / BLOCK_BYTES
    )
    return F.least(F.ceil(fractional_blocks), F.count(row_bytes))


def _lot(count: str, id_col: str = "id") -> Column:
    return F.pmod(F.xxhash64(id_col), F.col(count))


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _apply_per_group(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to size-bounded groups, repartitioning so even small inputs use all tasks."""
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *key)
    return repartitioned.groupBy(*key).applyInArrow(lambda group: func(group), schema)
