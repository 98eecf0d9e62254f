"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. When shards
are added, only the rows assigned to the new shards move, drawn evenly from the existing ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.corpus import prepare_workers
from tagtide.operators.ranking import number_rows

# The multiplier of the published algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump below `num_shards`."""
    states = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    while len(active_idx):
        states = states * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_idx] + 1) * (
            2.0**31 / ((states >> np.uint64(33)) + 1)
        )
        in_range = targets < num_shards
        active_idx = active_idx[in_range]
        states = states[in_range]
        shard_ids[active_idx] = targets[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Equal keys share a shard, as do nulls."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    prepare_workers(SparkSession.active())
    return jump_hash_udf(F.xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index in key order per shard.

    Null keys sort first, and rows with equal keys get adjacent slots. Each shard's sort is
    distributed rather than run in a single task.
    """
    sharded = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        shard_for_key(key, num_shards).alias("shard"),
    )
    numbered = number_rows(sharded, ["shard"], ["key"])
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding moves, with their old `shard` and new `grown_shard`."""
    assignments = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assignments.filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by `shard` to a new `path`, splitting large shards across tasks."""
    sharded = df.withColumn("shard", shard_for_key(key, num_shards)).hint(
        "rebalance", "shard"
    )
    sharded.sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(path)
