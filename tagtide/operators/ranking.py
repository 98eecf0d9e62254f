"""Ranking within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.scratch import prepare_lookup, checkpoint, materialize_with_metrics


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `position`.

    For limits up to 1,000, Spark applies the limit before the shuffle, so a group's task receives
    at most `limit` rows from each upstream task regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def number_rows(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number all rows from 1 within each group in the bigint column `position`.

    `row_number` would sort each group in one task. Instead, large groups are range partitioned
    and each partition is offset by the group's row count in earlier partitions. The sorted rows
    are materialized because partition boundaries are sampled and would differ on recomputation.
    """
    partitioned = materialize_with_metrics(_range_partition(df, group_keys, order_by))
    offsets = prepare_lookup(
        _compute_partition_offsets(partitioned.rows, group_keys), partitioned
    )
    return _apply_partition_offsets(partitioned.rows, group_keys, offsets).select(
        *df.columns, "position"
    )


def sort_and_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows as in `number_rows` and return them sorted by group and position.

    The existing sort order is preserved. A second sort is needed only if there are too many
    groups to broadcast their offsets.
    """
    partitioned = checkpoint(_range_partition(df, group_keys, order_by))
    offsets = materialize_with_metrics(
        _compute_partition_offsets(partitioned, group_keys)
    )
    numbered = _apply_partition_offsets(partitioned, group_keys, offsets.lookup).select(
        *df.columns, "position"
    )
    return numbered if offsets.is_small else numbered.orderBy(*group_keys, "position")


def _range_partition(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    return df.orderBy(*group_keys, *order_by).withColumns(id_cols)


def _group_key(group_keys: Sequence[str]) -> Column:
    """Build a struct for use as a null-safe join key; the literal keeps it non-empty."""
    return F.struct(F.lit(0), *group_keys).alias("_group")


def _compute_partition_offsets(
    partitioned: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    cumulative_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    return (
        partitioned.groupBy(_group_key(group_keys), "_slice")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .select(
            "_group", "_slice", (cumulative_count - F.col("last_id")).alias("_shift")
        )
    )


def _apply_partition_offsets(
    partitioned: DataFrame, group_keys: Sequence[str], offsets: DataFrame
) -> DataFrame:
    joined = partitioned.select("*", _group_key(group_keys)).join(
        offsets, ["_group", "_slice"]
    )
    return joined.withColumn("position", F.col("_id") + F.col("_shift"))
