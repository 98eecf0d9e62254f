"""Validation helpers for embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_common_dimension(embeddings: DataFrame) -> int:
    """Return the most common nonzero `embedding` length (the largest on ties), or 1 if none."""
    length_counts_df = embeddings.groupBy(
        F.array_size("embedding").alias("length")
    ).count()
    mode_row = (
        length_counts_df.filter("length > 0")
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    return mode_row.length if mode_row else 1


def is_valid_embedding(dimension: int | None = None) -> Column:
    """Check that `vec_id` is not null and the `embedding` values are finite and not all zero.

    If `dimension` is given, the embedding must have exactly that length.
    """
    is_valid = (
        F.col("vec_id").isNotNull()
        & (F.lit(True) if dimension is None else F.array_size("embedding") == dimension)
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    return is_valid.eqNullSafe(True)
