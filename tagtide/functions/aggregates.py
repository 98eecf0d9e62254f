"""Aggregate expressions that support partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_name_by_score(name_col: str, score_col: str) -> Column:
    """Return the non-null name with the highest score, breaking ties by the smallest name."""
    sort_key = F.struct(
        (-F.col(score_col)).alias("deficit"), F.col(name_col).alias("name")
    )
    return F.min(F.when(F.col(name_col).isNotNull(), sort_key))["name"]


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def fixed_point_sum(scores: Column) -> Column:
    """Sum in integer units of 1e-9 so that, unlike with doubles, row order cannot affect ties."""
    return F.sum((scores * 1e9).cast("long"))
