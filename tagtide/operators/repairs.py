"""Convert published messages into upserts that repair the result tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.operators.messages import decode, delivery_order
from tagtide.schemas import COUNT_MESSAGE, SUMMARY_MESSAGE, SUMMARY_ROW
from tagtide.tables.layouts import Layout


def _decode_and_validate(
    records: DataFrame, schema: StructType, *optional_fields: str
) -> DataFrame:
    not_null_checks = (
        F.col(name).isNotNull() for name in schema.names if name not in optional_fields
    )
    return decode(records, schema).withColumn("is_valid", reduce(and_, not_null_checks))


def decode_count_messages(records: DataFrame) -> DataFrame:
    """Decode count messages and add `is_valid`: all five fields are present and correctly typed."""
    return _decode_and_validate(records, COUNT_MESSAGE)


def decode_summary_messages(records: DataFrame) -> DataFrame:
    """Decode summary messages and add `is_valid`; only `most_popular_hashtag` is optional."""
    return _decode_and_validate(records, SUMMARY_MESSAGE, "most_popular_hashtag")


def compact_upserts(messages: DataFrame, layout: Layout) -> DataFrame:
    """Compact valid messages to one upsert per key, equivalent to applying them in order."""
    return (
        messages.filter("is_valid")
        .groupBy(*layout.key)
        .agg(
            F.min_by(F.struct(*layout.insert_only), delivery_order()).alias("first"),
            F.max_by(F.struct(*layout.replaced), delivery_order()).alias("last"),
        )
        .select(*layout.key, "first.*", "last.*")
    )


def backfill_summaries(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed summaries into the stored ones, recording each outcome in `action`."""
    old, new = (
        summaries.select("window_start", F.struct(*SUMMARY_ROW.names).alias(name))
        for name, summaries in [("old", stored), ("new", recomputed)]
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        old.join(new, "window_start", "full")
        .select(F.coalesce("new", "old").alias("row"), action.alias("action"))
        .select("row.*", "action")
    )
