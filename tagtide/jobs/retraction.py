"""Retract coordinated posts from aggregates that already include them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.jobs.totals import KEY, Totals
from tagtide.operators.authors import find_coordinated_rows
from tagtide.operators.windows import count_tweets_and_mentions
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable

# `retracted` is the cumulative retracted count; `count` is the delta from the latest run.
RETRACTIONS = Layout(
    schema_of(
        window_start=TIME, hashtag=TEXT, retracted=LONG, count=LONG, last_arrival=TIME
    ),
    key=tuple(KEY),
)


def retract_coordinated_posts(
    tweets: DataFrame, totals: Totals, ledger: ParquetTable, min_accounts: int = 5
) -> DataFrame:
    """Retract archived tweets whose text at least `min_accounts` accounts posted in one window.

    Publishes the corrected counts and summaries. `ledger` is a `RETRACTIONS` table that tracks
    previous retractions, so a rerun subtracts only what is new in the archive, even after a
    failure. Returns the `count` that this run subtracted per window and hashtag.
    """

    def apply_ledger_deltas() -> DataFrame:
        deltas = ledger.read().filter("count > 0").drop("retracted")
        if not deltas.isEmpty():
            totals.subtract(deltas, WriteId("retraction", ledger.version()))
        return deltas

    ledger.create()
    apply_ledger_deltas()
    coordinated_counts = count_tweets_and_mentions(
        find_coordinated_rows(tweets, min_accounts)
    )
    previous_total = sum_or_zero("retracted")
    target_total = sum_or_zero("count")
    ledger.replace(
        coordinated_counts.unionByName(
            ledger.read().drop("count"), allowMissingColumns=True
        )
        .groupBy(*KEY)
        .agg(
            F.greatest(target_total, previous_total).alias("retracted"),
            F.greatest(target_total - previous_total, F.lit(0)).alias("count"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
    return (
        apply_ledger_deltas().filter(F.col("hashtag").isNotNull()).select(*KEY, "count")
    )
