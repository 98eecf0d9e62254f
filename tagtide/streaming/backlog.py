"""Resume from a previous run by adding unprocessed tweets to its stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.aggregates import sum_or_zero
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.tweets import explode_mentions
from tagtide.operators.windows import with_window_start
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import StreamSettings, start_merge_stream
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable


def _merge_totals(totals: DataFrame) -> DataFrame:
    stored = sum_or_zero("stored_count")
    added = sum_or_zero("added_count")
    return totals.groupBy("window_start", "hashtag").agg(
        stored.alias("stored_count"),
        added.alias("added_count"),
        (stored + added).alias("count"),
    )


TOTALS = Layout(
    schema_of(
        window_start=TIME, hashtag=TEXT, stored_count=LONG, added_count=LONG, count=LONG
    ),
    key=("window_start", "hashtag"),
    merge=_merge_totals,
    dated_by="window_start",
)

_INITIAL_LOAD_WRITE_ID = WriteId("initial fill", 0)


def start_backlog(
    records: DataFrame,
    stored_counts: DataFrame,
    totals: ParquetTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Load `stored_counts` into a `TOTALS` table on the first run, then merge in the stream.

    The table commits write IDs together with their rows, so both the initial load and
    replayed micro-batches are idempotent.
    """
    initial_totals = stored_counts.filter(
        F.col("window_start").isNotNull()
    ).withColumns({"stored_count": F.col("count"), "added_count": F.lit(0)})
    totals.upsert(_merge_totals(initial_totals), _INITIAL_LOAD_WRITE_ID)
    increments = explode_mentions(
        with_window_start(decode_timed_tweets(records))
    ).select(
        "window_start",
        "hashtag",
        F.lit(0).alias("stored_count"),
        F.lit(1).alias("added_count"),
    )
    return start_merge_stream(increments, totals, settings)
