"""Maintain the count and summary tables as running totals shared by several jobs.

Streaming, backfill and retraction jobs all apply deltas to the stored values, so none overwrites
another's updates. Each update first records the resulting totals in a write-ahead journal, then
applies them to both tables and both topics. The journal is safe to replay, and the next writer
completes any update interrupted by a failure. Concurrent writers are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.folders import WriteOnceFolder
from tagtide.functions.aggregates import top_name_by_score, sum_or_zero
from tagtide.operators.windows import to_count_rows, window_end
from tagtide.schemas import (
    BOOLEAN,
    COUNT_MESSAGE,
    LONG,
    SUMMARY_MESSAGE,
    TEXT,
    TIME,
    schema_of,
)
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics
from tagtide.session import run_concurrently
from tagtide.streaming.runtime import Output, filter_to_affected_windows
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable

KEY = ["window_start", "hashtag"]

# The row with a null hashtag holds a window's tweet count. Summing `hashtags` over a window's
# rows gives its distinct hashtag count.
_JOURNAL = Layout(
    schema_of(
        window_start=TIME,
        hashtag=TEXT,
        count=LONG,
        last_arrival=TIME,
        hashtags=LONG,
        moved=BOOLEAN,
    ),
    key=tuple(KEY),
)


class Totals:
    """A `WINDOW_COUNTS` table and a `WINDOW_SUMMARIES` table that are updated together."""

    def __init__(self, spark: SparkSession, counts: Output, summaries: Output) -> None:
        if not counts.journal:
            raise ValueError("the output of the counts needs a journal folder")
        self.counts, self.summaries = counts, summaries
        self._journal = ParquetTable(spark, counts.journal, _JOURNAL)
        self._copied = WriteOnceFolder(spark, f"{counts.journal}/_copied")
        counts.table.create()
        summaries.table.create()

    def add(self, deltas: DataFrame, write_id: WriteId) -> None:
        """Add `windows.count_tweets_and_mentions` output, unless `write_id` was already applied."""
        self._change(deltas, write_id, may_fall=False)

    def subtract(self, deltas: DataFrame, write_id: WriteId) -> None:
        """Apply the inverse of `add`. A count that reaches 0 is published and its row deleted."""
        self._change(
            deltas.withColumn("count", -F.col("count")), write_id, may_fall=True
        )

    def complete(self) -> None:
        """Apply the latest journal version to the tables and topics if it is still pending."""
        version = self._journal.version()
        if not version or self._copied.holds(f"{version}.json"):
            return
        totals = self._journal.read()
        summaries = _summarize_windows(totals)
        run_concurrently(
            totals.sparkSession,
            lambda: self.counts.write(
                to_count_rows(totals.filter("moved")), COUNT_MESSAGE
            ),
            lambda: self.summaries.table.upsert(summaries),
        )
        # Publish summaries last, because consumers pair each count with the next summary.
        self.summaries.announce(summaries, SUMMARY_MESSAGE)
        self._copied.write_json(f"{version}.json", {})

    def _change(self, deltas: DataFrame, write_id: WriteId, may_fall: bool) -> None:
        self.complete()
        if self._journal.has_applied(write_id):
            return
        df = deltas.withColumn("before", F.lit(0)).withColumn("hashtags", F.lit(0))
        if not (self.counts.table.is_blank() and self.summaries.table.is_blank()):
            df = self._beside_stored(df, may_fall)
        old_count = sum_or_zero("before")
        new_count = sum_or_zero("before") + sum_or_zero("count")
        distinct_delta = (new_count > 0).cast("int") - (old_count > 0).cast("int")
        hashtags = F.when(F.col("hashtag").isNull(), F.sum("hashtags")).otherwise(
            distinct_delta
        )
        totals = df.groupBy(*KEY).agg(
            F.greatest(new_count, F.lit(0)).alias("count"),
            F.max("last_arrival").alias("last_arrival"),
            hashtags.alias("hashtags"),
            (F.count("count") > 0).alias("moved"),
        )
        self._journal.replace(totals, write_id)
        self.complete()

    def _beside_stored(self, deltas: DataFrame, may_fall: bool) -> DataFrame:
        """Union `deltas` with the stored counts (`before`) needed to summarize their windows.

        When counts only increase, a window's top hashtag is either the previous top hashtag or
        one that was just updated, so its other rows are filtered out before the shuffle.
        """
        changes = materialize_with_metrics(deltas)
        counts = filter_to_affected_windows(self.counts.table, changes.rows)
        summaries = materialize(
            filter_to_affected_windows(self.summaries.table, changes.rows)
        )
        if not may_fall:
            top_hashtags = summaries.select("window_start", "most_popular_hashtag")
            candidate_keys = prepare_lookup(
                changes.rows.select(*KEY).union(top_hashtags), changes
            )
            counts = counts.join(candidate_keys, KEY, "semi")
        mention_counts = counts.selectExpr(
            *KEY, "count AS before", "timestamp AS last_arrival"
        )
        tweet_counts = summaries.selectExpr(
            "window_start", "total_tweets AS before", "unique_hashtags AS hashtags"
        )
        stored_counts = mention_counts.unionByName(
            tweet_counts, allowMissingColumns=True
        )
        return changes.rows.unionByName(stored_counts, allowMissingColumns=True)


def _summarize_windows(totals: DataFrame) -> DataFrame:
    candidates = totals.withColumn(
        "contender", F.when(F.col("count") > 0, F.col("hashtag"))
    )
    return candidates.groupBy("window_start", window_end()).agg(
        sum_or_zero(F.when(F.col("hashtag").isNull(), F.col("count"))).alias(
            "total_tweets"
        ),
        F.sum("hashtags").alias("unique_hashtags"),
        top_name_by_score("contender", "count").alias("most_popular_hashtag"),
    )
