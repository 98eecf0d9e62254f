"""Window summaries maintained incrementally from the counts updated by each micro-batch.

Spark supports chained aggregations only once windows have closed, and rescanning all of a
window's hashtags for every late tweet would reread days of counts every minute. Neither is
needed, because counts only increase: the top hashtag is either the previous one or one that
was just updated, and the distinct hashtag count grows by the number of new hashtag keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.aggregates import top_name_by_score
from tagtide.operators.windows import window_end
from tagtide.schemas import LONG, TEXT, TIME, schema_of
from tagtide.streaming.runtime import StreamSettings, filter_to_affected_windows
from tagtide.tables.layouts import Layout, WriteId
from tagtide.tables.parquet import ParquetTable


class RunningSummaries:
    """Maintains one summary per `key`, stored under the job's checkpoint directory.

    `unique_hashtags` is the number of distinct non-null `distinct_column` values in the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        key: tuple[str, ...],
        distinct_column: str,
    ) -> None:
        self._key = key
        self._distinct = distinct_column
        schema = schema_of(
            **dict.fromkeys(key, TIME),
            total_tweets=LONG,
            unique_hashtags=LONG,
            most_popular_hashtag=TEXT,
            top_count=LONG,
        )
        layout = Layout(schema, key, merge=self._merge)
        self._table = ParquetTable(
            spark, f"{settings.checkpoint}/running_summaries", layout
        )

    def advance(self, updated_counts: DataFrame, write_id: WriteId) -> DataFrame:
        """Merge `compute_running_counts` updates and return all summaries of affected windows."""
        is_mention = F.col("hashtag").isNotNull()
        is_new_value = F.col("is_new") & F.col(self._distinct).isNotNull()
        partial_summaries = updated_counts.select(
            *self._key,
            F.when(~is_mention, F.col("count")).alias("total_tweets"),
            is_new_value.cast("long").alias("unique_hashtags"),
            F.col("hashtag").alias("most_popular_hashtag"),
            F.when(is_mention, F.col("count")).alias("top_count"),
        )
        self._table.upsert(self._merge(partial_summaries), write_id)
        return filter_to_affected_windows(self._table, updated_counts).select(
            "*", window_end()
        )

    def _merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*self._key).agg(
            F.max("total_tweets").alias("total_tweets"),
            F.sum("unique_hashtags").alias("unique_hashtags"),
            top_name_by_score("most_popular_hashtag", "top_count").alias(
                "most_popular_hashtag"
            ),
            F.max("top_count").alias("top_count"),
        )
