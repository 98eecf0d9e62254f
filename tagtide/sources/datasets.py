"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.schemas import ARCHIVED_TWEET, COUNT_ROW, SUMMARY_ROW
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC, TWEET_TOPIC, FolderTopic


@dataclass(frozen=True)
class Dataset:
    """A data directory with one `<name>.parquet` file or subdirectory per table."""

    spark: SparkSession
    path: str

    def tweets(self) -> DataFrame:
        """Read the archive of decoded tweets. Rows with the same record_id are duplicates."""
        return self._table("tweets", ARCHIVED_TWEET)

    def stored_counts(self) -> DataFrame:
        """Read the hashtag counts, one row per write and hashtag."""
        return self._table("stored_counts", COUNT_ROW)

    def stored_summaries(self) -> DataFrame:
        """Read the window summaries, one row per window."""
        return self._table("stored_summaries", SUMMARY_ROW)

    def raw_tweets(self) -> FolderTopic:
        """Return the raw tweet topic."""
        return self._topic("raw_tweets", TWEET_TOPIC)

    def count_messages(self) -> FolderTopic:
        """Return the hashtag count topic."""
        return self._topic("count_messages", COUNT_TOPIC)

    def summary_messages(self) -> FolderTopic:
        """Return the window summary topic."""
        return self._topic("summary_messages", SUMMARY_TOPIC)

    def write(self, **tables: DataFrame) -> None:
        """Write the named tables, which must not already exist in the directory."""
        for name, df in tables.items():
            df.write.parquet(f"{self.path}/{name}.parquet")

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def _topic(self, name: str, topic: str) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.path}/{name}.parquet", topic)
