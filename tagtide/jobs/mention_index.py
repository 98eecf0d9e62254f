"""Index of individual mentions for looking up tweets by hashtag and time range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tagtide.functions.times import time_literal
from tagtide.operators.tweets import select_timestamped_tweets
from tagtide.schemas import INT, LONG, TEXT, TIME, schema_of

_INDEX_SCHEMA = schema_of(
    record_id=LONG,
    position=INT,
    hashtag=TEXT,
    event_time=TIME,
    user_id=TEXT,
    location=TEXT,
    event_date=DateType(),
)


@dataclass(frozen=True)
class MentionIndex:
    """Mentions partitioned by date and sorted by hashtag, so lookups skip nearly all files."""

    spark: SparkSession
    path: str

    def build(self, tweets: DataFrame) -> None:
        """Index the archive's mentions. A skewed hashtag is split across files by event time."""
        deduplicated_df = (
            select_timestamped_tweets(tweets)
            .select("record_id", "hashtags", "event_time", "user_id", "location")
            .distinct()
        )
        mentions = (
            deduplicated_df.select(
                "*", F.posexplode("hashtags").alias("place", "hashtag")
            )
            .filter(F.col("hashtag").isNotNull())
            .withColumns(
                {"position": F.col("place") + 1, "event_date": F.to_date("event_time")}
            )
            .select(*_INDEX_SCHEMA.names)
        )
        sorted_df = mentions.orderBy("event_date", "hashtag", "event_time", "record_id")
        sorted_df.write.partitionBy("event_date").parquet(self.path)

    def lookup(
        self,
        hashtag: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return mentions of `hashtag` in `[since, until)`. Pass None to skip a filter."""
        mentions = self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)
        event_date = F.col("event_date")
        event_time = F.col("event_time")
        if hashtag is not None:
            mentions = mentions.filter(F.col("hashtag") == hashtag)
        if since is not None:
            start = time_literal(since)
            mentions = mentions.filter(
                (event_date >= F.to_date(start)) & (event_time >= start)
            )
        if until is not None:
            end = time_literal(until)
            mentions = mentions.filter(
                (event_date <= F.to_date(end)) & (event_time < end)
            )
        return mentions.drop("event_date")
