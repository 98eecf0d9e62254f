"""Archive decoded tweets for replay, or print them for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from tagtide.functions.aggregates import sum_or_zero
from tagtide.operators.messages import decode, decode_timed_tweets
from tagtide.schemas import ARCHIVED_TWEET, DECODED_TWEET, TWEET_MESSAGE, schema_of
from tagtide.streaming.runtime import (
    StreamSettings,
    start_append_stream,
    start_foreach_batch,
)

_ARCHIVE_SCHEMA = StructType(
    DECODED_TWEET.fields + schema_of(arrival_date=DateType()).fields
)


def _decode_records(records: DataFrame) -> DataFrame:
    return decode(records, TWEET_MESSAGE).select(*DECODED_TWEET.names)


def start_archive(
    records: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append one decoded row per record, including malformed ones, partitioned by arrival date."""
    decoded = _decode_records(records).withColumn(
        "arrival_date", F.to_date("arrived_at")
    )
    return start_append_stream(decoded, path, settings, partition_by=["arrival_date"])


def start_early_tweets(
    records: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the future-dated records excluded by `max_earliness`, in `FolderTopic` format."""
    is_early = F.col("event_time") > F.col("arrived_at") + settings.max_earliness
    early_records = (
        decode_timed_tweets(records).filter(is_early).select(*records.columns)
    )
    return start_append_stream(early_records, path, settings)


def start_console(
    records: DataFrame, settings: StreamSettings, num_rows: int = 20
) -> StreamingQuery:
    """Print the first `num_rows` decoded rows of each micro-batch.

    Avoids Spark's console sink, which collects the whole micro-batch just to print a few rows.
    """
    return start_foreach_batch(
        _decode_records(records), lambda batch, _: batch.show(num_rows), settings
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by `start_archive`."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)


def to_tweet_table(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive into a dataset's `tweets` table. Each write reassigns record IDs."""
    with_ids = archive.distinct().withColumn(
        "record_id", F.monotonically_increasing_id()
    )
    return with_ids.select(
        *(F.col(field.name).cast(field.dataType) for field in ARCHIVED_TWEET)
    )


def count_archive_by_date(archive: DataFrame) -> DataFrame:
    """Count records and mentions per event date, grouping missing timestamps under a null date."""
    return archive.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("records"),
        sum_or_zero(F.array_size(F.array_compact("hashtags"))).alias("mentions"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
