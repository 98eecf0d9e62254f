"""Kafka and file-backed message topics. Both return rows with schema `schemas.TOPIC_RECORD`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.folders import WriteOnceFolder
from tagtide.functions.text import to_compact_json
from tagtide.functions.times import as_utc
from tagtide.schemas import TOPIC_RECORD

TWEET_TOPIC = "raw-tweets"
COUNT_TOPIC = "processed-hashtags"
SUMMARY_TOPIC = "window-summaries"

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_PUBLICATION_FILE_FORMAT = "{:012d}.json"


class Topic(Protocol):
    """Interface for reading records from a topic and publishing messages to it."""

    name: str

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the `value` of each row as UTF-8, with at-least-once delivery.

        Any other columns form the message key.
        """

    def skips_offsets(self) -> bool:
        """Return whether offsets can have gaps without data loss."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. For reads, `name` may be a comma-separated list of topics.

    Requires the spark-sql-kafka package. `options` are passed to the connector unchanged. Reads
    are split into one task per core, regardless of the topic's partition count or skew.
    """

    spark: SparkSession
    servers: str
    name: str
    max_records_per_trigger: int | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream_options(self) -> dict[str, str]:
        """Return the connector options used by `stream`."""
        options = {
            **self._subscription(),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_records_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_trigger)
        return options | self._connection()

    def read(self) -> DataFrame:
        """Read all records the brokers still retain."""
        options = self._subscription() | self._connection()
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self) -> DataFrame:
        """Stream records from `starting_offsets`, or resume from a checkpoint."""
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return from_kafka_rows(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages from the executors."""
        writer = to_kafka_rows(messages).write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def skips_offsets(self) -> bool:
        """Return False, since Kafka assigns contiguous offsets within a partition."""
        return False

    def _subscription(self) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {"subscribe": self.name, "minPartitions": str(cores)}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka connector, keyed by any non-`value` columns.

    Kafka guarantees ordering only for messages with the same key. Without a key, a consumer
    could receive a row's stale total after its latest one.
    """
    key_cols = messages.drop("value").columns
    return (
        messages.select(to_compact_json(key_cols).alias("key"), "value")
        if key_cols
        else messages
    )


def from_kafka_rows(kafka_rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to topic records."""
    return kafka_rows.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        as_utc(F.col("timestamp")).alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: either a dump of a real topic or a substitute for one."""

    spark: SparkSession
    path: str
    name: str
    max_files_per_trigger: int | None = None

    def read(self) -> DataFrame:
        """Read all records at `path`."""
        return self.spark.read.schema(TOPIC_RECORD).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream records from existing and newly added files, oldest file first."""
        if not WriteOnceFolder(self.spark, self.path).exists():
            raise FileNotFoundError(f"there are no topic records at {self.path}")
        reader = self.spark.readStream.schema(TOPIC_RECORD)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # The file source accepts a single file only if the path is a glob pattern.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def publish(self, messages: DataFrame) -> None:
        """Append messages with unique, increasing offsets per partition and gaps between calls."""
        publish_log = WriteOnceFolder(self.spark, f"{self.path}/_publications")
        last_publish_id = publish_log.last_number(_PUBLICATION_FILE_FORMAT)
        first_offset = last_publish_id << _ROW_BITS
        publish_log.write_json(
            _PUBLICATION_FILE_FORMAT.format(last_publish_id + 1),
            {"first_offset": first_offset},
        )
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        records = messages.select(
            (row_index + first_offset).alias("msg_offset"),
            F.spark_partition_id().alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            as_utc(F.current_timestamp()).alias("arrived_at"),
            F.col("value").cast("binary"),
        )
        records.write.mode("append").parquet(self.path)

    def skips_offsets(self) -> bool:
        """Return whether `publish` has written here, as opposed to the path being a topic dump."""
        return WriteOnceFolder(self.spark, f"{self.path}/_publications").exists()
