"""Monitor record volume and missing offsets per topic partition.

Seen offsets are tracked in bitmaps, with 64 offsets per row. This is exact regardless of
delivery order, and distributes the rows of a high-volume partition across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.messages import payload_bytes
from tagtide.schemas import INT, LONG, TEXT, TIME, schema_of
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC, TWEET_TOPIC, KafkaTopic
from tagtide.streaming.runtime import StreamSettings, start_merge_stream
from tagtide.tables.layouts import Layout
from tagtide.tables.parquet import ParquetTable


def _offset_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("last_arrival").alias("last_arrival"),
    ]


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*OFFSET_BLOCKS.key).agg(
        F.bit_or("seen").alias("seen"), *_offset_aggregates()
    )


OFFSET_BLOCKS = Layout(
    schema_of(
        topic=TEXT,
        msg_partition=INT,
        block=LONG,
        seen=LONG,
        records=LONG,
        first_offset=LONG,
        last_offset=LONG,
        payload_bytes=LONG,
        last_arrival=TIME,
    ),
    key=("topic", "msg_partition", "block"),
    merge=_merge_blocks,
)


def subscribe_to_all_topics(
    spark: SparkSession, servers: str, max_records_per_trigger: int | None = 10_000
) -> KafkaTopic:
    """Return a single subscription to all three topics that does not fail on data loss."""
    topic_names = ",".join([TWEET_TOPIC, COUNT_TOPIC, SUMMARY_TOPIC])
    return KafkaTopic(
        spark, servers, topic_names, max_records_per_trigger, fail_on_data_loss=False
    )


def start_monitor(
    records: DataFrame, blocks: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Track offsets and payload sizes of records from any topics in an `OFFSET_BLOCKS` table."""
    record_metrics = records.select(
        "topic",
        "msg_partition",
        F.shiftright("msg_offset", 6).alias("block"),
        F.expr("shiftleft(1L, int(msg_offset & 63))").alias("seen"),
        F.lit(1).alias("records"),
        F.col("msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("last_offset"),
        payload_bytes().alias("payload_bytes"),
        F.col("arrived_at").alias("last_arrival"),
    )
    return start_merge_stream(record_metrics, blocks, settings)


def partition_report(blocks: DataFrame) -> DataFrame:
    """Report records, bytes, and seen and missing offsets per topic partition.

    Missing offsets are counted only between the first and last offset seen.
    """
    missing_offsets = (
        F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")
    )
    return (
        blocks.groupBy("topic", "msg_partition")
        .agg(
            F.sum(F.bit_count("seen")).alias("distinct_offsets"), *_offset_aggregates()
        )
        .select(
            "topic",
            "msg_partition",
            "records",
            "distinct_offsets",
            "first_offset",
            "last_offset",
            missing_offsets.alias("missing_offsets"),
            "payload_bytes",
            "last_arrival",
        )
    )
