"""Tests for folder-backed and Kafka topics."""

from datetime import UTC, datetime, timedelta

import pytest

from tagtide.jobs.workspace import MAX_RECORDS_PER_TRIGGER, Workspace
from tagtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
)
from tagtide.streaming.monitor import subscribe_to_all_topics
from tests.building import START, make_df
from tests.comparing import assert_rows


def test_folder_topic_returns_published_records_with_unique_offsets(spark, work):
    topic = work.topic("news")
    for _ in range(2):
        topic.publish(
            make_df(spark, [(f"ü{number}",) for number in range(20)], "value string")
        )
    rows = topic.read().collect()
    assert sorted(row.value for row in rows) == sorted(
        [f"ü{n}".encode() for n in range(20)] * 2
    )
    assert len({(row.msg_partition, row.msg_offset) for row in rows}) == 40
    assert {row.topic for row in rows} == {"news"}
    assert abs(rows[0].arrived_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_streaming_from_missing_folder_raises(spark, work):
    with pytest.raises(FileNotFoundError):
        FolderTopic(spark, work.path("mistyped"), "news").stream()


def test_converts_kafka_rows_to_topic_records_in_utc(spark):
    kafka_df = make_df(
        spark,
        [(None, b"{}", "news", 2, 17, START.replace(tzinfo=UTC), 1)],
        "key binary, value binary, topic string, partition int, offset long,"
        " timestamp timestamp, timestampType int",
    )
    assert_rows(from_kafka_rows(kafka_df), [(17, 2, "news", START, b"{}")])


def test_serializes_key_columns_as_kafka_key(spark):
    messages_df = make_df(
        spark,
        [(START, "a", "{}")],
        "window_start timestamp_ntz, hashtag string, value string",
    )
    expected_key = '{"window_start":"2026-03-08 02:00:00","hashtag":"a"}'
    assert_rows(to_kafka_rows(messages_df), [(expected_key, "{}")])
    assert to_kafka_rows(messages_df.select("value")).columns == ["value"]


def test_kafka_topic_defaults_to_earliest_offsets_and_fails_on_data_loss(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "news", options={"minPartitions": "64"}
    )
    assert topic.stream_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "news",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "minPartitions": "64",
    }


def test_monitor_subscribes_to_all_topics_with_rate_limit_and_tolerates_data_loss(
    spark,
):
    options = subscribe_to_all_topics(spark, "broker.example:9092").stream_options()
    assert options["subscribe"] == "raw-tweets,processed-hashtags,window-summaries"
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "10000",
        "false",
    )


def test_workspace_limits_offsets_per_trigger(spark):
    def get_max_offsets(**options):
        work = Workspace(spark, "unused", "broker.example:9092", kafka_options=options)
        return work.topic("news").stream_options()["maxOffsetsPerTrigger"]

    assert get_max_offsets() == str(MAX_RECORDS_PER_TRIGGER)
    assert get_max_offsets(maxOffsetsPerTrigger="7") == "7"
