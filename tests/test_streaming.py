"""Tests for streaming job behaviour across micro-batches."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.functions.times import MINUTE
from tagtide.schemas import COUNT_ROW, SUMMARY_ROW, TOPIC_RECORD
from tagtide.streaming import (
    alerts,
    archive,
    closed_windows,
    deduplication,
    episodes,
    heavy_hitters,
    leaderboard,
    result_join,
)
from tagtide.streaming.minute_logs import start_minute_logs
from tagtide.streaming.runtime import (
    MAX_LISTED_WINDOWS,
    Output,
    StreamSettings,
    await_all,
    start_foreach_batch,
)
from tagtide.streaming.trend_job import start_trend_job
from tagtide.tables.jdbc import embedded_database
from tagtide.tables.layouts import COUNT_LOG, WINDOW_COUNTS, WINDOW_SUMMARIES
from tests.building import (
    START,
    FailingTable,
    at,
    make_df,
    make_payload,
    make_records,
    write_table,
    written,
)
from tests.comparing import assert_rows


class TopicFeed:
    """Test helper that writes records to a topic one file at a time."""

    def __init__(self, work, name):
        self.topic = work.topic(name)
        self.delivered = 0

    def deliver(self, *payloads, arrived_at=START):
        rows = make_records(payloads, self.delivered, arrived_at=arrived_at)
        write_table(
            Path(self.topic.path, f"{self.delivered}.parquet"), rows, TOPIC_RECORD
        )
        self.delivered += len(rows)
        return self.topic.stream()


def make_tweet_payload(minute, *hashtags):
    return make_payload(timestamp=at(minute), hashtags=hashtags)


def await_query(query):
    await_all(query)
    return query


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def read_published_messages(output):
    return [
        json.loads(row.value)
        for row in output.topic.read().orderBy("msg_offset").collect()
    ]


def create_outputs(work, count_layout=WINDOW_COUNTS):
    counts = work.output("counts", count_layout, "processed-hashtags")
    return counts, work.output("summaries", WINDOW_SUMMARIES, "window-summaries")


@pytest.fixture
def feed(work):
    return TopicFeed(work, "raw-tweets")


def test_trend_job_publishes_totals_for_each_written_row(work, feed):
    counts, summaries = create_outputs(work)
    for minute, payloads in [
        (2.51, [make_tweet_payload(1, "a"), make_tweet_payload(2)]),
        (900, [make_tweet_payload(3, "b", "b")]),
    ]:
        stream = feed.deliver(*payloads, arrived_at=at(minute))
        await_query(start_trend_job(stream, counts, summaries, work.draining()))
    window = {"window_start": written(START), "window_end": written(at(15))}
    assert read_published_messages(counts) == [
        {"timestamp": written(at(2.5)), "hashtag": "a", "count": 1, **window},
        {"timestamp": written(at(900)), "hashtag": "b", "count": 2, **window},
    ]
    assert read_published_messages(summaries) == [
        {
            **window,
            "total_tweets": 2,
            "unique_hashtags": 1,
            "most_popular_hashtag": "a",
        },
        {
            **window,
            "total_tweets": 3,
            "unique_hashtags": 2,
            "most_popular_hashtag": "b",
        },
    ]


def test_backlog_exceeding_max_listed_windows_is_fully_summarised(work, feed):
    counts, summaries = create_outputs(work)
    backlog = [make_tweet_payload(15 * i, "a") for i in range(MAX_LISTED_WINDOWS + 5)]
    for payloads in ([make_tweet_payload(-20, "b")], backlog):
        await_query(
            start_trend_job(feed.deliver(*payloads), counts, summaries, work.draining())
        )
    assert (
        summaries.table.read().count()
        == len(read_published_messages(summaries))
        == len(backlog) + 1
    )


def test_micro_batch_without_tweets_writes_nothing(work, feed):
    counts, summaries = create_outputs(work)
    await_query(
        start_trend_job(feed.deliver(b"{}", None), counts, summaries, work.draining())
    )
    for output in (counts, summaries):
        assert output.table.current_parts() == []
        assert not list(Path(output.topic.path).iterdir())
        assert_rows(output.table.read(), [])


def test_failed_write_fails_batch_and_restart_completes_it(work, feed):
    counts, summaries = create_outputs(work)
    stream = feed.deliver(make_tweet_payload(1, "a"))
    failing_output = Output(FailingTable(), summaries.topic)
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_query(start_trend_job(stream, counts, failing_output, work.draining()))
    assert read_published_messages(summaries) == []
    await_query(
        start_trend_job(
            feed.deliver(make_tweet_payload(2, "a")), counts, summaries, work.draining()
        )
    )
    assert_rows(counts.table.read().select("hashtag", "count"), [("a", 2)])
    assert_rows(summaries.table.read(), [(START, at(15), 2, 1, "a")])


def test_trend_job_upserts_into_database_tables(spark, work, feed):
    with embedded_database(spark) as database:
        counts, summaries = create_outputs(replace(work, database=database))
        for payloads in (
            [make_tweet_payload(1, "a"), make_tweet_payload(20)],
            [make_tweet_payload(2, "a ", "a ", "a", "a ")],
        ):
            await_query(
                start_trend_job(
                    feed.deliver(*payloads), counts, summaries, work.draining()
                )
            )
        assert_rows(
            counts.table.read().select("hashtag", "count"), [("a", 2), ("a ", 3)]
        )
        expected = [(START, at(15), 2, 2, "a "), (at(15), at(30), 1, 0, None)]
        assert_rows(summaries.table.read(), expected)


def test_max_lateness_evicts_old_windows_and_drops_late_records(work, feed):
    counts, summaries = create_outputs(work)
    settings = replace(work.draining(), max_lateness=10 * MINUTE)
    for payloads in (
        [make_tweet_payload(1, "a"), make_tweet_payload(125, "b")],
        [make_tweet_payload(2, "a"), make_tweet_payload(119, "c")],
    ):
        query = await_query(
            start_trend_job(feed.deliver(*payloads), counts, summaries, settings)
        )
    assert_rows(
        counts.table.read().select("hashtag", "count"), [("a", 1), ("b", 1), ("c", 1)]
    )
    # Two windows remain open, each with one tweet count and one hashtag count in state.
    assert count_state_rows(query) == 4


def test_max_earliness_prevents_future_timestamps_from_advancing_watermark(work, feed):
    counts, summaries = create_outputs(work)
    settings = replace(
        work.draining(), max_lateness=10 * MINUTE, max_earliness=5 * MINUTE
    )
    for payloads in (
        [make_tweet_payload(1, "a"), make_tweet_payload(500_000, "next year")],
        [make_tweet_payload(5, "a")],
    ):
        await_query(
            start_trend_job(feed.deliver(*payloads), counts, summaries, settings)
        )
    assert_rows(counts.table.read().select("hashtag", "count"), [("a", 2)])


def test_processing_time_trigger_picks_up_new_records(work, feed):
    table = work.table("episodes", episodes.EPISODES)
    settings = StreamSettings(work.checkpoint("live"), timedelta(milliseconds=200))
    query = episodes.start_episodes(
        feed.deliver(make_tweet_payload(1, "a")), table, settings
    )
    try:
        query.processAllAvailable()
        feed.topic.publish(
            make_df(work.spark, [(make_tweet_payload(2, "a"),)], "value binary")
        )
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        await_all(query, at_most=timedelta(0))
    assert not query.isActive
    assert_rows(table.read(), [("a", at(1), at(2), 2)])


def test_summary_table_keeps_latest_minute_with_out_of_order_input(work, feed):
    counts, summaries = create_outputs(work, COUNT_LOG)
    for minute, payloads in [
        (5, [make_tweet_payload(1, "a", "b"), make_tweet_payload(1, "b", "a")]),
        (3, [make_tweet_payload(1, "c")]),
    ]:
        stream = feed.deliver(*payloads, arrived_at=at(minute))
        await_query(start_minute_logs(stream, counts, summaries, work.draining()))
    assert_rows(summaries.table.read(), [(START, at(15), 2, 2, "a")])
    assert [
        message["most_popular_hashtag"]
        for message in read_published_messages(summaries)
    ] == ["a", "c"]
    assert {message["timestamp"] for message in read_published_messages(counts)} == {
        written(at(4)),
        written(at(6)),
    }


def test_minute_logs_evict_state_by_arrival_time_and_count_late_tweets(work, feed):
    counts, _ = create_outputs(work, COUNT_LOG)
    settings = replace(work.draining(), max_lateness=5 * MINUTE)
    for minute in (1, 500, 3000):
        stream = feed.deliver(make_tweet_payload(1, "a"), arrived_at=at(minute))
        query = await_query(start_minute_logs(stream, counts, None, settings))
    assert counts.table.read().count() == 3
    assert count_state_rows(query) == 2


def test_closed_windows_are_emitted_once_and_open_windows_survive_restart(
    spark, work, feed
):
    path = work.path("closed")

    def process_batch(*payloads):
        stream = feed.deliver(*payloads)
        query = await_query(
            closed_windows.start_closed_summaries(stream, path, work.draining())
        )
        return spark.read.schema(SUMMARY_ROW).parquet(path), count_state_rows(query)

    first_summary = (START, at(15), 2, 2, "b")
    assert_rows(
        process_batch(make_tweet_payload(1, "a"), make_tweet_payload(24.99))[0], []
    )
    assert_rows(
        process_batch(make_tweet_payload(2, "b", "b"), make_tweet_payload(25))[0],
        [first_summary],
    )
    closed_df, state_row_count = process_batch(
        make_tweet_payload(3, "too late"), make_tweet_payload(60)
    )
    assert_rows(closed_df, [first_summary, (at(15), at(30), 2, 0, None)])
    assert state_row_count == 1


@pytest.mark.parametrize("max_lateness", [None, 10 * MINUTE])
def test_hashtag_reenters_leaderboard_with_full_count(work, feed, max_lateness):
    table = work.table("board", leaderboard.LEADERBOARD)
    settings = replace(work.draining(), max_lateness=max_lateness)
    for hashtags, expected_leaders in [
        ("aab", "a2 b1"),
        ("ccc", "c3 a2"),
        ("bbb", "b4 c3"),
    ]:
        stream = feed.deliver(make_tweet_payload(59, *hashtags))
        await_query(leaderboard.start_leaderboard(stream, table, settings, size=2))
        rows = table.read().orderBy("window_start", "position").collect()
        assert [
            f"{row.hashtag}{row['count']}" for row in rows
        ] == expected_leaders.split() * 4


def test_deduplication_state_survives_restarts_and_expires_after_max_lateness(
    work, feed
):
    counts = work.table("counts", deduplication.DISTINCT_TWEET_COUNTS)
    settings = replace(work.draining(), max_lateness=10 * MINUTE)
    payload = make_tweet_payload(1, "a")
    for payloads in (
        [payload, payload],
        [payload, payload + b" "],
        [make_tweet_payload(90)],
    ):
        stream = feed.deliver(*payloads)
        query = await_query(
            deduplication.start_distinct_counts(stream, counts, settings)
        )
    assert_rows(counts.read(), [(START, at(15), "a", 2)])
    assert count_state_rows(query) == 1


def test_late_mention_merges_two_episodes(work, feed):
    table = work.table("episodes", episodes.EPISODES)
    stream = feed.deliver(
        make_tweet_payload(0, "a"),
        make_tweet_payload(30, "a"),
        make_tweet_payload(45.02, "a"),
    )
    await_query(episodes.start_episodes(stream, table, work.draining()))
    assert table.read().count() == 3
    await_query(
        episodes.start_episodes(
            feed.deliver(make_tweet_payload(15, "a")), table, work.draining()
        )
    )
    assert_rows(table.read().filter("mentions > 1"), [("a", at(0), at(30), 3)])


def test_spike_alert_is_emitted_and_updated_in_open_window(spark, work, feed):
    history_df = make_df(spark, [(START, "a", 1, at(-60), at(-45))], COUNT_ROW)
    table = work.table("alerts", alerts.SPIKE_ALERTS)
    for hashtags, expected_counts in [("aaaaa", []), ("a", [6]), ("aa", [8])]:
        stream = feed.deliver(make_tweet_payload(1, *hashtags))
        await_query(
            alerts.start_spike_alerts(stream, history_df, table, work.draining())
        )
        assert_rows(
            table.read(), [(START, "a", count, 1.0) for count in expected_counts]
        )


def test_heavy_hitters_stay_within_error_bound_with_few_counters(work, feed):
    rng = Random(3)
    capacity = 20
    exact_counts = Counter()
    counters = work.table("counters", heavy_hitters.COUNTERS)
    for batch in range(4):
        rare_hashtags = [f"batch{batch}-{rng.randrange(40)}" for _ in range(700)]
        hashtags = rare_hashtags + ["steady"] * 200 + [f"peak{batch}"] * 100
        exact_counts.update(hashtags)
        stream = feed.deliver(make_tweet_payload(batch, *hashtags))
        await_query(
            heavy_hitters.start_heavy_hitters(
                stream, counters, work.draining(), capacity
            )
        )
        estimated_counts = dict(counters.read().collect())
        assert estimated_counts.pop(None) == exact_counts.total()
        assert len(estimated_counts) <= capacity
        for hashtag, mentions in exact_counts.items():
            assert (
                0
                <= mentions - estimated_counts.get(hashtag, 0)
                <= exact_counts.total() / (capacity + 1)
            )
    heavy_hitters_df = heavy_hitters.heavy_hashtags(
        counters.read(), min_share=0.2, capacity=capacity
    )
    assert_rows(
        heavy_hitters_df.select("hashtag", "total_mentions"), [("steady", 4000)]
    )


def test_result_join_evicts_state_after_max_lateness(spark, work):
    counts = TopicFeed(work, "processed-hashtags")
    summaries = TopicFeed(work, "window-summaries")
    settings = replace(work.draining(), max_lateness=MINUTE)
    path = work.path("pairs")
    state_row_counts = []
    for minute in (0.5, 100.5, 200.5):
        left = counts.deliver(make_payload(window_start=START), arrived_at=at(minute))
        right = summaries.deliver(
            make_payload(window_start=START), arrived_at=at(minute + 1)
        )
        query = await_query(
            result_join.start_result_join(left, right, path, settings, lanes=2)
        )
        state_row_counts.append(count_state_rows(query))
    pairs_df = spark.read.parquet(path).select("count_offset", "summary_offset")
    assert_rows(pairs_df, [(0, 0), (1, 1), (2, 2)])
    assert state_row_counts[2] == state_row_counts[0]


def test_await_all_stops_other_queries_when_one_fails(work, feed):
    stream = feed.deliver(make_tweet_payload(1, "a"))
    archive_query = archive.start_archive(
        stream, work.path("a"), StreamSettings(work.checkpoint("a"))
    )
    failing_query = start_foreach_batch(
        stream, FailingTable().upsert, StreamSettings(work.checkpoint("b"))
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        await_all(archive_query, failing_query)
    assert not archive_query.isActive


def test_console_prints_decoded_tweets(work, feed, capsys):
    await_query(
        archive.start_console(
            feed.deliver(make_tweet_payload(1, "shown")), work.draining()
        )
    )
    assert "[shown]" in capsys.readouterr().out


def test_starting_job_leaves_session_config_unchanged(spark, work, feed):
    original_conf = spark.conf.getAll
    await_query(
        archive.start_archive(
            feed.deliver(make_tweet_payload(1)), work.path("archive"), work.draining()
        )
    )
    assert spark.conf.getAll == original_conf
