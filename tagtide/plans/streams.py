"""Plans for streaming jobs. Each processes all available records in a data directory and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.publishing import publish_tweets
from tagtide.jobs.workspace import Workspace
from tagtide.plans.fragments import (
    ARCHIVED_TWEETS,
    COUNT_MESSAGES,
    DECODED_TWEETS,
    STREAMED_TWEETS,
    SUMMARY_MESSAGES,
    VOLUMES,
    count_log_sql,
    window_counts_sql,
    mentions_sql,
    window_summaries_sql,
    with_high_water_mark_sql,
)
from tagtide.schemas import SUMMARY_ROW
from tagtide.scratch import prepare_lookup, new_work_dir, write_and_read
from tagtide.sources.datasets import Dataset
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC, TWEET_TOPIC
from tagtide.streaming import (
    alerts,
    archive,
    backlog,
    closed_windows,
    deduplication,
    episodes,
    heavy_hitters,
    leaderboard,
    minute_logs,
    monitor,
    parity,
    result_join,
    trend_job,
)
from tagtide.streaming.runtime import await_all
from tagtide.tables.layouts import (
    COUNT_LOG,
    COUNT_TABLE,
    SUMMARY_TABLE,
    WINDOW_COUNTS,
    WINDOW_SUMMARIES,
)


def _read_tweet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).raw_tweets().stream()


def stream_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and join each hashtag count to its window summary."""
    workspace = Workspace.fresh(spark, "trend-job")
    counts = workspace.output(COUNT_TABLE, WINDOW_COUNTS, COUNT_TOPIC)
    summaries = workspace.output(SUMMARY_TABLE, WINDOW_SUMMARIES, SUMMARY_TOPIC)
    records = _read_tweet_stream(spark, data_dir)
    await_all(
        trend_job.start_trend_job(records, counts, summaries, workspace.draining())
    )
    join_keys = ["window_start", "window_end"]
    summaries_df = summaries.table.read()
    # An outer join from the summaries could not split a skewed window's counts across tasks.
    return (
        counts.table.read()
        .select(*join_keys, "hashtag", "count")
        .join(prepare_lookup(summaries_df), join_keys)
        .unionByName(
            summaries_df.filter("unique_hashtags = 0"), allowMissingColumns=True
        )
    )


STREAM_TREND_JOB_SQL = f"""
    SELECT window_start, window_end, hashtag, count,
           total_tweets, unique_hashtags, most_popular_hashtag
    FROM {window_summaries_sql(STREAMED_TWEETS)}
    LEFT JOIN {window_counts_sql(STREAMED_TWEETS)} USING (window_start, window_end)"""


def stream_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through the main streaming job and return the summary table."""
    workspace = Workspace.fresh(spark, "replay")
    topic = workspace.topic(TWEET_TOPIC)
    publish_tweets(Dataset(spark, data_dir).tweets(), topic)
    counts = workspace.output(COUNT_TABLE, WINDOW_COUNTS, COUNT_TOPIC)
    summaries = workspace.output(SUMMARY_TABLE, WINDOW_SUMMARIES, SUMMARY_TOPIC)
    await_all(
        trend_job.start_trend_job(
            topic.stream(), counts, summaries, workspace.draining()
        )
    )
    return summaries.table.read()


STREAM_ARCHIVE_REPLAY_SQL = f"""
    WITH replayed AS (SELECT DISTINCT ON (record_id) * FROM {ARCHIVED_TWEETS})
    SELECT * EXCLUDE (top_count) FROM {window_summaries_sql("replayed")}"""


def stream_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per arrival minute, window and hashtag."""
    workspace = Workspace.fresh(spark, "count-log")
    counts = workspace.output(COUNT_TABLE, COUNT_LOG, COUNT_TOPIC)
    records = _read_tweet_stream(spark, data_dir)
    await_all(
        minute_logs.start_minute_logs(records, counts, None, workspace.draining())
    )
    return counts.table.read()


STREAM_COUNT_LOG_SQL = f"SELECT * FROM {count_log_sql(STREAMED_TWEETS)}"


def stream_summary_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tweets per arrival minute and window, flagging each window's last write."""
    workspace = Workspace.fresh(spark, "summary-log")
    summaries = workspace.output(SUMMARY_TABLE, WINDOW_SUMMARIES, SUMMARY_TOPIC)
    summary_log = workspace.table("summary_log", minute_logs.SUMMARY_LOG)
    records = _read_tweet_stream(spark, data_dir)
    await_all(
        minute_logs.start_minute_logs(
            records, None, summaries, workspace.draining(), summary_log
        )
    )
    return minute_logs.with_last_write_flag(summary_log.read())


STREAM_SUMMARY_LOG_SQL = f"""
    WITH writes AS (
        SELECT minute, window_start, window_end, count(*) AS total_tweets,
               count(DISTINCT hashtags) AS unique_hashtags
        FROM {STREAMED_TWEETS} GROUP BY ALL),
    leaders AS (
        SELECT minute, window_start, hashtag FROM {mentions_sql(STREAMED_TWEETS)}
        GROUP BY minute, window_start, hashtag
        QUALIFY 1 = row_number() OVER (
            PARTITION BY minute, window_start ORDER BY count(*) DESC, hashtag))
    SELECT minute + INTERVAL 1 MINUTE AS written_at, window_start, window_end, total_tweets,
           unique_hashtags, hashtag AS most_popular_hashtag,
           minute = max(minute) OVER (PARTITION BY window_start) AS is_last
    FROM writes LEFT JOIN leaders USING (minute, window_start)"""


def stream_resume_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tweet backlog to the stored totals per window and hashtag exactly once."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "backlog")
    totals = workspace.table("totals", backlog.TOTALS)
    records = dataset.raw_tweets().stream()
    await_all(
        backlog.start_backlog(
            records, dataset.stored_counts(), totals, workspace.draining()
        )
    )
    return totals.read()


STREAM_RESUME_BACKLOG_SQL = f"""
    SELECT window_start, hashtag, coalesce(total, 0)::BIGINT AS stored_count,
           coalesce(added.count, 0) AS added_count, stored_count + added_count AS count
    FROM (SELECT window_start, hashtag, sum(count) AS total FROM stored_counts
          WHERE window_start IS NOT NULL GROUP BY ALL)
    FULL JOIN {window_counts_sql(STREAMED_TWEETS)} added USING (window_start, hashtag)"""


def stream_tweet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded tweets to the archive and return its counts per event date."""
    workspace = Workspace.fresh(spark, "archive")
    path = workspace.path("archive")
    await_all(
        archive.start_archive(
            _read_tweet_stream(spark, data_dir), path, workspace.draining()
        )
    )
    return archive.count_archive_by_date(archive.read_archive(spark, path))


STREAM_TWEET_ARCHIVE_SQL = f"""
    SELECT timestamp::DATE AS event_date, count(*) AS records,
           coalesce(sum(list_count(hashtags)), 0)::BIGINT AS mentions,
           min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM {DECODED_TWEETS} GROUP BY ALL"""


def stream_topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three topic streams and report volume and missing offsets per partition."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "monitor")
    records = (
        dataset.raw_tweets()
        .stream()
        .union(dataset.count_messages().stream())
        .union(dataset.summary_messages().stream())
    )
    offset_blocks = workspace.table("offset_blocks", monitor.OFFSET_BLOCKS)
    await_all(monitor.start_monitor(records, offset_blocks, workspace.draining()))
    return monitor.partition_report(offset_blocks.read())


STREAM_TOPIC_MONITOR_SQL = """
    SELECT topic, msg_partition, count(*) AS records,
           count(DISTINCT msg_offset) AS distinct_offsets,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           last_offset - first_offset + 1 - distinct_offsets AS missing_offsets,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
           max(arrived_at) AS last_arrival
    FROM (FROM raw_tweets UNION ALL FROM count_messages UNION ALL FROM summary_messages)
    GROUP BY topic, msg_partition"""


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-window streaming results (10-minute watermark) with a batch over all records."""
    topic = Dataset(spark, data_dir).raw_tweets()
    workspace = Workspace.fresh(spark, "parity")
    arrival_counts = workspace.table("arrival_tallies", parity.ARRIVAL_COUNTS)
    await_all(
        parity.start_arrival_counts(
            topic.stream(), arrival_counts, workspace.draining()
        )
    )
    comparison = parity.compare_with_batch(arrival_counts.read(), topic.read())
    return write_and_read(comparison, new_work_dir(spark, "parity-report"))


_PUNCTUAL_TWEETS = f"""(
    FROM {with_high_water_mark_sql(STREAMED_TWEETS)}
    WHERE high_water IS NULL OR window_end > high_water - INTERVAL 10 MINUTE)"""

STREAM_BATCH_PARITY_SQL = f"""
    SELECT window_start, coalesce(s.total_tweets, 0) AS stream_tweets,
           b.total_tweets AS batch_tweets, s.most_popular_hashtag AS stream_top_hashtag,
           b.most_popular_hashtag AS batch_top_hashtag,
           stream_tweets = batch_tweets AS same_record_count,
           stream_top_hashtag IS NOT DISTINCT FROM batch_top_hashtag AS same_top_hashtag
    FROM {window_summaries_sql(STREAMED_TWEETS)} b
    LEFT JOIN {window_summaries_sql(_PUNCTUAL_TWEETS)} s USING (window_start)"""


def stream_closed_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final summary of each window closed by the 10-minute watermark."""
    workspace = Workspace.fresh(spark, "closed-windows")
    records = _read_tweet_stream(spark, data_dir)
    path = workspace.path("closed_summaries")
    await_all(
        closed_windows.start_closed_summaries(records, path, workspace.draining())
    )
    return spark.read.schema(SUMMARY_ROW).parquet(path)


STREAM_CLOSED_WINDOW_SUMMARY_SQL = f"""
    SELECT * EXCLUDE (top_count) FROM {window_summaries_sql(STREAMED_TWEETS)}
    WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM {STREAMED_TWEETS})"""


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per one-hour window, sliding every 15 minutes."""
    workspace = Workspace.fresh(spark, "leaderboard")
    table = workspace.table("leaderboard", leaderboard.LEADERBOARD)
    await_all(
        leaderboard.start_leaderboard(
            _read_tweet_stream(spark, data_dir), table, workspace.draining()
        )
    )
    return table.read()


STREAM_SLIDING_LEADERBOARD_SQL = f"""
    WITH hours AS (
        SELECT window_start - to_minutes(unnest([0, 15, 30, 45])) AS window_start, hashtag
        FROM {mentions_sql(STREAMED_TWEETS)})
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
           row_number() OVER (
               PARTITION BY window_start ORDER BY count(*) DESC, hashtag)::INTEGER AS position,
           hashtag, count(*) AS count
    FROM hours GROUP BY window_start, hashtag QUALIFY position <= 10"""


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per window and hashtag after deduplicating byte-identical messages."""
    workspace = Workspace.fresh(spark, "distinct-counts")
    counts = workspace.table(COUNT_TABLE, deduplication.DISTINCT_TWEET_COUNTS)
    records = _read_tweet_stream(spark, data_dir)
    await_all(
        deduplication.start_distinct_counts(records, counts, workspace.draining())
    )
    return counts.read()


STREAM_DEDUP_COUNTS_SQL = f"""
    WITH payloads AS (SELECT DISTINCT ON (value) * FROM {STREAMED_TWEETS})
    SELECT * FROM {window_counts_sql("payloads")}"""


def stream_hashtag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hashtag's mentions into sessions, splitting on gaps longer than 15 minutes."""
    workspace = Workspace.fresh(spark, "episodes")
    table = workspace.table("episodes", episodes.EPISODES)
    await_all(
        episodes.start_episodes(
            _read_tweet_stream(spark, data_dir), table, workspace.draining()
        )
    )
    return table.read()


STREAM_HASHTAG_EPISODES_SQL = f"""
    WITH pauses AS (
        SELECT hashtag, event_time,
               event_time - lag(event_time) OVER (PARTITION BY hashtag ORDER BY event_time) AS pause
        FROM {mentions_sql(STREAMED_TWEETS)}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
                  OVER (PARTITION BY hashtag ORDER BY event_time) AS episode
        FROM pauses)
    SELECT hashtag, min(event_time) AS first_time, max(event_time) AS last_time,
           count(*) AS mentions
    FROM numbered GROUP BY hashtag, episode"""


def stream_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics for streamed hashtags that are absent from the stored counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "new-hashtags")
    table = workspace.table("new_hashtags", alerts.NEW_HASHTAGS)
    records = dataset.raw_tweets().stream()
    await_all(
        alerts.start_new_hashtags(
            records, dataset.stored_counts(), table, workspace.draining()
        )
    )
    return table.read()


STREAM_NEW_HASHTAGS_SQL = f"""
    SELECT hashtag, min(event_time) AS first_time, max(event_time) AS last_time,
           min(arrived_at) AS first_arrival, count(*) AS mentions
    FROM {mentions_sql(STREAMED_TWEETS)} ANTI JOIN stored_counts USING (hashtag) GROUP BY ALL"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on streaming counts of at least 5 that exceed 5x the hashtag's historical mean."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "spike-alerts")
    table = workspace.table("spike_alerts", alerts.SPIKE_ALERTS)
    records = dataset.raw_tweets().stream()
    await_all(
        alerts.start_spike_alerts(
            records, dataset.stored_counts(), table, workspace.draining()
        )
    )
    return table.read()


STREAM_SPIKE_ALERTS_SQL = f"""
    WITH history AS (
        SELECT hashtag, sum(volume) AS total,
               (SELECT count(DISTINCT window_start) FROM {VOLUMES}) AS windows
        FROM {VOLUMES} GROUP BY hashtag)
    SELECT window_start, hashtag, count, coalesce(total / windows, 0) AS baseline
    FROM {window_counts_sql(STREAMED_TWEETS)} LEFT JOIN history USING (hashtag)
    WHERE count >= 5 AND coalesce(count * windows > 5 * total, true)"""


def stream_heavy_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashtags (roughly 0.5% or more of all mentions) using 1,000 counters."""
    workspace = Workspace.fresh(spark, "heavy-hitters")
    counters = workspace.table("counters", heavy_hitters.COUNTERS)
    records = _read_tweet_stream(spark, data_dir)
    await_all(
        heavy_hitters.start_heavy_hitters(records, counters, workspace.draining())
    )
    return heavy_hitters.heavy_hashtags(counters.read())


def stream_result_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each count message to summaries of the same window arriving up to a minute later."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "result-join")
    counts = dataset.count_messages().stream()
    summaries = dataset.summary_messages().stream()
    path = workspace.path("pairs")
    await_all(
        result_join.start_result_join(counts, summaries, path, workspace.draining())
    )
    return spark.read.schema(result_join.RESULT_PAIR).parquet(path)


STREAM_RESULT_JOIN_SQL = f"""
    SELECT DISTINCT c.msg_partition AS count_partition, c.msg_offset AS count_offset,
           s.msg_partition AS summary_partition, s.msg_offset AS summary_offset,
           window_start, hashtag, count, total_tweets, most_popular_hashtag
    FROM {COUNT_MESSAGES} c JOIN {SUMMARY_MESSAGES} s USING (window_start)
    WHERE s.arrived_at BETWEEN c.arrived_at AND c.arrived_at + INTERVAL 60 SECOND"""
