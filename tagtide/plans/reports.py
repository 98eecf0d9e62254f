"""Plans for the batch job and its three analyses, the comparison report and the end-to-end run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.batch_trends import run_batch_job
from tagtide.jobs.comparison import flatten_report, run_comparison
from tagtide.jobs.end_to_end import run_end_to_end
from tagtide.jobs.workspace import Workspace
from tagtide.operators import history
from tagtide.plans.fragments import STREAMED_TWEETS
from tagtide.plans.streams import STREAM_COUNT_LOG_SQL
from tagtide.scratch import new_work_dir, write_and_read
from tagtide.sources.datasets import Dataset
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC
from tagtide.tables.layouts import (
    COUNT_LOG,
    COUNT_TABLE,
    SUMMARY_TABLE,
    WINDOW_SUMMARIES,
)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags by maximum stored count."""
    return history.top_hashtags(Dataset(spark, data_dir).stored_counts())


TOP_HASHTAGS_SQL = """
    SELECT row_number() OVER (
               ORDER BY max(count) DESC NULLS LAST, count(*) DESC, hashtag)::INTEGER AS position,
           hashtag, count(*) AS windows_appeared, max(count)::BIGINT AS max_count
    FROM stored_counts GROUP BY hashtag QUALIFY position <= 10"""


def active_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five windows with the most stored count rows."""
    return history.active_windows(Dataset(spark, data_dir).stored_counts())


ACTIVE_WINDOWS_SQL = """
    SELECT row_number() OVER (
               ORDER BY count(*) DESC, window_start NULLS LAST, window_end NULLS LAST
           )::INTEGER AS position,
           window_start, window_end, count(*) AS unique_hashtags,
           max(count)::BIGINT AS max_hashtag_count
    FROM stored_counts GROUP BY window_start, window_end QUALIFY position <= 5"""


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each hashtag's maximum count per window, sorted by window and rank."""
    trends = history.hashtag_trends(Dataset(spark, data_dir).stored_counts()).drop(
        "records"
    )
    return write_and_read(trends, new_work_dir(spark, "hashtag-trends"))


HASHTAG_TRENDS_SQL = """
    SELECT window_start, hashtag, max(count)::BIGINT AS count,
           row_number() OVER (
               PARTITION BY window_start ORDER BY max(count) DESC NULLS LAST, hashtag
           )::INTEGER AS position
    FROM stored_counts GROUP BY window_start, hashtag"""


def hashtag_trends_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 hashtag trend rows, as printed by the batch job."""
    return history.get_earliest_trends(Dataset(spark, data_dir).stored_counts())


HASHTAG_TRENDS_SAMPLE_SQL = f"""{HASHTAG_TRENDS_SQL}
    ORDER BY window_start NULLS FIRST, position LIMIT 10"""


def hashtag_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored counts per hashtag. The comparison ranks streaming results by this total."""
    return history.sum_counts_by_hashtag(Dataset(spark, data_dir).stored_counts()).drop(
        "records"
    )


HASHTAG_SUMS_SQL = """
    SELECT hashtag, sum(count)::BIGINT AS total_count FROM stored_counts GROUP BY hashtag"""


def hashtag_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by total and by maximum count, the two metrics used in the comparison."""
    return history.hashtag_rankings(Dataset(spark, data_dir).stored_counts())


HASHTAG_RANKINGS_SQL = """
    SELECT hashtag, sum(count)::BIGINT AS total_count, max(count)::BIGINT AS max_count,
           rank() OVER (ORDER BY sum(count) DESC) AS rank_by_sum,
           rank() OVER (ORDER BY max(count) DESC) AS rank_by_max,
           rank_by_sum - rank_by_max AS rank_gap
    FROM stored_counts WHERE count IS NOT NULL GROUP BY hashtag"""


def batch_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the stored counts and return its metrics, excluding execution time."""
    counts = Dataset(spark, data_dir).stored_counts()
    return run_batch_job(counts, new_work_dir(spark, "batch-job")).drop(
        "execution_time"
    )


def _top_hashtag_sql(counts: str, order: str) -> str:
    subquery = f"SELECT hashtag FROM {counts} GROUP BY hashtag ORDER BY {order}, hashtag LIMIT 1"
    return f"coalesce(({subquery}), 'None')"


_BY_MAX = "max(count) DESC NULLS LAST, count(*) DESC"
_BY_SUM = "sum(count) DESC NULLS LAST"

BATCH_TREND_JOB_SQL = f"""
    SELECT count(*) AS total_records, {_top_hashtag_sql("stored_counts", _BY_MAX)} AS top_hashtag
    FROM stored_counts"""


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored tables with a batch run over them and return the report metrics."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.fresh(spark, "comparison")
    report = run_comparison(
        dataset.stored_counts(),
        dataset.stored_summaries(),
        workspace.path("batch"),
        workspace.path("comparison"),
    )
    return flatten_report(report)


def _report_sql(counts: str, summaries: str) -> str:
    return f"""
    SELECT (SELECT count(*) FROM {counts}) AS streaming_total_records,
           {_top_hashtag_sql(counts, _BY_SUM)} AS streaming_top_hashtag,
           (SELECT count(*) FROM {summaries}) AS window_count,
           (SELECT count(*) FROM {counts}) AS batch_total_records,
           {_top_hashtag_sql(counts, _BY_MAX)} AS batch_top_hashtag"""


_FLAGS = """streaming_total_records = batch_total_records AS same_record_count,
            streaming_top_hashtag = batch_top_hashtag AS same_top_hashtag"""

COMPARISON_REPORT_SQL = f"""
    SELECT *, {_FLAGS} FROM ({_report_sql("stored_counts", "stored_summaries")})"""


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tweet topic into empty tables, analyse them and return the comparison report."""
    workspace = Workspace.fresh(spark, "end-to-end")
    report = run_end_to_end(
        Dataset(spark, data_dir).raw_tweets(),
        workspace.output(COUNT_TABLE, COUNT_LOG, COUNT_TOPIC),
        workspace.output(SUMMARY_TABLE, WINDOW_SUMMARIES, SUMMARY_TOPIC),
        workspace.draining(),
        workspace.root,
    )
    return flatten_report(report)


END_TO_END_RUN_SQL = f"""
    WITH count_log AS ({STREAM_COUNT_LOG_SQL}),
    summarised AS (SELECT DISTINCT window_start FROM {STREAMED_TWEETS})
    SELECT *, {_FLAGS} FROM ({_report_sql("count_log", "summarised")})"""
