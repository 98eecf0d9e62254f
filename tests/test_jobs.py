"""Tests for batch job outputs, failure handling and reruns."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tagtide.jobs import publishing
from tagtide.jobs.batch_trends import run_batch_job, load_batch_results
from tagtide.jobs.comparison import run_comparison
from tagtide.jobs.end_to_end import run_end_to_end
from tagtide.jobs.mention_index import MentionIndex
from tagtide.jobs.quarantine import validate_and_quarantine
from tagtide.plans import reports
from tagtide.schemas import COUNT_ROW, SUMMARY_ROW
from tagtide.sources.datasets import Dataset
from tagtide.streaming.runtime import Output
from tagtide.tables.layouts import COUNT_LOG, WINDOW_SUMMARIES
from tests.building import START, FailingTable, at, make_df, make_tweets_df
from tests.comparing import assert_matches_sql, assert_rows


def read_json(directory, filename):
    return json.loads(Path(directory, filename).read_text())


@pytest.fixture
def counts(spark):
    """Return counts where `steady` has the highest total and `spike` the highest single count."""
    rows = [
        (at(1), "steady", 3),
        (at(2), "steady", 3),
        (at(1), "spike", 5),
        (at(1), "nil", None),
    ]
    return make_df(spark, rows, COUNT_ROW)


def test_batch_job_writes_analyses_and_metrics(spark, work, awkward_data, capsys):
    run_batch_job(Dataset(spark, awkward_data).stored_counts(), work.root)
    run_dir = Path(work.root, "run-000001")
    for name, sql in [
        ("top_hashtags", reports.TOP_HASHTAGS_SQL),
        ("active_windows", reports.ACTIVE_WINDOWS_SQL),
        ("hashtag_trends", reports.HASHTAG_TRENDS_SQL),
    ]:
        assert_matches_sql(spark.read.parquet(str(run_dir / name)), sql, awkward_data)
    metrics = read_json(run_dir, "batch_results.json")
    assert list(metrics) == ["execution_time", "total_records", "top_hashtag"]
    assert metrics["execution_time"] > 0

    files = sorted((run_dir / "hashtag_trends").glob("*.parquet"))
    trends = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (bool(row["window_start"]), row["window_start"], row["position"])
        for row in trends
    ]
    assert sort_keys == sorted(sort_keys)
    header, *tables = capsys.readouterr().out.split(":\n")
    assert header.startswith(f"Records: {metrics['total_records']}\n")
    assert [table.count("\n|") for table in tables] == [10, 5, 10]
    assert tables[2].count("\n|NULL") == 10


def test_failed_batch_run_preserves_previous_metrics(spark, work, counts):
    assert load_batch_results(spark, work.root) is None
    run_batch_job(counts, work.root)
    failing_df = counts.withColumn("count", F.raise_error("unreadable").cast("long"))
    with pytest.raises(PySparkException):
        run_batch_job(failing_df, work.root)
    assert load_batch_results(spark, work.root).first().total_records == 4
    run_batch_job(counts.limit(1), work.root)
    assert load_batch_results(spark, work.root).first().total_records == 1


def test_comparison_uses_saved_metrics_and_writes_report_and_chart(spark, work, counts):
    execution_time = (
        run_batch_job(counts.filter("count > 0"), work.path("batch"))
        .first()
        .execution_time
    )
    summaries = make_df(spark, [(START,)], SUMMARY_ROW)
    run_comparison(counts, summaries, work.path("batch"), work.path("comparison"))
    report = read_json(work.path("comparison/run-000001"), "comparison.json")
    assert len(report.pop("timestamp")) == len("2026-01-01 00:00:00")
    assert report == {
        "streaming": {"total_records": 4, "top_hashtag": "steady", "window_count": 1},
        "batch": {
            "total_records": 3,
            "top_hashtag": "spike",
            "execution_time": execution_time,
        },
        "comparison": {"same_record_count": False, "same_top_hashtag": False},
    }
    expected_chart = [
        ("total_records", "streaming", 4.0),
        ("total_records", "batch", 3.0),
        ("execution_time", "batch", execution_time),
    ]
    assert_rows(
        spark.read.json(work.path("comparison/run-000001/chart_data")), expected_chart
    )


def test_stream_failure_skips_downstream_stages(spark, work, awkward_data):
    counts = work.output("counts", COUNT_LOG, "processed-hashtags")
    failing_output = Output(FailingTable(), work.topic("window-summaries"))
    source = Dataset(spark, awkward_data).raw_tweets()
    with pytest.raises(StreamingQueryException):
        run_end_to_end(
            source, counts, failing_output, work.draining(), work.path("reports")
        )
    assert not Path(work.path("reports")).exists()


def test_every_record_is_either_valid_or_quarantined(spark, work, awkward_data):
    records = Dataset(spark, awkward_data).raw_tweets().read()
    valid_df, quarantined_df = validate_and_quarantine(records, work.path("screened"))
    key_columns = ["msg_partition", "msg_offset"]
    output_keys = valid_df.select(*key_columns).union(
        quarantined_df.select(*key_columns)
    )
    assert_rows(output_keys, records.select(*key_columns).distinct().collect())
    assert quarantined_df.select(*records.columns).exceptAll(records).isEmpty()
    assert valid_df.filter("timestamp IS NULL").isEmpty()


@pytest.mark.parametrize(
    "publish",
    [
        publishing.publish_tweets,
        publishing.publish_counts,
        publishing.publish_summaries,
    ],
)
def test_published_messages_match_returned_messages(spark, work, awkward_data, publish):
    topic = work.topic("out")
    messages = publish(Dataset(spark, awkward_data).tweets(), topic)
    expected = [(row.topic, row.value.encode()) for row in messages.collect()]
    assert_rows(topic.read().select("topic", "value"), expected)


def test_mention_lookup_filters_by_hashtag_and_half_open_time_range(spark, work):
    minutes = (-1440, 0, 10, 20)
    tweets = [
        {"timestamp": str(at(minute)), "hashtags": [None, "a", "A"]}
        for minute in minutes
    ]
    index = MentionIndex(spark, work.path("mentions"))
    index.build(make_tweets_df(spark, tweets))
    mentions = index.lookup("a", since=at(0), until=at(20))
    assert_rows(mentions.select("record_id", "position"), [(1, 2), (2, 2)])
    assert index.lookup(until=at(0)).count() == 2
