"""Tests that streaming results are independent of micro-batch boundaries, crashes and restarts.

Each job receives the edge-case records out of time order, split into three parts. The job stops
after the first part, and that micro-batch's commit is deleted to simulate a crash right after
the write. It then processes the other two parts as separate micro-batches, and is finally
restarted with no new input.
"""

from dataclasses import replace

import pytest

from tagtide.jobs.workspace import Workspace
from tagtide.plans.catalog import QUERIES
from tagtide.sources.datasets import Dataset
from tests.awkward import generate_edge_case_tables
from tests.building import SCHEMAS, at, make_payload, make_records, write_table
from tests.comparing import assert_matches_sql, assert_rows

TOPICS = ("raw_tweets", "count_messages", "summary_messages")
JOBS = (
    "stream_trend_job",
    "stream_count_log",
    "stream_summary_log",
    "stream_resume_backlog",
    "stream_tweet_archive",
    "stream_topic_monitor",
    "stream_batch_parity",
    "stream_sliding_leaderboard",
    "stream_dedup_counts",
    "stream_hashtag_episodes",
    "stream_new_hashtags",
    "stream_spike_alerts",
    "stream_result_join",
    "end_to_end_run",
)


@pytest.fixture
def resumable(monkeypatch, work):
    """Make the queries reuse one workspace and read one file per micro-batch."""
    original_topic = Dataset._topic
    monkeypatch.setattr(Workspace, "fresh", lambda spark, label: work)
    monkeypatch.setattr(
        Dataset,
        "_topic",
        lambda *args: replace(original_topic(*args), max_files_per_trigger=1),
    )


def run_with_restarts_and_crash(spark, base_dir, query_name, make_batch):
    """Run a query with a simulated crash and restarts, and return its final result.

    `make_batch(records, part)` supplies the input for each of the three parts.
    """
    query = QUERIES[query_name]
    tables = generate_edge_case_tables()
    data_dir = base_dir / "data"
    write_table(
        data_dir / "stored_counts.parquet",
        tables["stored_counts"],
        SCHEMAS["stored_counts"],
    )

    def write_batch(part):
        for topic in TOPICS:
            path = data_dir / f"{topic}.parquet" / f"{part}.parquet"
            write_table(path, make_batch(tables[topic], part), SCHEMAS[topic])

    write_batch(0)
    query.run(spark, str(data_dir))
    commits_dir = base_dir / "work" / "checkpoints" / "stream" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for commit in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        commit.unlink()
    write_batch(1)
    write_batch(2)
    query.run(spark, str(data_dir))
    return query.run(spark, str(data_dir))


def every_third(rows, part):
    return rows[part::3]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    spark, tmp_path, awkward_data, resumable, name
):
    result_df = run_with_restarts_and_crash(spark, tmp_path, name, every_third)
    assert_matches_sql(result_df, QUERIES[name].sql, awkward_data)


def test_heavy_hitters_do_not_double_count_replayed_records(spark, tmp_path, resumable):
    def make_batch(_, part):
        hashtags = ["steady"] * 300 + [f"peak{part}"] * 99 + [f"rare{part}"]
        return make_records([make_payload(timestamp=at(part), hashtags=hashtags)], part)

    result_df = run_with_restarts_and_crash(
        spark, tmp_path, "stream_heavy_hashtags_approx", make_batch
    )
    assert_rows(
        result_df,
        [("steady", 900, 1200), *((f"peak{part}", 99, 1200) for part in range(3))],
    )


def test_closed_window_is_emitted_once_despite_replay(spark, tmp_path, resumable):
    def make_batch(_, part):
        minutes = [(1, 2, 31), (32, 61), (62, 91)][part]
        return make_records(
            [make_payload(timestamp=at(minute), hashtags=["a"]) for minute in minutes],
            9 * part,
        )

    result_df = run_with_restarts_and_crash(
        spark, tmp_path, "stream_closed_window_summary", make_batch
    )
    assert_rows(
        result_df, [(at(start), at(start + 15), 2, 1, "a") for start in (0, 30, 60)]
    )
