"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest

from tagtide.operators import lateness
from tagtide.operators.tweets import select_timestamped_tweets
from tagtide.plans.catalog import QUERIES
from tagtide.sources.datasets import Dataset


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    def explain_query(name):
        QUERIES[name].run(spark, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("window_hashtag_counts", {"timestamp", "hashtags"}),
        ("window_summary", {"timestamp", "hashtags"}),
        ("hashtag_adoption", {"timestamp", "hashtags", "user_id"}),
        ("hashtag_author_concentration", {"record_id", "hashtags", "user_id"}),
        ("arrival_delay_quantiles_approx", {"arrived_at", "timestamp"}),
        ("top_hashtags", {"hashtag", "count"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tweets_parsed", 0),
        ("window_hashtag_counts", 1),
        ("window_summary", 2),
        ("top_hashtags", 1),
        ("active_windows", 1),
        ("hashtag_trends", 0),
        ("hashtag_trends_sample", 1),
        ("hashtag_bursts", 2),
        ("hashtag_lifecycle", 2),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert get_plan_operators(plan_of(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["rising_hashtags", "hashtag_streaks", "window_author_chart"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan_of(name)))


def test_late_tweet_detection_broadcasts_watermarks(spark, awkward_data, capsys):
    lateness.find_late_tweets(
        select_timestamped_tweets(Dataset(spark, awkward_data).tweets())
    ).explain()
    assert re.search(r"BroadcastHashJoin \[minute.*BuildRight", capsys.readouterr().out)
