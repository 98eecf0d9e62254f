"""Check hashtag analyses with non-trivial implementations against their reference definitions."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tagtide.operators import audiences, cooccurrence, series, stories, trends
from tagtide.plans import hashtags, networks
from tagtide.plans.fragments import mentions_sql
from tagtide.scratch import materialize_with_metrics
from tests.building import START, at, make_df, make_tweets_df, write_dataset, written
from tests.comparing import assert_rows, query_duckdb

VOLUME_SCHEMA = "window_start timestamp_ntz, hashtag string, volume long"


def test_spelling_variants(spark, any_data):
    sql = f"SELECT hashtag, count(*) FROM {mentions_sql('tweets')} GROUP BY ALL"
    variants = defaultdict(list)
    for spelling, mentions in query_duckdb(sql, any_data):
        canonical = (
            unicodedata.normalize("NFKC", spelling).strip(" ").lstrip("#").lower()
        )
        variants[canonical].append((-mentions, spelling))
    expected = [
        (
            canonical,
            len(group),
            -sum(n for n, _ in group),
            min(group)[1],
            -min(group)[0],
        )
        for canonical, group in variants.items()
        if canonical and len(group) > 1
    ]
    assert_rows(hashtags.hashtag_spelling_variants(spark, any_data), expected)


@pytest.mark.parametrize("broad_account", [audiences.BROAD_ACCOUNT, 15])
@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 1.0])
def test_similar_audiences_match_brute_force(
    spark, monkeypatch, min_jaccard, broad_account
):
    monkeypatch.setattr(audiences, "BROAD_ACCOUNT", broad_account)
    rng = Random(4)
    members = {}
    for i in range(120):
        user_pool = [f"user{user}" for user in range(i % 6 * 7, i % 6 * 10 + 5)]
        members[f"tag{i}"] = {
            "bot",
            *rng.sample(user_pool, rng.randint(3, len(user_pool))),
        }
    tweets = [
        {"user_id": user, "hashtags": [tag, tag]}
        for tag in members
        for user in members[tag]
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(members.items()), 2)
        if min(len(left), len(right)) >= 5
        and len(left & right) / len(left | right) >= min_jaccard
    ]
    assert expected
    assert_rows(
        audiences.find_similar_audiences(make_tweets_df(spark, tweets), min_jaccard),
        expected,
    )


def test_accounts_using_every_hashtag_do_not_cause_join_explosion(spark):
    # Joining on the three accounts shared by all hashtags would produce over a billion pairs.
    tweets = spark.range(50_000).selectExpr(
        "array(concat('tag', id)) AS hashtags",
        "explode(array('ring1', 'ring2', 'ring3', 'x' || id, 'y' || greatest(id, 1))) AS user_id",
    )
    assert_rows(audiences.find_similar_audiences(tweets), [("tag0", "tag1", 4, 4 / 6)])


def test_candidate_pairs_are_pruned_for_highly_active_accounts(spark):
    rng = Random(5)
    user_sets = [set(rng.sample(range(40), 5)) for _ in range(3000)]
    rows = [
        (f"{tag:04}", str(user))
        for tag, users in enumerate(user_sets)
        for user in users
    ]
    members = materialize_with_metrics(
        make_df(spark, rows, "hashtag string, user_id string")
    )
    candidates = audiences.candidate_pairs(members, Fraction(1, 2), 5).collect()
    pairs = {(int(row.hashtag_a), int(row.hashtag_b)) for row in candidates}
    assert {
        (a, b)
        for a, b in combinations(range(3000), 2)
        if len(user_sets[a] & user_sets[b]) >= 4
    } <= pairs
    # Two million hashtag pairs share at least one account, so most must be pruned.
    assert len(pairs) < 20_000


def test_frequent_itemsets_respect_max_size_for_long_hashtag_lists(spark):
    long_list = [f"t{i:02}" for i in range(40)]
    tag_lists = [long_list] * 5 + [["t01", "t00", "other"]] * 4
    itemset_counts = Counter(
        subset
        for tags in tag_lists
        for size in (2, 3)
        for subset in combinations(sorted(tags), size)
    )
    expected = [
        (list(tags), len(tags), n, n / 9)
        for tags, n in itemset_counts.items()
        if n >= 5
    ]
    tweets = make_tweets_df(spark, [{"hashtags": tags} for tags in tag_lists])
    assert_rows(cooccurrence.find_frequent_itemsets(tweets, max_size=3), expected)


def test_hashtag_edges_do_not_truncate_long_hashtag_lists(spark):
    tag_lists = [
        ["a", *(f"m{tweet}-{i}" for i in range(4000)), "z"] for tweet in range(3)
    ]
    tweets = make_tweets_df(spark, [{"hashtags": tags} for tags in tag_lists])
    assert_rows(cooccurrence.build_hashtag_edges(tweets), [("a", "z", 3)])


def test_burst_score_is_exact_for_large_baseline(spark):
    baseline = 10**12
    rows = [(at(15 * i), "a", baseline + 3 * (i == 200)) for i in range(201)]
    bursts = trends.detect_bursts(make_df(spark, rows, VOLUME_SCHEMA)).filter(
        f"baseline_mean = {baseline}"
    )
    assert_rows(bursts, [(at(3000), "a", baseline + 3, float(baseline), 3.0)])


def test_steady_hashtag_bursts_only_with_zero_baseline_windows(spark):
    rows = [(at(15 * i), "steady", 50) for i in range(-1, 5)] + [(at(45), "sudden", 50)]
    volumes = make_df(spark, rows, VOLUME_SCHEMA)
    assert not trends.detect_bursts(volumes).filter("hashtag = 'steady'").isEmpty()
    expected = [
        (at(-15), "steady", 50, 0.0, 50.0, 0),
        (at(45), "sudden", 50, 0.0, 50.0, 4),
    ]
    assert_rows(trends.detect_bursts(volumes, known_since=at(-1)), expected)


def test_correlation_is_null_for_constant_series_and_zero_for_uncorrelated_series(
    spark,
):
    hourly_volumes = {
        "flat": [7] * 4,
        "odd": [0, 3, 0, 3],
        "twin": [0, 1, 0, 1],
        "late": [0, 0, 5, 5],
    }
    rows = [
        (at(60 * hour), hashtag, volume)
        for hashtag, volumes in hourly_volumes.items()
        for hour, volume in enumerate(volumes)
        if volume
    ]
    expected = [("flat", other, 2, None) for other in ("late", "odd", "twin")]
    expected += [
        ("late", "odd", 1, 0.0),
        ("late", "twin", 1, 0.0),
        ("odd", "twin", 2, 1.0),
    ]
    assert_rows(
        series.compute_correlations(make_df(spark, rows, VOLUME_SCHEMA)), expected
    )


def test_story_tracking_detects_merge_growth_split_and_fade(spark):
    hourly_posts = [
        {"ab": 4, "cd": 4, "xy": 4},
        {"abcd": 6},
        {"abcde": 9},
        {"ab": 12, "cd": 12},
        {"ab": 11},
    ]
    tweets = [
        {"timestamp": written(at(60 * hour)), "hashtags": list(tags)}
        for hour, posts in enumerate(hourly_posts)
        for tags, count in posts.items()
        for _ in range(count)
    ]
    tweets += [
        {"hashtags": ["a", "quiet", None]},
        {"hashtags": None},
        {"timestamp": "soon"},
    ]
    tweets += [{"hashtags": ["alone"]}] * 9
    rows = stories.track_stories(make_tweets_df(spark, tweets)).collect()
    clusters = defaultdict(str)
    for row in sorted(rows, key=lambda row: row.hashtag):
        hour = (row.window_start - START) // timedelta(hours=1)
        clusters[row.story, hour, row.cluster, row.change, row.fades] += row.hashtag
    assert {row.story_start for row in rows} == {START}
    assert clusters == {
        ("a", 0, "a", "born", False): "ab",
        ("a", 0, "c", "born", False): "cd",
        ("x", 0, "x", "born", True): "xy",
        ("a", 1, "a", "merged", False): "abcd",
        ("a", 2, "a", "grew", False): "abcde",
        ("a", 3, "a", "split", False): "ab",
        ("a", 3, "c", "split", True): "cd",
        ("a", 4, "a", "shrank", True): "ab",
    }


def test_detects_bursts_in_first_hours_of_archive(spark, tmp_path):
    tweets = [
        (50 * hour + n, timestamp, "ann", written(timestamp), None, [*tags])
        for hour, tags in enumerate(["ab", "cd", "ef"])
        for n in range(50)
        for timestamp in [at(60 * hour + n + 0.05)]
    ]
    result = networks.trend_story_tracking(
        spark, write_dataset(tmp_path, tweets=tweets)
    )
    distinct_stories = result.select(
        "story", "story_start", "baseline_windows"
    ).distinct()
    assert_rows(
        distinct_stories, [("a", START, 0), ("c", at(60), 1), ("e", at(120), 2)]
    )


def test_story_tracking_invariants(spark, any_data, empty_data):
    rows = networks.trend_story_tracking(spark, any_data).collect()
    assert bool(rows) == (any_data != empty_data)
    assert len({(row.window_start, row.hashtag) for row in rows}) == len(rows)
    cluster_volumes = Counter()
    story_windows = defaultdict(set)
    for row in rows:
        cluster_volumes[row.window_start, row.cluster] += row.volume
        story_windows[row.story_start, row.story].add(row.window_start)
    assert all(
        row.cluster_volume == cluster_volumes[row.window_start, row.cluster]
        for row in rows
    )
    for (start, _), windows in story_windows.items():
        assert windows == {
            start + timedelta(hours=hour) for hour in range(len(windows))
        }
