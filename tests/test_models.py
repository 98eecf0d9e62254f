"""Check that the models beat naive baselines on a holdout day without target leakage."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.models import breakouts, forecast, likes, rhythms, suggestions, topics
from tagtide.operators.history import compute_window_volumes
from tagtide.plans import learning
from tagtide.plans.fragments import VOLUMES
from tagtide.scratch import materialize_with_metrics
from tagtide.session import default_settings
from tagtide.sources.datasets import Dataset
from tests.building import make_df, make_tweets_df
from tests.comparing import assert_rows, query_duckdb

WINDOW_DURATION = timedelta(minutes=15)


def compute_rmsle(predictions, actuals):
    return np.sqrt(np.mean((np.log1p(predictions) - np.log1p(actuals)) ** 2))


def load_volumes_and_holdout_windows(data_dir):
    """Return volumes keyed by (window start, hashtag) and the holdout day's window starts."""
    volumes = {
        (start, tag): n for start, tag, n in query_duckdb(f"FROM {VOLUMES}", data_dir)
    }
    last_day = max((start.date() for start, _ in volumes), default=None)
    return volumes, {start for start, _ in volumes if start.date() == last_day}


def load_train_and_holdout_tweets(data_dir):
    """Return training and holdout tweets as (record_id, user_id, hashtags, likes or None)."""
    rows = query_duckdb(
        """SELECT DISTINCT record_id, user_id, list_sort(list_distinct(coalesce(hashtags, []))),
                  if(likes >= 0, likes, NULL), arrived_at::DATE = max(arrived_at::DATE) OVER ()
           FROM tweets""",
        data_dir,
    )
    return [row[:4] for row in rows if not row[4]], [row[:4] for row in rows if row[4]]


def rank_by_frequency(counter):
    return sorted(counter, key=lambda hashtag: (-counter[hashtag], hashtag))


def test_forecast(spark, any_data, sample_data):
    volumes, holdout = load_volumes_and_holdout_windows(any_data)
    window_counts = Counter(tag for start, tag in volumes if start not in holdout)
    expected = [
        (start, tag, volumes.get((start, tag), 0))
        for start in holdout
        for tag in window_counts
        if window_counts[tag] >= 24
    ]
    rows = learning.hashtag_count_forecast(spark, any_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast < np.inf for row in rows)
    if any_data == sample_data:
        actuals = [row.volume for row in rows]
        baseline = [
            volumes.get((row.window_start - WINDOW_DURATION, row.hashtag), 0)
            for row in rows
        ]
        assert compute_rmsle(
            [row.forecast for row in rows], actuals
        ) < 0.9 * compute_rmsle(baseline, actuals)


def test_breakouts(spark, any_data, sample_data):
    volumes, holdout = load_volumes_and_holdout_windows(any_data)
    volumes_by_window = defaultdict(Counter)
    for (start, tag), n in volumes.items():
        volumes_by_window[start][tag] = n
    ranking = {start: rank_by_frequency(volumes_by_window[start]) for start in holdout}

    def is_breakout(start, tag):
        horizon = (
            window
            for window in holdout
            if start < window <= start + 4 * WINDOW_DURATION
        )
        return any(tag in ranking[window][:10] for window in horizon)

    expected = [
        (start, tag, volumes[start, tag], is_breakout(start, tag))
        for start in holdout
        for tag in ranking[start][10:]
    ]
    rows = learning.breakout_prediction(spark, any_data).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    if any_data == sample_data:
        positive_scores = [row.probability for row in rows if row.broke_out]
        negative_scores = [row.probability for row in rows if not row.broke_out]
        assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.7


@pytest.mark.parametrize(
    ("backtest", "outcome", "unaffected"),
    [
        (forecast.backtest_forecaster, "volume", "window_start <= {}"),
        (breakouts.backtest_breakouts, "broke_out", "window_start < {}"),
    ],
)
def test_backtest_does_not_leak_future_data(
    spark, work, awkward_data, backtest, outcome, unaffected
):
    volumes = compute_window_volumes(Dataset(spark, awkward_data).stored_counts())
    cutoff = f"TIMESTAMP_NTZ '{sorted(load_volumes_and_holdout_windows(awkward_data)[1])[20]}'"
    augmented_df = volumes.union(
        volumes.withColumn("hashtag", F.concat("hashtag", F.lit("+")))
    )
    perturbed_df = augmented_df.withColumn(
        "volume",
        F.expr(f"if(window_start >= {cutoff}, 1 + pmod(hash(hashtag), 50), volume)"),
    )
    before, after = (
        backtest(df, work.path(name)).filter(unaffected.format(cutoff)).drop(outcome)
        for name, df in [("before", augmented_df), ("after", perturbed_df)]
    )
    assert not before.isEmpty()
    assert_rows(after, before.collect())


@pytest.mark.parametrize(
    "query",
    [
        learning.hashtag_count_forecast,
        learning.likes_prediction,
        learning.hashtag_suggestion,
        learning.user_hashtag_recommendation,
    ],
)
def test_predictions_are_independent_of_join_strategy(
    spark, awkward_data, request, monkeypatch, query
):
    expected = query(spark, awkward_data).collect()
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(likes, "MAX_BROADCAST_EFFECTS", 200)
    assert_rows(query(spark, awkward_data), expected)


def test_likes(spark, any_data, sample_data):
    train, holdout = load_train_and_holdout_tweets(any_data)
    rows = learning.likes_prediction(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (tweet[0], tweet[3]) for tweet in holdout
    )
    assert all(0 <= row.predicted_likes < np.inf for row in rows)
    if any_data == sample_data:
        actuals, predictions = zip(*(row[1:] for row in rows if row.likes is not None))
        baseline = np.expm1(
            np.mean(np.log1p([tweet[3] for tweet in train if tweet[3] is not None]))
        )
        assert compute_rmsle(predictions, actuals) <= 0.85 * compute_rmsle(
            baseline, actuals
        )


def test_saved_likes_model_ignores_engagement_at_inference(spark, work):
    train = [{"user_id": "star", "likes": 900}, {"user_id": "ann", "likes": 1}] * 40
    likes.train_likes_model(make_tweets_df(spark, train), work.root)
    new_tweets = [{"user_id": "star"}, {"user_id": "star", "likes": 0, "retweets": 9}]
    new_tweets += [{"user_id": "ann"}, {"user_id": "unseen"}]
    rows = sorted(
        likes.predict_likes(make_tweets_df(spark, new_tweets), work.root).collect()
    )
    star, star_with_engagement, ann, unseen = (row.predicted_likes for row in rows)
    assert star == star_with_engagement > unseen > ann


def test_suggestions(spark, any_data, sample_data):
    train, holdout = load_train_and_holdout_tweets(any_data)
    tag_counts = Counter(tag for tweet in train for tag in tweet[2])
    rows = learning.hashtag_suggestion(spark, any_data).collect()
    assert sorted(row.record_id for row in rows) == sorted(
        tweet[0] for tweet in holdout
    )
    for _, suggested in rows:
        assert len(suggested) == len(set(suggested) & set(tag_counts)) == 5
    if any_data == sample_data:
        suggested, popular = dict(rows), set(rank_by_frequency(tag_counts)[:5])
        hits = sum(
            bool(set(tags) & set(suggested[record_id]))
            for record_id, _, tags, _ in holdout
        )
        assert hits >= 1.5 * sum(bool(set(tweet[2]) & popular) for tweet in holdout)


def test_suggestions_use_words_and_ignore_inline_hashtags(spark, work):
    train = [{"content": "Goal! #sport", "hashtags": ["sport"]}] * 20
    train += [{"content": "soup #food", "hashtags": ["food", None]}] * 30
    suggestions.train_suggester(make_tweets_df(spark, train), work.root)
    texts = ["what a GOAL", "#goal #sport,goal", None]
    new_tweets = make_tweets_df(
        spark, [{"content": text, "hashtags": ["sport"]} for text in texts]
    )
    expected = [(0, ["sport", "food"]), (1, ["food", "sport"]), (2, ["food", "sport"])]
    assert_rows(suggestions.suggest_hashtags(new_tweets, work.root), expected)


def test_recommendations(spark, any_data, sample_data):
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    for tweets, tags_by_user in zip(
        load_train_and_holdout_tweets(any_data), (train_tags, holdout_tags)
    ):
        for _, user, tags, _ in tweets:
            if user and tags:
                tags_by_user[user].update(tags)
    popular = rank_by_frequency(
        Counter(tag for tags in train_tags.values() for tag in tags)
    )
    rows = learning.user_hashtag_recommendation(spark, any_data).collect()
    assert sorted(row.user_id for row in rows) == sorted(train_tags)
    hits = baseline_hits = 0
    for user, recommended in rows:
        unused = [tag for tag in popular if tag not in train_tags[user]]
        assert (
            len(recommended) == len(set(recommended) & set(unused)) == len(unused[:10])
        )
        hits += len(holdout_tags[user].intersection(recommended))
        baseline_hits += len(holdout_tags[user].intersection(unused[:10]))
    if any_data == sample_data:
        assert hits > 1.3 * baseline_hits


def test_daily_profile_clustering(spark, work, any_data, sample_data):
    hourly_volumes = defaultdict(lambda: np.zeros(24))
    window_counts = Counter()
    for (start, tag), n in load_volumes_and_holdout_windows(any_data)[0].items():
        hourly_volumes[tag][start.hour] += n
        window_counts[tag] += 1
    profiles = {
        tag: counts / counts.sum()
        for tag, counts in hourly_volumes.items()
        if window_counts[tag] >= 24
    }
    volumes = compute_window_volumes(Dataset(spark, any_data).stored_counts())
    rows = rhythms.cluster_daily_profiles(volumes, work.root).collect()
    centroids = {
        row.cluster: row.mean_profile for row in spark.read.parquet(work.root).collect()
    }
    assert sorted(row.hashtag for row in rows) == sorted(profiles)
    for cluster, centroid in centroids.items():
        members = [profiles[row.hashtag] for row in rows if row.cluster == cluster]
        assert centroid == pytest.approx(np.mean(members, axis=0))
    for tag, peak_hour, cluster, distance in rows:
        distances = {
            label: np.linalg.norm(profiles[tag] - centroid)
            for label, centroid in centroids.items()
        }
        assert peak_hour == hourly_volumes[tag].argmax()
        assert distance == pytest.approx(distances[cluster])
        assert distance == pytest.approx(min(distances.values()))
    if any_data == sample_data:
        profile_matrix = np.array(list(profiles.values()))
        assert sorted(centroids) == [0, 1, 2, 3]
        total_sum_of_squares = (
            (profile_matrix - profile_matrix.mean(axis=0)) ** 2
        ).sum()
        assert sum(row.distance**2 for row in rows) <= 0.85 * total_sum_of_squares


def test_topic_model_recovers_synthetic_topics(spark, work):
    rng = np.random.default_rng(5)
    tweets = [
        {
            "content": " ".join(
                ["the", *(f"{topic}{n}" for n in rng.integers(150, size=6))]
            ),
            "hashtags": [f"{topic}-{i % 4}", None],
        }
        for topic in ("ball", "soup", "vote")
        for i in range(400)
    ]
    tweets += [{"content": None, "hashtags": ["ball-0"]}, {"content": "untagged"}]
    rows = topics.fit_hashtag_topics(
        make_tweets_df(spark, tweets), work.root, topics=3
    ).collect()
    dominant_topics = [row for row in rows if row.position == 1]
    assert len(dominant_topics) == 12
    for row in dominant_topics:
        assert {re.sub(r"\d", "", word) for word in row.words} == {row.hashtag[:4]}
        assert row.share > 0.8


def test_every_trending_hashtag_gets_a_topic_regardless_of_word_count(spark, work):
    words_sql = "transform(sequence(1, 100), n -> concat('w', id % 600, 'x', n))"
    tweets = spark.range(6000).selectExpr(
        "id AS record_id",
        "array(concat('tag', id % 600)) AS hashtags",
        f"if(id % 600 > 0, array_join({words_sql}, ' '), NULL) AS content",
    )
    result = topics.fit_hashtag_topics(tweets, work.root, topics=3, passes=2).filter(
        "position = 1"
    )
    expected = [(f"tag{i}", 1000 * bool(i)) for i in range(600)]
    assert_rows(
        result.filter("size(words) > 0").select("hashtag", "word_uses"), expected
    )


def test_hashtag_word_counts_are_aggregated_across_batches_and_partitions(
    spark, any_plan
):
    rows = [(["a", f"b{n % 2}"], ["the", f"once{n}", "xxy"[n % 3]]) for n in range(30)]
    rows += [(["dull"], ["the"]), (["mute"], []), ([], ["y"])] * 5 + [
        (["few"], ["y"])
    ] * 4
    rows += [(["odd"], ["twice"] * (n < 2)) for n in range(5)]
    tokenized_df = make_df(
        spark, rows, "hashtags array<string>, words array<string>"
    ).repartition(5)
    vocabulary = materialize_with_metrics(topics._build_vocabulary(tokenized_df))
    words = {row["index"]: row.word for row in vocabulary.rows.collect()}
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        documents = sorted(
            topics._build_documents(tokenized_df, vocabulary, 5).collect()
        )
    assert [
        (*row[:3], dict(zip(map(words.get, row.indices), row.counts)))
        for row in documents
    ] == [
        ("a", 30, 30, {"x": 20, "y": 10}),
        ("b0", 15, 15, {"x": 10, "y": 5}),
        ("b1", 15, 15, {"x": 10, "y": 5}),
        ("dull", 5, 5, {"the": 5}),
        ("mute", 5, 0, {}),
        ("odd", 5, 2, {"twice": 2}),
    ]


def test_topic_model_trains_in_parallel_from_single_file(spark, work, monkeypatch):
    tweets = spark.range(8100).selectExpr(
        "id AS record_id",
        "array(concat('tag', id % 2700)) AS hashtags",
        "array_join(transform(sequence(1, 100), n -> concat('w', id % 90, 'x', n)), ' ') content",
    )
    original_fit = topics.LDA.fit
    partition_counts = []

    def fit_spy(lda, documents):
        partition_counts.append(documents.rdd.getNumPartitions())
        return original_fit(lda, documents)

    monkeypatch.setattr(topics, "shuffle_partitions", lambda spark: 1)
    monkeypatch.setattr(topics.LDA, "fit", fit_spy)
    topics.fit_hashtag_topics(tweets, work.root, topics=2, min_tweets=3, passes=1)
    assert partition_counts == [min(2, spark.sparkContext.defaultParallelism)]


def test_topic_shares_are_ordered_and_sum_to_at_most_one(spark, any_data, sample_data):
    shares_by_hashtag = defaultdict(list)
    for row in sorted(learning.trend_topics(spark, any_data).collect()):
        assert row.position == len(shares_by_hashtag[row.hashtag]) + 1 and row.words
        shares_by_hashtag[row.hashtag].append(row.share)
    assert shares_by_hashtag or any_data != sample_data
    for shares in shares_by_hashtag.values():
        assert shares == sorted(shares, reverse=True) and sum(shares) <= 1 + 1e-9
