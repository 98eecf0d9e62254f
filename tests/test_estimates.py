"""Tests that approximate queries match exact results within their stated error bounds."""

import math

from tagtide.operators import sketches
from tagtide.plans import archive, hashtags, streams
from tagtide.plans.fragments import ARCHIVED_TWEETS, STREAMED_TWEETS, mentions_sql
from tests.building import make_tweets_df
from tests.comparing import query_duckdb


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    within_tolerance = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return sum(within_tolerance) / len(within_tolerance) if within_tolerance else 1


def pair_estimates_with_exact(estimates_df, exact_rows, key_size):
    """Return (estimate, exact) pairs after asserting that the first `key_size` columns match."""
    estimates_by_key = {
        tuple(row[:key_size]): row[key_size:] for row in estimates_df.collect()
    }
    exact_by_key = {tuple(row[:key_size]): row[key_size:] for row in exact_rows}
    assert estimates_by_key.keys() == exact_by_key.keys()
    pairs = [
        pair
        for key in exact_by_key
        for pair in zip(estimates_by_key[key], exact_by_key[key])
    ]
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    return pairs


def test_distinct_lists(spark, any_data):
    exact_rows = query_duckdb(archive.WINDOW_HASHTAG_LISTS_SQL, any_data)
    pairs = pair_estimates_with_exact(
        archive.window_hashtag_lists_approx(spark, any_data), exact_rows, 2
    )
    assert fraction_within_tolerance(pairs, 0.15, 2) >= 0.95
    assert fraction_within_tolerance(pairs, 0.30, 4) == 1


def test_lists_differing_only_in_nulls_or_order_count_as_distinct(spark):
    lists = [[], [None], ["a"], ["a", None], [None, "a"], ["a", "b"], ["b", "a"], None]
    tweets_df = make_tweets_df(spark, [{"hashtags": hashtags} for hashtags in lists])
    assert sketches.estimate_list_counts(tweets_df).first().unique_lists == 7


def test_reach(spark, any_data):
    sql = f"""
        SELECT hashtag, count(*), count(DISTINCT nullif(user_id, ''))
        FROM {mentions_sql("tweets")} GROUP BY ALL"""
    pairs = pair_estimates_with_exact(
        hashtags.hashtag_reach_approx(spark, any_data), query_duckdb(sql, any_data), 2
    )
    assert fraction_within_tolerance(pairs, 0.06, 2) == 1


def test_reach_with_more_authors_than_sketch_registers(spark):
    tweets_df = spark.range(300_000).selectExpr(
        "string(id % 100000) user_id", "array('a') hashtags"
    )
    assert abs(sketches.estimate_reach(tweets_df).first().authors - 100_000) < 6_000


def test_distinct_rollup(spark, any_data):
    sql = f"""
        SELECT grain, period_start, count(*), len(list_distinct(flatten(list(hashtags)))),
               count(DISTINCT nullif(user_id, ''))
        FROM (SELECT *, unnest(['window', 'hour', 'day', 'all']) AS grain,
                     unnest([window_start, date_trunc('hour', event_time),
                             event_time::DATE::TIMESTAMP, NULL]) AS period_start
              FROM {ARCHIVED_TWEETS})
        GROUP BY ALL"""
    pairs = pair_estimates_with_exact(
        archive.distinct_rollup_approx(spark, any_data), query_duckdb(sql, any_data), 3
    )
    assert fraction_within_tolerance(pairs, 0.06, 2) == 1


def test_arrival_delay_quantiles(spark, any_data):
    sql = f"""
        SELECT date_trunc('hour', arrived_at),
               list_sort(list(date_diff('second', event_time, arrived_at)))
        FROM {ARCHIVED_TWEETS} GROUP BY ALL"""
    delays_by_hour = dict(query_duckdb(sql, any_data))
    rows = archive.arrival_delay_quantiles_approx(spark, any_data).collect()
    assert sorted(row.arrival_hour for row in rows) == sorted(delays_by_hour)
    for hour, tweet_count, *quantiles, max_delay in rows:
        delays = delays_by_hour[hour]
        assert (tweet_count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * tweet_count), 1)
            assert (
                estimate
                in delays[min_rank - 1 : math.ceil((probability + 0.002) * tweet_count)]
            )


def test_heavy_hitter_hashtags(spark, any_data):
    sql = f"SELECT hashtag, count(*) FROM {mentions_sql(STREAMED_TWEETS)} GROUP BY ALL"
    exact_counts = dict(query_duckdb(sql, any_data))
    total = sum(exact_counts.values())
    rows = streams.stream_heavy_hashtags_approx(spark, any_data).collect()
    heavy_hitters = {
        hashtag
        for hashtag, mentions in exact_counts.items()
        if mentions >= 0.005 * total
    }
    assert heavy_hitters <= {row.hashtag for row in rows}
    for hashtag, estimate, total_mentions in rows:
        assert total_mentions == total
        assert exact_counts[hashtag] >= 0.003 * total
        assert abs(estimate - exact_counts[hashtag]) <= 0.001 * total
