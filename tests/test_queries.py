"""Check each query against its reference SQL, where one is defined."""

import pytest

from tagtide.plans.catalog import QUERIES
from tests.comparing import assert_matches_sql

# Queries that choose a join strategy based on the measured size of an intermediate result.
SIZE_DEPENDENT_QUERIES = (
    "audience_overlap_approx",
    "coordinated_posts",
    "frequent_hashtag_sets",
    "hashtag_components",
    "hashtag_pairs",
    "hashtag_rankings",
    "hashtag_rollups",
    "hashtag_trends",
    "late_tweet_audit",
    "location_top_hashtags",
    "stream_new_hashtags",
    "stream_spike_alerts",
    "top_hashtag_series",
    "top_tweets_per_hashtag",
    "window_top_hashtags",
)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, any_data, name):
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, any_data), query.sql, any_data)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_data, as_if_large, name
):
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, awkward_data), query.sql, awkward_data)
