"""Per-hashtag queries over the tweet archive: spellings, locations, engagement and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import authors, engagement, sketches, spellings
from tagtide.plans.fragments import (
    ARCHIVED_TWEETS,
    mentions_sql,
    deduplicate_tweets_sql,
)
from tagtide.sources.datasets import Dataset


def content_hashtag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets whose hashtag list does not match the hashtags in their text."""
    return spellings.find_content_mismatches(Dataset(spark, data_dir).tweets())


CONTENT_HASHTAG_CHECK_SQL = r"""
    WITH sides AS (
        SELECT DISTINCT record_id, list_sort(list_distinct(coalesce(hashtags, []))) AS listed,
               list_sort(list_distinct(
                   regexp_extract_all(coalesce(content, ''), '#([\p{L}\p{M}\p{N}_]+)', 1)
               )) AS written
        FROM tweets)
    SELECT record_id,
           [tag FOR tag IN written IF NOT list_contains(listed, tag)] AS only_in_content,
           [tag FOR tag IN listed IF NOT list_contains(written, tag)] AS only_in_list
    FROM sides WHERE listed <> written"""


def hashtag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags whose mentions are split across multiple spellings."""
    return spellings.find_spelling_variants(Dataset(spark, data_dir).tweets())


def location_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per location and day, with their lift over all locations."""
    return engagement.compute_local_trends(Dataset(spark, data_dir).tweets())


LOCATION_TOP_HASHTAGS_SQL = f"""
    WITH cells AS (
        SELECT event_time::DATE AS event_date, location, hashtag, count(*) AS mentions
        FROM {mentions_sql(ARCHIVED_TWEETS)} WHERE location <> '' GROUP BY ALL)
    SELECT event_date, location,
           row_number() OVER (
               PARTITION BY event_date, location ORDER BY mentions DESC, hashtag
           )::INTEGER AS position,
           hashtag, mentions,
           mentions / sum(mentions) OVER (PARTITION BY event_date, location)
               * sum(mentions) OVER (PARTITION BY event_date)
               / sum(mentions) OVER (PARTITION BY event_date, hashtag) AS lift
    FROM cells QUALIFY position <= 5"""


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate likes and retweets per hashtag and day."""
    return engagement.compute_daily_engagement(Dataset(spark, data_dir).tweets())


HASHTAG_ENGAGEMENT_SQL = f"""
    SELECT event_time::DATE AS event_date, hashtag, count(*) AS tweets,
           sum(greatest(likes, 0))::BIGINT AS total_likes,
           sum(greatest(retweets, 0))::BIGINT AS total_retweets,
           median(likes::DOUBLE) FILTER (likes >= 0) AS median_likes
    FROM {mentions_sql(deduplicate_tweets_sql(ARCHIVED_TWEETS))} GROUP BY ALL"""


def top_tweets_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tweets per hashtag by likes plus retweets."""
    return engagement.get_top_tweets(Dataset(spark, data_dir).tweets())


TOP_TWEETS_PER_HASHTAG_SQL = f"""
    WITH scored AS (
        SELECT *, greatest(likes, 0)::BIGINT + greatest(retweets, 0) AS reactions
        FROM {mentions_sql(deduplicate_tweets_sql("tweets"))})
    SELECT hashtag,
           row_number() OVER (
               PARTITION BY hashtag ORDER BY reactions DESC, record_id)::INTEGER AS position,
           record_id, user_id, content, reactions
    FROM scored QUALIFY position <= 3"""


def hashtag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each hashtag's tweets are among its authors."""
    return authors.compute_author_concentration(Dataset(spark, data_dir).tweets())


HASHTAG_AUTHOR_CONCENTRATION_SQL = f"""
    WITH shares AS (
        SELECT hashtag, user_id, count(*) AS written,
               count(*) / sum(count(*)) OVER (PARTITION BY hashtag) AS share
        FROM {mentions_sql(deduplicate_tweets_sql("tweets"))} WHERE user_id <> '' GROUP BY hashtag, user_id)
    SELECT hashtag, sum(written)::BIGINT AS tweets, count(*) AS authors,
           first(user_id ORDER BY written DESC, user_id) AS top_author,
           max(share) AS top_share, sum(share * share) AS concentration
    FROM shares GROUP BY hashtag"""


def window_author_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top ten hashtags, ranked by distinct authors rather than mentions."""
    return authors.rank_hashtags_by_authors(Dataset(spark, data_dir).tweets())


WINDOW_AUTHOR_CHART_SQL = f"""
    SELECT window_start,
           row_number() OVER (
               PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, hashtag
           )::INTEGER AS position,
           hashtag, count(DISTINCT user_id) AS authors, count(*) AS mentions
    FROM {mentions_sql(ARCHIVED_TWEETS)} WHERE user_id <> ''
    GROUP BY window_start, hashtag QUALIFY position <= 10"""


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that used each hashtag."""
    return sketches.estimate_reach(Dataset(spark, data_dir).tweets())


def hashtag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning authors per hashtag and day."""
    return authors.compute_daily_adoption(Dataset(spark, data_dir).tweets())


HASHTAG_ADOPTION_SQL = f"""
    WITH uses AS (
        SELECT DISTINCT hashtag, user_id, event_time::DATE AS event_date,
               min(event_date) OVER (PARTITION BY hashtag, user_id) AS first_date
        FROM {mentions_sql(ARCHIVED_TWEETS)} WHERE user_id <> '')
    SELECT hashtag, event_date, count(*) AS authors,
           count(*) FILTER (event_date = first_date) AS new_authors,
           authors - new_authors AS returning_authors,
           sum(new_authors) OVER (PARTITION BY hashtag ORDER BY event_date)::BIGINT AS total_authors
    FROM uses GROUP BY hashtag, event_date"""


def coordinated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical content posted by at least five accounts within one window."""
    return authors.coordinated_posts(Dataset(spark, data_dir).tweets())


COORDINATED_POSTS_SQL = f"""
    SELECT window_start, content, count(DISTINCT user_id) AS accounts, count(*) AS tweets,
           min(event_time) AS first_time, max(event_time) AS last_time,
           list_sort(list_distinct(flatten(list(hashtags)))) AS hashtags
    FROM {deduplicate_tweets_sql(ARCHIVED_TWEETS)} WHERE user_id <> '' AND trim(content, ' ') <> ''
    GROUP BY window_start, content HAVING accounts >= 5"""
