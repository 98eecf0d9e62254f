"""Plans for decoding, validating and publishing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import publishing
from tagtide.jobs.quarantine import validate_and_quarantine
from tagtide.jobs.workspace import Workspace
from tagtide.operators.drift import profile_json_fields
from tagtide.operators.messages import decode
from tagtide.plans.fragments import (
    ARCHIVED_TWEETS,
    DECODED_TWEETS,
    mentions_sql,
    window_summaries_sql,
)
from tagtide.schemas import TWEET_MESSAGE
from tagtide.scratch import new_work_dir
from tagtide.sources.datasets import Dataset
from tagtide.sources.topics import COUNT_TOPIC, SUMMARY_TOPIC, TWEET_TOPIC

_AS_TEXT = "'%Y-%m-%d %H:%M:%S'"


def tweets_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record into a typed tweet, with nulls for fields that fail to decode."""
    decoded = decode(Dataset(spark, data_dir).raw_tweets().read(), TWEET_MESSAGE)
    return decoded.select("msg_partition", "msg_offset", *TWEET_MESSAGE.names)


TWEETS_PARSED_SQL = f"""
    SELECT msg_partition, msg_offset,
           user_id, timestamp, content, hashtags, location, likes, retweets
    FROM {DECODED_TWEETS}"""


def raw_tweet_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw records with their rejection reasons."""
    records = Dataset(spark, data_dir).raw_tweets().read()
    validation_result = validate_and_quarantine(
        records, new_work_dir(spark, "screening")
    )
    return validation_result.quarantined.select(
        "msg_partition", "msg_offset", "arrived_at", "reason", "payload_bytes"
    )


RAW_TWEET_QUARANTINE_SQL = f"""
    SELECT DISTINCT msg_partition, msg_offset, arrived_at,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'not_json_object'
                WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN json_type(body, '$.hashtags') NOT IN ('ARRAY', 'NULL') THEN 'bad_hashtags'
                WHEN list_count(hashtags) < len(hashtags) THEN 'null_hashtag'
                WHEN list_max([length(tag) FOR tag IN hashtags]) > 255 THEN 'long_hashtag'
           END AS reason,
           coalesce(octet_length(value), 0) AS payload_bytes
    FROM {DECODED_TWEETS} WHERE reason IS NOT NULL"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw tweet JSON fields and types per day, flagging whether decoding preserves them."""
    return profile_json_fields(
        Dataset(spark, data_dir).raw_tweets().read(), TWEET_MESSAGE
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH members AS (
        SELECT arrived_at, timestamp, likes, retweets, unnest(json_keys(body)) AS member,
               CASE unnest(json_type(body, '$.*'))
                   WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                   WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
        FROM {DECODED_TWEETS})
    SELECT arrived_at::DATE AS arrival_date, member, json_type, count(*) AS records,
           min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
           CASE WHEN member IN ('user_id', 'content', 'location')
                    THEN json_type IN ('string', 'null')
                WHEN member = 'timestamp' THEN json_type = 'null' OR timestamp IS NOT NULL
                WHEN member = 'likes' THEN json_type = 'null' OR likes IS NOT NULL
                WHEN member = 'retweets' THEN json_type = 'null' OR retweets IS NOT NULL
                ELSE member = 'hashtags' AND json_type IN ('array', 'null') END AS is_expected
    FROM members GROUP BY ALL"""


def publish_tweet_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tweet archive to the tweet topic and return the published messages."""
    topic = Workspace.fresh(spark, "publish").topic(TWEET_TOPIC)
    return publishing.publish_tweets(Dataset(spark, data_dir).tweets(), topic)


PUBLISH_TWEET_MESSAGES_SQL = """
    SELECT DISTINCT record_id, 'raw-tweets' AS topic,
           to_json(
               struct_pack(user_id, timestamp, content, hashtags, location, likes, retweets)
           )::VARCHAR AS value
    FROM tweets"""


def publish_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's counts per window and hashtag and return the messages."""
    topic = Workspace.fresh(spark, "publish").topic(COUNT_TOPIC)
    return publishing.publish_counts(Dataset(spark, data_dir).tweets(), topic)


PUBLISH_COUNT_MESSAGES_SQL = f"""
    SELECT window_start, hashtag, 'processed-hashtags' AS topic,
           json_object(
               'timestamp', strftime(max(arrived_at), {_AS_TEXT}),
               'hashtag', hashtag,
               'count', count(*),
               'window_start', strftime(window_start, {_AS_TEXT}),
               'window_end', strftime(window_end, {_AS_TEXT}))::VARCHAR AS value
    FROM {mentions_sql(ARCHIVED_TWEETS)} GROUP BY window_start, window_end, hashtag"""


def publish_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary of each window in the archive and return the messages."""
    topic = Workspace.fresh(spark, "publish").topic(SUMMARY_TOPIC)
    return publishing.publish_summaries(Dataset(spark, data_dir).tweets(), topic)


PUBLISH_SUMMARY_MESSAGES_SQL = f"""
    SELECT window_start, 'window-summaries' AS topic,
           json_object(
               'window_start', strftime(window_start, {_AS_TEXT}),
               'window_end', strftime(window_end, {_AS_TEXT}),
               'total_tweets', total_tweets,
               'unique_hashtags', unique_hashtags,
               'most_popular_hashtag', most_popular_hashtag)::VARCHAR AS value
    FROM {window_summaries_sql(ARCHIVED_TWEETS)}"""
