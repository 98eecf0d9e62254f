"""Jobs that publish the tweet archive, or its aggregates, as JSON messages.

Each job returns the published messages as their key columns, `topic` and `value`. Messages are
persisted only to the topic, so an action on the returned DataFrame recomputes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.operators.messages import encode_messages
from tagtide.operators.tweets import select_timestamped_tweets
from tagtide.operators.windows import hashtag_counts, summarize_windows
from tagtide.schemas import COUNT_MESSAGE, SUMMARY_MESSAGE, TWEET_MESSAGE
from tagtide.sources.topics import Topic


def publish_tweets(tweets: DataFrame, topic: Topic) -> DataFrame:
    """Deduplicate archived tweets and replay them unchanged for the streaming job to reprocess."""
    deduplicated_df = tweets.select("record_id", *TWEET_MESSAGE.names).distinct()
    return _to_topic_messages(deduplicated_df, ["record_id"], TWEET_MESSAGE, topic)


def publish_counts(tweets: DataFrame, topic: Topic) -> DataFrame:
    """Publish the archive's mention counts per window and hashtag."""
    counts = hashtag_counts(select_timestamped_tweets(tweets))
    return _to_topic_messages(counts, ["window_start", "hashtag"], COUNT_MESSAGE, topic)


def publish_summaries(tweets: DataFrame, topic: Topic) -> DataFrame:
    """Publish a summary for each window in the archive."""
    summaries = summarize_windows(select_timestamped_tweets(tweets))
    return _to_topic_messages(summaries, ["window_start"], SUMMARY_MESSAGE, topic)


def _to_topic_messages(
    df: DataFrame, key_cols: list[str], schema: StructType, topic: Topic
) -> DataFrame:
    messages = encode_messages(df, schema, *key_cols)
    topic.publish(messages)
    return messages.select(*key_cols, F.lit(topic.name).alias("topic"), "value")
