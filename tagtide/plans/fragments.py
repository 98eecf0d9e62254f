"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd HH:mm:ss timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
        f" THEN try_cast({expr} AS TIMESTAMP) END"
    )


def quarter_hour_sql(expr: str) -> str:
    """Return SQL that truncates a timestamp to the start of its 15-minute bucket."""
    return f"time_bucket(INTERVAL 15 MINUTE, {expr})"


def text_field_sql(field: str) -> str:
    """Return SQL that extracts a field of the JSON object `body` as a string."""
    return f"json_extract_string(body, '$.{field}')"


def timestamp_field_sql(field: str) -> str:
    """Return SQL that extracts a field of `body` as a timestamp."""
    return parse_timestamp_sql(text_field_sql(field))


def int_field_sql(field: str) -> str:
    """Return SQL that extracts a field of `body` if it is a 32-bit JSON integer, else null."""
    return (
        f"CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast({text_field_sql(field)} AS INTEGER) END"
    )


def with_json_body_sql(table: str) -> str:
    """Return SQL that adds `body` to a topic table: `value` if it is a UTF-8 JSON object."""
    return f"""(
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
        FROM (SELECT *, try(decode(value)) AS text FROM {table}))"""


def timestamped_tweets_sql(tweets: str, event_time: str) -> str:
    """Return SQL that selects tweets with an event time, adding window and arrival minute."""
    return f"""(
        SELECT *, {quarter_hour_sql("event_time")} AS window_start,
               window_start + INTERVAL 15 MINUTE AS window_end,
               date_trunc('minute', arrived_at) AS minute
        FROM (SELECT *, {event_time} AS event_time FROM {tweets})
        WHERE event_time IS NOT NULL)"""


def mentions_sql(tweets: str) -> str:
    """Return SQL that unnests `hashtags` into one row per non-null element."""
    return f"(FROM (SELECT *, unnest(hashtags) AS hashtag FROM {tweets}) WHERE hashtag IS NOT NULL)"


def deduplicate_tweets_sql(tweets: str) -> str:
    """Return SQL that keeps one row per `record_id`, with sorted, distinct, non-null hashtags."""
    return f"""(
        SELECT DISTINCT * REPLACE (list_sort(list_distinct(hashtags)) AS hashtags) FROM {tweets})"""


def window_counts_sql(tweets: str) -> str:
    """Return SQL that counts mentions per window and hashtag."""
    return f"""(
        SELECT window_start, window_end, hashtag, count(*) AS count
        FROM {mentions_sql(tweets)} GROUP BY ALL)"""


def count_log_sql(tweets: str) -> str:
    """Return SQL that counts mentions per arrival minute, window and hashtag."""
    return f"""(
        SELECT minute + INTERVAL 1 MINUTE AS timestamp, hashtag, count(*) AS count,
               window_start, window_end
        FROM {mentions_sql(tweets)} GROUP BY ALL)"""


def window_summaries_sql(tweets: str) -> str:
    """Return SQL that summarizes each window with at least one tweet."""
    return f"""(
        SELECT window_start, window_end, total_tweets, count(hashtag) AS unique_hashtags,
               first(hashtag ORDER BY count DESC, hashtag) AS most_popular_hashtag,
               coalesce(max(count), 0) AS top_count
        FROM (SELECT window_start, window_end, count(*) AS total_tweets FROM {tweets} GROUP BY ALL)
        LEFT JOIN {window_counts_sql(tweets)} USING (window_start, window_end)
        GROUP BY ALL)"""


def with_high_water_mark_sql(tweets: str) -> str:
    """Return SQL that adds `high_water`, the maximum event time of all earlier arrival minutes."""
    return f"""(
        SELECT *, max(event_time) OVER (
            ORDER BY minute RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ) AS high_water
        FROM {tweets})"""


DECODED_TWEETS = f"""(
    SELECT *, {text_field_sql("user_id")} AS user_id, {timestamp_field_sql("timestamp")} AS timestamp,
           {text_field_sql("content")} AS content,
           CASE WHEN json_type(body, '$.hashtags') = 'ARRAY'
                THEN {text_field_sql("hashtags[*]")} END AS hashtags,
           {text_field_sql("location")} AS location,
           {int_field_sql("likes")} AS likes, {int_field_sql("retweets")} AS retweets
    FROM {with_json_body_sql("raw_tweets")})"""

COUNT_MESSAGES = f"""(
    SELECT arrived_at, msg_partition, msg_offset, {timestamp_field_sql("timestamp")} AS timestamp,
           {text_field_sql("hashtag")} AS hashtag, {int_field_sql("count")}::BIGINT AS count,
           {timestamp_field_sql("window_start")} AS window_start, {timestamp_field_sql("window_end")} AS window_end
    FROM {with_json_body_sql("count_messages")})"""

SUMMARY_MESSAGES = f"""(
    SELECT arrived_at, msg_partition, msg_offset,
           {timestamp_field_sql("window_start")} AS window_start, {timestamp_field_sql("window_end")} AS window_end,
           {int_field_sql("total_tweets")}::BIGINT AS total_tweets,
           {int_field_sql("unique_hashtags")}::BIGINT AS unique_hashtags,
           {text_field_sql("most_popular_hashtag")} AS most_popular_hashtag
    FROM {with_json_body_sql("summary_messages")})"""

STREAMED_TWEETS = timestamped_tweets_sql(DECODED_TWEETS, "timestamp")

ARCHIVED_TWEETS = timestamped_tweets_sql("tweets", parse_timestamp_sql("timestamp"))

VOLUMES = """(
    SELECT window_start, hashtag, sum(count)::BIGINT AS volume
    FROM stored_counts WHERE window_start IS NOT NULL AND count > 0 GROUP BY ALL)"""
