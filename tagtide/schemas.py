"""Record, message and table schemas. All timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_times_as_text(schema: StructType) -> StructType:
    """Return the JSON wire schema, in which timestamps remain strings until validated."""
    return schema_of(
        **{f.name: TEXT if f.dataType == TIME else f.dataType for f in schema}
    )


TOPIC_RECORD = schema_of(
    msg_offset=LONG, msg_partition=INT, topic=TEXT, arrived_at=TIME, value=BinaryType()
)

TWEET_MESSAGE = schema_of(
    user_id=TEXT,
    timestamp=TIME,
    content=TEXT,
    hashtags=ArrayType(TEXT),
    location=TEXT,
    likes=INT,
    retweets=INT,
)

COUNT_MESSAGE = schema_of(
    timestamp=TIME, hashtag=TEXT, count=INT, window_start=TIME, window_end=TIME
)

SUMMARY_MESSAGE = schema_of(
    window_start=TIME,
    window_end=TIME,
    total_tweets=INT,
    unique_hashtags=INT,
    most_popular_hashtag=TEXT,
)

DECODED_TWEET = StructType(
    schema_of(msg_partition=INT, msg_offset=LONG, arrived_at=TIME).fields
    + TWEET_MESSAGE.fields
)

ARCHIVED_TWEET = StructType(
    schema_of(record_id=LONG, arrived_at=TIME).fields
    + with_times_as_text(TWEET_MESSAGE).fields
)

COUNT_ROW = schema_of(
    timestamp=TIME, hashtag=TEXT, count=LONG, window_start=TIME, window_end=TIME
)

SUMMARY_ROW = schema_of(
    window_start=TIME,
    window_end=TIME,
    total_tweets=LONG,
    unique_hashtags=LONG,
    most_popular_hashtag=TEXT,
)
