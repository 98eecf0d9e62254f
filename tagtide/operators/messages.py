"""Decode JSON payloads into typed rows and encode rows as JSON."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagtide.functions.text import to_compact_json
from tagtide.functions.times import parse_time
from tagtide.schemas import TEXT, TIME, TWEET_MESSAGE, schema_of, with_times_as_text

MAX_HASHTAG_LENGTH = 255

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown from downstream filters on it.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    It cannot push the filter below a generator, so the expression is wrapped in `explode`.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def decode(
    records: DataFrame, schema: StructType, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse `fields` from each record's JSON `value` into columns and add `is_object`.

    A missing or wrongly typed field becomes null without affecting the others. If the value is
    not exactly one UTF-8 JSON object, `is_object` is false and every field is null. The parser
    skips fields that are not requested, so list only the ones you need.
    """
    selected_schema = StructType([schema[name] for name in fields or schema.names])
    json_text = F.try_validate_utf8(F.col("value").cast("string"))
    parse_schema = StructType(
        [*with_times_as_text(selected_schema), StructField("fault", TEXT)]
    )
    typed_fields = F.struct("is_object", *map(_parse_typed_field, selected_schema))
    return (
        records.withColumn(
            "body", F.from_json(json_text, parse_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "is_object", _is_json_object_fast() | _is_json_object_strict(json_text)
        )
        .select(*records.columns, F.inline(F.array(typed_fields)))
    )


def _is_json_object_fast() -> Column:
    """Check for a single JSON object without reparsing. Nearly all payloads take this fast path.

    `from_json` ignores content after the first value, but there can be no trailing content if
    the object parsed without error and the payload's only closing brace is its last byte.
    """
    return F.expr(
        "body IS NOT NULL AND body.fault IS NULL"
        " AND NOT contains(substring(value, 1, length(value) - 1), binary('}'))"
    )


def _is_json_object_strict(json_text: Column) -> Column:
    """Check for a single JSON object, allowing type mismatches but not bad syntax or trailing text.

    The payload is wrapped in an array, followed by a sentinel with a random key that no payload
    can predict. Parsed with all payload fields skipped, it must match the result for `{}`.
    """
    sentinel = f"s{secrets.token_hex(8)}"
    envelope_schema = f"{sentinel} array<struct<{sentinel}: boolean>>, fault string"

    def parse_with_sentinel(payload: Column) -> Column:
        envelope = F.concat(
            F.lit(f'{{"{sentinel}":['), payload, F.lit(f',{{"{sentinel}":true}}]}}')
        )
        return F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)

    return parse_with_sentinel(json_text).eqNullSafe(parse_with_sentinel(F.lit("{}")))


def _parse_typed_field(field: StructField) -> Column:
    raw_value = F.col("body")[field.name]
    typed_value = parse_time(raw_value) if field.dataType == TIME else raw_value
    return F.when(F.col("is_object"), typed_value).alias(field.name)


def encode_messages(df: DataFrame, schema: StructType, *key_cols: str) -> DataFrame:
    """Select `key_cols` and serialize the `schema` fields to compact JSON `value`, keeping nulls."""
    return df.select(*key_cols, to_compact_json(schema.names).alias("value"))


def decode_timed_tweets(records: DataFrame) -> DataFrame:
    """Decode `event_time` and `hashtags`, keeping only tweets with a valid timestamp."""
    return (
        decode(records, TWEET_MESSAGE, ["timestamp", "hashtags"])
        .withColumnRenamed("timestamp", "event_time")
        .filter(F.col("event_time").isNotNull())
    )


def validate_tweets(records: DataFrame) -> DataFrame:
    """Decode tweet records and add a quarantine `reason`, which is null for valid records."""
    # Parsing as a string accepts any type, which distinguishes a wrong type from null or missing.
    raw_hashtags = F.from_json(F.col("value").cast("string"), schema_of(hashtags=TEXT))
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(~F.col("is_object"), "not_json_object")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(
            F.col("hashtags").isNull() & raw_hashtags["hashtags"].isNotNull(),
            "bad_hashtags",
        )
        .when(F.exists("hashtags", lambda tag: tag.isNull()), "null_hashtag")
        .when(
            F.exists("hashtags", lambda tag: F.length(tag) > MAX_HASHTAG_LENGTH),
            "long_hashtag",
        )
    )
    return decode(records, TWEET_MESSAGE).withColumn("reason", reason)


def payload_bytes() -> Column:
    """Return the length of a record's `value`, or 0 if it is null."""
    return F.coalesce(F.length("value"), F.lit(0)).cast("long")


def delivery_order() -> Column:
    """Return a sort key for the order in which a consumer applies records."""
    return F.struct("arrived_at", "msg_partition", "msg_offset")
