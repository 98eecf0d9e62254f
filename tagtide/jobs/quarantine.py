"""Decode and validate raw tweet records, quarantining invalid ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.messages import payload_bytes, validate_tweets
from tagtide.schemas import DECODED_TWEET, TOPIC_RECORD


class ValidationResult(NamedTuple):
    """Valid and quarantined records, read back from the written output."""

    passed: DataFrame
    quarantined: DataFrame


def validate_and_quarantine(records: DataFrame, output_path: str) -> ValidationResult:
    """Write each distinct record to `outcome=passed` or `outcome=quarantined` under `output_path`.

    A single write produces both partitions, so each record is decoded once and lands in exactly
    one. Quarantined records keep their raw payload so they can be replayed after a fix.
    """
    is_invalid = F.col("reason").isNotNull()
    validated_df = validate_tweets(records.distinct()).select(
        *DECODED_TWEET.names,
        "topic",
        F.when(is_invalid, F.col("value")).alias("value"),
        "reason",
        F.when(is_invalid, "quarantined").otherwise("passed").alias("outcome"),
    )
    validated_df.write.partitionBy("outcome").parquet(output_path)
    saved_df = records.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return ValidationResult(
        passed=saved_df.filter("outcome = 'passed'").select(*DECODED_TWEET.names),
        quarantined=saved_df.filter("outcome = 'quarantined'").select(
            *TOPIC_RECORD.names, "reason", payload_bytes().alias("payload_bytes")
        ),
    )
