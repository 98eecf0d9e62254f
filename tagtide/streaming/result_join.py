"""Stream-stream join of published hashtag counts to the window summaries published just after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.folders import WriteOnceFolder
from tagtide.functions.times import MINUTE, as_instant, to_interval_string, period_start
from tagtide.operators.messages import decode
from tagtide.schemas import (
    COUNT_MESSAGE,
    INT,
    LONG,
    SUMMARY_MESSAGE,
    TEXT,
    TIME,
    schema_of,
)
from tagtide.session import shuffle_partitions
from tagtide.streaming.runtime import StreamSettings, start_append_stream

RESULT_PAIR = schema_of(
    count_partition=INT,
    count_offset=LONG,
    summary_partition=INT,
    summary_offset=LONG,
    window_start=TIME,
    hashtag=TEXT,
    count=LONG,
    total_tweets=LONG,
    most_popular_hashtag=TEXT,
)

_COUNT_FIELDS = ["hashtag", "count"]
_SUMMARY_FIELDS = ["total_tweets", "most_popular_hashtag"]
_MAX_JOIN_DELAY = MINUTE
_LANES_FILE = "lanes.json"


def start_result_join(
    count_records: DataFrame,
    summary_records: DataFrame,
    path: str,
    settings: StreamSettings,
    lanes: int | None = None,
) -> StreamingQuery:
    """Append a `RESULT_PAIR` for each count and each summary of its window up to a minute later.

    The join is skewed: at any moment nearly all counts belong to one window. Counts are therefore
    salted into `lanes` buckets, and the few summaries are replicated to every bucket. `lanes`
    defaults to the number of state partitions; the value from the first run is saved with the
    checkpoint and reused on every restart. The join key also includes the arrival minute, so a
    message is compared only with those that arrived around the same time.
    """
    spark = count_records.sparkSession
    checkpoint_dir = WriteOnceFolder(spark, settings.checkpoint)
    if not checkpoint_dir.holds(_LANES_FILE):
        checkpoint_dir.write_json(
            _LANES_FILE, {"lanes": lanes or shuffle_partitions(spark)}
        )
    lanes = checkpoint_dir.read_json(_LANES_FILE)["lanes"]
    counts = _prepare_join_side(
        count_records, COUNT_MESSAGE, _COUNT_FIELDS, "count", settings
    )
    summaries = _prepare_join_side(
        summary_records, SUMMARY_MESSAGE, _SUMMARY_FIELDS, "summary", settings
    )
    salt = F.pmod(F.hash("count_partition", "count_offset"), F.lit(lanes))
    salted_counts = counts.withColumn("lane", salt)
    replicated_summaries = summaries.withColumn(
        "minute", F.explode(F.array("minute", F.col("minute") - _MAX_JOIN_DELAY))
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    count_arrival = F.col("count_arrival")
    pairs = salted_counts.join(
        replicated_summaries, ["window_start", "minute", "lane"]
    ).filter(
        F.col("summary_arrival").between(count_arrival, count_arrival + _MAX_JOIN_DELAY)
    )
    output_df = pairs.select(
        *(F.col(field.name).cast(field.dataType) for field in RESULT_PAIR)
    )
    return start_append_stream(output_df, path, settings)


def _prepare_join_side(
    records: DataFrame,
    schema: StructType,
    fields: list[str],
    side: str,
    settings: StreamSettings,
) -> DataFrame:
    """Decode and deduplicate messages that have a window, prefixing their ID columns with `side`."""
    id_columns = [f"{side}_partition", f"{side}_offset"]
    arrival_column = f"{side}_arrival"
    valid_df = decode(records, schema, ["window_start", *fields]).filter(
        F.col("window_start").isNotNull()
    )
    projected_df = valid_df.select(
        F.col("msg_partition").alias(id_columns[0]),
        F.col("msg_offset").alias(id_columns[1]),
        "arrived_at",
        "window_start",
        *fields,
    )
    messages = projected_df.withColumn(
        arrival_column, as_instant(F.col("arrived_at"))
    ).withColumn("minute", period_start("arrived_at", _MAX_JOIN_DELAY))
    if settings.max_lateness is not None:
        messages = messages.withWatermark(
            arrival_column, to_interval_string(settings.max_lateness)
        )
    return messages.drop("arrived_at").dropDuplicates([*id_columns, arrival_column])
