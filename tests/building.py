"""Build small tables for tests. All test tweets, accounts and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.schemas import ARCHIVED_TWEET, COUNT_ROW, SUMMARY_ROW, TOPIC_RECORD
from tagtide.tables.layouts import WINDOW_SUMMARIES

SCHEMAS = {
    "tweets": ARCHIVED_TWEET,
    "raw_tweets": TOPIC_RECORD,
    "stored_counts": COUNT_ROW,
    "stored_summaries": SUMMARY_ROW,
    "count_messages": TOPIC_RECORD,
    "summary_messages": TOPIC_RECORD,
}

# Start of a DST gap: the following hour does not exist in the test session's time zone.
START = datetime(2026, 3, 8, 2)


class FailingTable:
    """A summary table stub that raises on every write."""

    layout = WINDOW_SUMMARIES

    def create(self) -> None:
        pass

    def is_blank(self) -> bool:
        return True

    def upsert(self, df: DataFrame, write_id: object = None) -> None:
        raise OSError("the table is unreachable")


def at(minutes: float) -> datetime:
    """Return `START` offset by the given number of minutes."""
    return START + timedelta(minutes=minutes)


def written(time: datetime) -> str:
    """Format a timestamp as it appears in payloads."""
    return time.isoformat(" ", "seconds")


def make_payload(**fields: object) -> bytes:
    """Serialize `fields` as a JSON object, formatting timestamps as strings."""
    return json.dumps(fields, default=written).encode()


def make_records(
    values: Iterable[bytes | None], first_offset: int = 0, **overrides: object
) -> list[dict]:
    """Build topic records with consecutive offsets."""
    base_record = {
        "msg_partition": 0,
        "topic": "raw-tweets",
        "arrived_at": START,
    } | overrides
    return [
        base_record | {"msg_offset": offset, "value": value}
        for offset, value in enumerate(values, first_offset)
    ]


def make_records_df(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    """Return the output of `make_records` as a DataFrame."""
    return make_df(spark, make_records(values), TOPIC_RECORD)


def make_tweets_df(spark: SparkSession, tweets: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of archived tweets, defaulting to sequential IDs and `START` timestamps."""
    defaults = {"arrived_at": START, "timestamp": written(START), "user_id": "ann"}
    rows = [defaults | {"record_id": i} | tweet for i, tweet in enumerate(tweets)]
    return make_df(spark, rows, ARCHIVED_TWEET)


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts or tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Write the rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _to_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
