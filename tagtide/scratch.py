"""Materialize intermediate results on shared storage and choose join strategies by measured size."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tagtide.folders import WriteOnceFolder

MAX_BROADCAST_BYTES = 32 * 2**20

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory for one run's tables and checkpoints."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_read(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `frame` as Parquet to `path`, which must not exist yet, and read it back."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write `frame` to the scratch directory and return a DataFrame backed by those files.

    Use this for results reused by several branches or the next iteration of a loop. Unlike a
    cache, the files survive executor loss. They are kept until the application ends. `options`
    are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = f"{WriteOnceFolder(spark, get_scratch_dir(spark)).create_temporary_child()}/rows"
    return write_and_read(frame, path, **options)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` lazily. Unlike `materialize`, this preserves partitioning and ordering."""
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_dir(frame.sparkSession))
    return frame.checkpoint(eager=False)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics collected while writing it.

    count: the number of rows.
    size: the estimated uncompressed size in bytes.
    measures: any additional aggregates passed to `materialize_with_metrics`.
    """

    rows: DataFrame
    count: int
    size: int
    measures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the result is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_BYTES

    @property
    def lookup(self) -> DataFrame:
        """The rows for the lookup side of a join, with a broadcast hint if small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def materialize_with_metrics(
    frame: DataFrame, **extra_metrics: Column
) -> MaterializedResult:
    """Materialize `frame`, collecting metrics during the write to avoid a second pass."""
    observation = Observation()
    metric_exprs = {
        "count": F.count("*"),
        "size": F.sum(_estimate_row_bytes(frame.schema)),
        **extra_metrics,
    }
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = dict(observation.get)
    return MaterializedResult(
        materialized, metrics.pop("count"), metrics.pop("size") or 0, metrics
    )


def prepare_lookup(
    frame: DataFrame, size_bound: MaterializedResult | None = None
) -> DataFrame:
    """Prepare `frame` as the lookup side of a join with a potentially skewed table.

    It is broadcast only if its measured size is small enough. Otherwise it is joined from files,
    because Spark's skew join optimization requires both sides to come directly from a shuffle,
    which is not the case for an aggregate on the join key.

    size_bound: a materialized result that bounds the size of `frame` up to a small factor, such
        as the input it aggregates. If that is small, `frame` is broadcast without materializing.
    """
    if size_bound and size_bound.is_small:
        return F.broadcast(frame)
    return materialize_with_metrics(frame).lookup


def _estimate_row_bytes(schema: StructType) -> Column:
    lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)).cast(
            "long"
        )
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    )
    return sum(lengths, F.lit(8 * (len(schema) + 1)))
