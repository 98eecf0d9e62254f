"""Numbered run folders that prevent job reruns from overwriting earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.folders import WriteOnceFolder

_RUN_NAME_FORMAT = "run-{:06d}"


def create_run_folder(spark: SparkSession, output_path: str) -> WriteOnceFolder:
    """Create the next run folder under `output_path`."""
    root = WriteOnceFolder(spark, output_path)
    run_folder = WriteOnceFolder(
        spark,
        root.child(_RUN_NAME_FORMAT.format(root.last_number(_RUN_NAME_FORMAT) + 1)),
    )
    run_folder.create()
    return run_folder


def find_latest_run(
    spark: SparkSession, output_path: str, marker_file: str
) -> WriteOnceFolder | None:
    """Return the latest run folder under `output_path` that contains `marker_file`, or None."""
    root = WriteOnceFolder(spark, output_path)
    for run_number in range(root.last_number(_RUN_NAME_FORMAT), 0, -1):
        run_folder = WriteOnceFolder(
            spark, root.child(_RUN_NAME_FORMAT.format(run_number))
        )
        if run_folder.holds(marker_file):
            return run_folder
    return None


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON document as a single row, failing if it does not match `schema`."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
