"""Distribute this package to the executors for tasks that run its NumPy code."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tagtide.folders import WriteOnceFolder
from tagtide.scratch import get_scratch_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip, once per application, so executors need not have it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(path, source)
    staging_dir = WriteOnceFolder(
        spark, WriteOnceFolder(spark, get_scratch_dir(spark)).create_temporary_child()
    )
    zip_name = f"{__package__}-{uuid.uuid4().hex}.zip"
    staging_dir.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(staging_dir.address(zip_name))
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
