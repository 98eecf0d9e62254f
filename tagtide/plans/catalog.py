"""Registry of queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    archive,
    hashtags,
    learning,
    messaging,
    networks,
    reports,
    streams,
    trends,
    upkeep,
)

_MODULES = (
    streams,
    reports,
    messaging,
    upkeep,
    archive,
    trends,
    hashtags,
    networks,
    learning,
)


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES: dict[str, Query] = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
