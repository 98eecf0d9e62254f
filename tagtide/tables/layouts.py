"""What a keyed table holds, whatever stores it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagtide.schemas import COUNT_ROW, SUMMARY_ROW


@dataclass(frozen=True)
class Layout:
    """The columns and key of a table, and what an upsert does when the key is already there.

    By default the new row replaces every column but those in `insert_only`. A table that
    accumulates instead gives `merge`, a function that combines any rows of the table into
    rows of the table, with the same outcome in whatever order and grouping it is applied.

    dated_by: a time in the key, so that rows of different dates never need to be merged.
    deleted_at_zero: a column in which an upsert of 0 deletes the row.
    """

    schema: StructType
    key: tuple[str, ...]
    insert_only: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    dated_by: str | None = None
    deleted_at_zero: str | None = None

    @property
    def replaced(self) -> list[str]:
        """The columns that an upsert replaces."""
        return [
            name
            for name in self.schema.names
            if name not in self.key + self.insert_only
        ]

    def conform(self, rows: DataFrame) -> DataFrame:
        """The table's columns of `rows`, in the table's order and types."""
        return rows.select(
            *(rows[field.name].cast(field.dataType) for field in self.schema)
        )


class WriteId(NamedTuple):
    """Names one write of a writer whose numbers only rise, such as a stream's micro-batch."""

    writer: str
    number: int


class Table(Protocol):
    """A table with at most one row per key."""

    layout: Layout

    def create(self) -> None:
        """Create the table, empty, if it is missing."""

    def read(self) -> DataFrame:
        """The current rows."""

    def read_for_reuse(self) -> DataFrame:
        """The current rows, in a form that is cheap to scan several times."""

    def read_windows(self, starts: Sequence[str]) -> DataFrame:
        """The current rows whose `window_start` is one of the times, which are given as text."""

    def is_blank(self) -> bool:
        """Whether the table is known to be empty without running a job."""

    def upsert(self, rows: DataFrame, write_id: WriteId | None = None) -> None:
        """Apply `rows`, at most one per key, either completely or not at all."""


COUNT_TABLE = "hashtag_counts"
SUMMARY_TABLE = "window_summary"

# Each hashtag's total per window.
WINDOW_COUNTS = Layout(
    COUNT_ROW,
    key=("window_start", "hashtag"),
    dated_by="window_start",
    deleted_at_zero="count",
)

# Each hashtag's mentions per write and window.
COUNT_LOG = Layout(
    COUNT_ROW, key=("timestamp", "window_start", "hashtag"), dated_by="timestamp"
)

# The log under its older, narrower key, in which two windows of one write collide.
STORED_COUNTS = Layout(
    COUNT_ROW,
    key=("timestamp", "hashtag"),
    insert_only=("window_start", "window_end"),
    dated_by="timestamp",
)

# The count table by what tells a hashtag's counts apart.
COUNT_LAYOUTS = {"write": STORED_COUNTS, "window": WINDOW_COUNTS, "both": COUNT_LOG}

WINDOW_SUMMARIES = Layout(
    SUMMARY_ROW, key=("window_start",), insert_only=("window_end",)
)
