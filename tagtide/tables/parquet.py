"""Upserts on plain Parquet.

Each write appends one directory of files (a part), then commits a versioned manifest listing the
active parts. Write cost therefore depends only on the data written, and readers see the previous
snapshot until the manifest is committed. Reads merge parts by key, but only for dates that appear
in multiple parts. Files are never overwritten or deleted: `obsolete_parts` lists the parts that
can be vacuumed once no reader is using them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagtide.folders import WriteOnceFolder
from tagtide.schemas import LONG, TIME
from tagtide.scratch import materialize
from tagtide.tables.layouts import Layout, WriteId

_MANIFEST_FILE_FORMAT = "{:012d}.json"
_PART_PREFIX = "part-{:012d}-"
_VERSION_COLUMN = "_version"


@dataclass
class _Manifest:
    """Metadata for one table version.

    parts: directory names, oldest first, mapped to the number of upserts compacted into each.
    writers: the sequence number of each writer's last committed write.
    dates: the dates in each part as epoch days, if the layout sets `dated_by`.
    """

    key: list[str]
    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    writers: dict[str, int] = field(default_factory=dict)
    dates: dict[str, list[int]] = field(default_factory=dict)


class ParquetTable:
    """A keyed Parquet table that supports one writer at a time and concurrent readers.

    The latest `merge_every` parts are compacted whenever they contain the same number of writes,
    so both the part count and write amplification grow only logarithmically.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, merge_every: int = 16
    ) -> None:
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self.path = path
        self.layout = layout
        self._merge_every = merge_every
        self._manifests = WriteOnceFolder(spark, f"{path}/_manifests")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._manifests.create()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        if not self._manifests.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        manifest = self._manifest()
        measure_col = self.layout.deleted_at_zero
        df = self._merged(manifest, list(manifest.parts))
        return df.filter(~F.col(measure_col).eqNullSafe(0)) if measure_col else df

    def read_windows(self, starts: Sequence[str]) -> DataFrame:
        """Read the given windows. The filter is pushed down to the scan, ahead of the merge."""
        literals = ", ".join(f"TIMESTAMP_NTZ '{start}'" for start in starts)
        return self.read().filter(f"window_start IN ({literals})")

    def is_blank(self) -> bool:
        """Return True if no write has been committed yet."""
        return not self.version()

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return self._manifests.last_number(_MANIFEST_FILE_FORMAT)

    def has_applied(self, write_id: WriteId) -> bool:
        """Return True if this write, or a later one from the same writer, has been applied."""
        return _is_applied(self._manifest(), write_id)

    def read_for_reuse(self) -> DataFrame:
        """Read the table, materializing it if needed to avoid merging parts on every scan."""
        df = self.read()
        return materialize(df) if len(self.current_parts()) > 1 else df

    def upsert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert `df`, which must have unique keys. No-op if `write_id` was already applied."""
        manifest = self._manifest()
        if _is_applied(manifest, write_id):
            return
        self._commit(manifest, df, writes=1, supersedes=[], write_id=write_id)
        while parts_to_merge := self._parts_due_for_merging(manifest):
            self._merge(manifest, parts_to_merge)

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Overwrite the table with `df`. No-op if `write_id` was already applied."""
        manifest = self._manifest()
        if not _is_applied(manifest, write_id):
            all_parts = list(manifest.parts)
            self._commit(
                manifest, df, writes=0, supersedes=all_parts, write_id=write_id
            )

    def compact(self) -> None:
        """Compact all parts into one so that reads need no shuffle."""
        manifest = self._manifest()
        if len(manifest.parts) > 1:
            self._merge(manifest, list(manifest.parts))

    def current_parts(self) -> list[str]:
        """Return the paths of the parts in the current version."""
        return [f"{self.path}/{part}" for part in self._manifest().parts]

    def obsolete_parts(self) -> list[str]:
        """Return the paths of superseded parts and failed writes, excluding in-progress writes."""
        manifest = self._manifest()
        table_dir = WriteOnceFolder(self.spark, self.path)
        first_prefix = _PART_PREFIX.format(1)
        next_prefix = _PART_PREFIX.format(manifest.version + 1)
        unreferenced = (
            name for name in table_dir.names() if name not in manifest.parts
        )
        return [
            table_dir.child(name)
            for name in unreferenced
            if first_prefix <= name < next_prefix
        ]

    def _manifest(self) -> _Manifest:
        key = list(self.layout.key)
        version = self._manifests.last_number(_MANIFEST_FILE_FORMAT)
        if not version:
            return _Manifest(key)
        manifest = _Manifest(
            **self._manifests.read_json(_MANIFEST_FILE_FORMAT.format(version))
        )
        if manifest.key != key:
            raise ValueError(
                f"the table at {self.path} is keyed by {manifest.key}, not by {key}"
            )
        return manifest

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        writes: int,
        supersedes: list[str],
        write_id: WriteId | None = None,
    ) -> None:
        """Write `df` as a new part, update `manifest` in place, and save it as the next version."""
        manifest.version += 1
        part = _PART_PREFIX.format(manifest.version) + uuid.uuid4().hex
        versioned_df = self.layout.conform(df).withColumn(
            _VERSION_COLUMN, F.lit(manifest.version).cast(LONG)
        )
        if self.layout.dated_by:
            observation = Observation()
            dates = F.sort_array(F.collect_set(self._date())).alias("dates")
            versioned_df.observe(observation, dates).write.parquet(
                f"{self.path}/{part}"
            )
            manifest.dates[part] = list(observation.get["dates"])
        else:
            versioned_df.write.parquet(f"{self.path}/{part}")
        for superseded in supersedes:
            del manifest.parts[superseded]
            manifest.dates.pop(superseded, None)
        manifest.parts[part] = writes
        if write_id:
            manifest.writers[write_id.writer] = write_id.number
        self._manifests.write_json(
            _MANIFEST_FILE_FORMAT.format(manifest.version), asdict(manifest)
        )

    def _merge(self, manifest: _Manifest, parts: list[str]) -> None:
        writes = sum(manifest.parts[part] for part in parts)
        self._commit(manifest, self._merged(manifest, parts), writes, supersedes=parts)

    def _parts_due_for_merging(self, manifest: _Manifest) -> list[str]:
        latest_parts = list(manifest.parts)[-self._merge_every :]
        same_write_count = len({manifest.parts[part] for part in latest_parts}) == 1
        return (
            latest_parts
            if same_write_count and len(latest_parts) == self._merge_every
            else []
        )

    def _merged(self, manifest: _Manifest, parts: list[str]) -> DataFrame:
        """Merge `parts` by key, shuffling only rows whose date appears in multiple parts."""
        if len(parts) < 2:
            return self.layout.conform(self._scan(parts))
        if not (self.layout.dated_by and manifest.dates.keys() >= set(parts)):
            return self._by_key(self._scan(parts))
        parts_per_date = Counter(
            date for part in parts for date in manifest.dates[part]
        )
        overlap_dates = {date for date, count in parts_per_date.items() if count > 1}
        if not overlap_dates:
            return self.layout.conform(self._scan(parts))
        in_overlap = self._date().isin(overlap_dates)
        overlap_df = self._scan(
            [part for part in parts if overlap_dates & set(manifest.dates[part])]
        )
        remaining_df = self._scan(
            [part for part in parts if set(manifest.dates[part]) - overlap_dates]
        )
        passthrough_df = self.layout.conform(remaining_df.filter(~in_overlap))
        in_range = self._between(min(overlap_dates), max(overlap_dates) + 1)
        return passthrough_df.union(
            self._by_key(overlap_df.filter(in_range & in_overlap))
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        file_schema = StructType(
            [*self.layout.schema, StructField(_VERSION_COLUMN, LONG)]
        )
        if not parts:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in file_schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(file_schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def _by_key(self, df: DataFrame) -> DataFrame:
        layout = self.layout
        merged_df = (
            layout.merge(df.drop(_VERSION_COLUMN))
            if layout.merge
            else _resolve_upserts(df, layout)
        )
        return layout.conform(merged_df)

    def _between(self, start_day: int, end_day: int) -> Column:
        """Build a date range predicate that can be pushed down to skip row groups."""
        time_col = F.col(self.layout.dated_by)
        start, end = (
            F.date_from_unix_date(F.lit(day)).cast(TIME) for day in (start_day, end_day)
        )
        return time_col.isNull() | ((time_col >= start) & (time_col < end))

    def _date(self) -> Column:
        """Return each row's epoch day. Null timestamps map to day 0."""
        return F.coalesce(F.unix_date(F.to_date(self.layout.dated_by)), F.lit(0))


def _is_applied(manifest: _Manifest, write_id: WriteId | None) -> bool:
    return write_id is not None and write_id.number <= manifest.writers.get(
        write_id.writer, -1
    )


def _resolve_upserts(df: DataFrame, layout: Layout) -> DataFrame:
    return df.groupBy(*layout.key).agg(
        *(F.max_by(name, _VERSION_COLUMN).alias(name) for name in layout.replaced),
        *(F.min_by(name, _VERSION_COLUMN).alias(name) for name in layout.insert_only),
    )
