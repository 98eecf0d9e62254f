"""Keyed tables in a relational database.

Spark's JDBC writer cannot upsert. The executors therefore load a staging table in parallel,
and the database merges it into the target table in a single transaction.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import epoch_microseconds
from tagtide.schemas import TEXT, TIME
from tagtide.scratch import materialize, new_work_dir
from tagtide.session import is_single_process
from tagtide.tables.dialects import Dialect, get_dialect
from tagtide.tables.layouts import Layout, WriteId

_DERBY_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """Connection settings for a database, including Spark's limit on concurrent connections."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect of this database."""
        return get_dialect(self.url)

    def spark_options(self) -> dict[str, str]:
        """Return the properties for Spark's JDBC reader and writer."""
        return {
            "driver": self.dialect.connector_class,
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.dialect.connector_options,
            **self._credentials(),
        }

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def has_rows(self, table: str) -> bool:
        """Return whether the table contains any rows."""
        with self._transaction() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            return statement.executeQuery(f"SELECT 1 FROM {table}").next()

    def has_table(self, name: str) -> bool:
        """Return whether a table with this name exists (case-insensitive)."""
        return self.primary_key(name) is not None

    def primary_key(self, name: str) -> set[str] | None:
        """Return the table's primary key columns, or None if the table does not exist."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            namespace = _get_current_schema(connection)
            for table in _iter_column_strings(
                metadata.getTables(*namespace, "%", None), "TABLE_NAME"
            ):
                if table.lower() == name.lower():
                    return set(
                        _iter_column_strings(
                            metadata.getPrimaryKeys(*namespace, table), "COLUMN_NAME"
                        )
                    )
            return None

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        connection = getattr(jvm, self.dialect.connector_class)().connect(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _get_current_schema(connection: Any) -> tuple[str | None, str | None]:
    return connection.getCatalog(), connection.getSchema()


def _iter_column_strings(result_set: Any, column: str) -> Iterator[str]:
    while result_set.next():
        yield result_set.getString(column)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory database, dropped on exit, for trying jobs without a server.

    It runs inside the driver JVM, so tasks can reach it only in local mode.
    """
    if not is_single_process(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; connect to a server"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tagtide_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            # Derby raises an exception even when the drop succeeds.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise


@dataclass(frozen=True)
class JdbcTable:
    """A database table whose primary key starts with a timestamp column.

    set_aside: the Parquet quarantine directory for rows with a string too long for the database;
        defaults to a new directory under the cluster's shared directory.
    """

    database: Database
    name: str
    layout: Layout
    set_aside: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a plain table name")
        if self.layout.merge or self.layout.schema[self.layout.key[0]].dataType != TIME:
            raise ValueError(
                "database tables replace rows by a key that starts with a time"
            )

    def create(self) -> None:
        """Create an empty table if it does not exist.

        An existing table with a different key is rejected, as upserts would match the wrong rows.
        """
        key = self.database.primary_key(self.name)
        if key is None:
            self.database.execute(
                self.database.dialect.create_table(self.name, self.layout)
            )
        elif key.intersection(self.layout.schema.names) != set(self.layout.key):
            raise ValueError(
                f"{self.name} is keyed by {sorted(key)}, not by {self.layout.key}"
            )

    def read(self) -> DataFrame:
        """Read the current rows once, in parallel, partitioned by primary key range.

        The result is materialized, so reusing it puts no further load on the database.
        """
        return materialize(
            self.layout.conform(self._query(self.name, self._key_ranges()))
        )

    def read_for_reuse(self) -> DataFrame:
        """Delegate to `read`, which already materializes its result."""
        return self.read()

    def read_windows(self, window_starts: Sequence[str]) -> DataFrame:
        """Read the rows of the given windows using primary key lookups in the database."""
        column = self.database.dialect.quote("window_start")
        num_partitions = min(self.database.max_connections, len(window_starts))
        chunks = (window_starts[i::num_partitions] for i in range(num_partitions))
        predicates = [
            f"{column} IN ({', '.join(map(repr, chunk))})" for chunk in chunks
        ]
        return self.layout.conform(self._query(self.name, predicates))

    def is_blank(self) -> bool:
        """Return whether the table is empty."""
        return not self.database.has_rows(self.name)

    def upsert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert `df` (at most one row per key). This is idempotent, so `write_id` is not needed.

        A row with an oversized string is quarantined. It is skipped if that string is part of its
        key, and is otherwise written with the string replaced by null.
        """
        database, layout = self.database, self.layout
        staging_table = f"staging_{uuid.uuid4().hex}"
        statements = database.dialect.upsert(self.name, staging_table, layout)
        if layout.deleted_at_zero:
            time_column, value_column = map(
                database.dialect.quote, (layout.key[0], layout.deleted_at_zero)
            )
            time_filter = f"{time_column} IN (SELECT {time_column} FROM {staging_table} WHERE {value_column} = 0)"
            statements.append(
                f"DELETE FROM {self.name} WHERE {value_column} = 0 AND {time_filter}"
            )
        try:
            valid_df = self._storable(layout.conform(df))
            valid_df.write.jdbc(
                database.url, staging_table, properties=database.spark_options()
            )
            database.execute(*statements)
        finally:
            if database.has_table(staging_table):
                database.execute(f"DROP TABLE {staging_table}")

    def _storable(self, df: DataFrame) -> DataFrame:
        dialect = self.database.dialect
        valid_df = df
        any_too_long = F.lit(False)
        for name in (
            field.name for field in self.layout.schema if field.dataType == TEXT
        ):
            is_key = name in self.layout.key
            too_long = F.length(name) > (
                dialect.longest_key if is_key else dialect.longest_text
            )
            any_too_long |= too_long
            if is_key:
                valid_df = valid_df.filter(~too_long.eqNullSafe(True))
            else:
                valid_df = valid_df.withColumn(name, F.when(~too_long, F.col(name)))
        if not df.filter(any_too_long).isEmpty():
            quarantine_dir = self.set_aside or new_work_dir(
                df.sparkSession, "set-aside"
            )
            df.filter(any_too_long).write.mode("append").parquet(quarantine_dir)
        return valid_df

    def _query(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        database = self.database
        return database.spark.read.jdbc(
            database.url,
            relation,
            predicates=predicates,
            properties=database.spark_options(),
        )

    def _key_ranges(self) -> list[str] | None:
        """Return balanced partition predicates from an hourly histogram, robust to time outliers."""
        quote = self.database.dialect.quote
        time_column = quote(self.layout.key[0])
        histogram = self._query(
            f"(SELECT MAX({time_column}) AS {quote('time')}, COUNT(*) AS {quote('size')}"
            f" FROM {self.name} GROUP BY CAST({time_column} AS DATE), HOUR({time_column})) histogram"
        )
        num_partitions = self.database.max_connections
        fractions = [i / num_partitions for i in range(1, num_partitions + 1)]
        quantiles = F.percentile(
            epoch_microseconds(F.col("time")), fractions, F.col("size")
        )
        split_points = sorted(set(histogram.agg(quantiles).first()[0] or []))[:-1]
        bounds = [
            f"'{datetime(1970, 1, 1) + timedelta(microseconds=micros)}'"
            for micros in split_points
        ]
        if not bounds:
            return None
        inner_ranges = [
            f"{time_column} > {low} AND {time_column} <= {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{time_column} IS NULL OR {time_column} <= {bounds[0]}",
            *inner_ranges,
            f"{time_column} > {bounds[-1]}",
        ]
