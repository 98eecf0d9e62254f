"""SQL dialects that generate CREATE TABLE and upsert statements for each supported database."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from tagtide.schemas import DOUBLE, INT, LONG, TEXT, TIME
from tagtide.tables.layouts import Layout

_NUMERIC_SQL_TYPES = {INT: "INTEGER", LONG: "BIGINT", DOUBLE: "DOUBLE"}


class Dialect(Protocol):
    """Database-specific driver settings and SQL generation."""

    connector_class: str
    connector_options: Mapping[str, str]
    # Maximum lengths, in characters, guaranteed to fit in key and non-key columns respectively.
    longest_key: int
    longest_text: int

    def quote(self, column: str) -> str:
        """Quote a column name as a SQL identifier."""

    def create_table(self, table: str, layout: Layout) -> str:
        """Return the CREATE TABLE statement, with a primary key that compares strings exactly."""

    def upsert(self, table: str, staging_table: str, layout: Layout) -> list[str]:
        """Return statements to upsert `staging_table`, which may hold duplicates from task retries."""


class MySql:
    """MySQL 8. The binary NO PAD collation is sensitive to case, accents and trailing spaces."""

    connector_class = "com.mysql.cj.jdbc.Driver"
    # Without these, the driver sends batches row by row and buffers entire result sets in memory.
    connector_options = {"rewriteBatchedStatements": "true", "useCursorFetch": "true"}
    _TYPES = _NUMERIC_SQL_TYPES | {TEXT: "TEXT", TIME: "DATETIME(6)"}
    # Leave room for two timestamps within the InnoDB key size limit.
    longest_key, longest_text = 760, 16_383
    _KEY_TYPES = _TYPES | {TEXT: f"VARCHAR({longest_key})"}

    def quote(self, column: str) -> str:
        return f"`{column}`"

    def create_table(self, table: str, layout: Layout) -> str:
        column_definitions = _comma_join(
            (
                f"`{field.name}` {self._KEY_TYPES[field.dataType]} NOT NULL"
                if field.name in layout.key
                else f"`{field.name}` {self._TYPES[field.dataType]}"
            )
            for field in layout.schema
        )
        key = _comma_join(map(self.quote, layout.key))
        return (
            f"CREATE TABLE {table} ({column_definitions}, PRIMARY KEY ({key}))"
            " CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
        )

    def upsert(self, table: str, staging_table: str, layout: Layout) -> list[str]:
        columns = _comma_join(map(self.quote, layout.schema.names))
        updates = _comma_join(f"`{name}` = s.`{name}`" for name in layout.replaced)
        return [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} AS s"
            f" ON DUPLICATE KEY UPDATE {updates}"
        ]


class Derby:
    """Embedded Apache Derby, which ships with Spark.

    Derby ignores trailing spaces in comparisons, so the key includes each string key's length.
    """

    connector_class = "org.apache.derby.jdbc.EmbeddedDriver"
    connector_options = {}
    longest_key, longest_text = 2000, 16_336
    _TYPES = _NUMERIC_SQL_TYPES | {TEXT: "VARCHAR(32672)", TIME: "TIMESTAMP"}

    def quote(self, column: str) -> str:
        return f'"{column}"'

    def create_table(self, table: str, layout: Layout) -> str:
        key = _comma_join(map(self.quote, self._key(layout)))
        return (
            f"CREATE TABLE {table} ({self._definitions(layout)}, PRIMARY KEY ({key}))"
        )

    def upsert(self, table: str, staging_table: str, layout: Layout) -> list[str]:
        # A MERGE source must be a base table without duplicate keys, hence the intermediate table.
        deduped_table = f"{staging_table}_unique"
        length_columns = self._lengths(layout)
        select_exprs = [
            f'CAST("{f.name}" AS {self._TYPES[f.dataType]})' for f in layout.schema
        ]
        select_exprs += [f'LENGTH("{name}")' for name in length_columns.values()]
        merge_condition = " AND ".join(
            f't."{name}" = s."{name}"' for name in self._key(layout)
        )
        updates = _comma_join(f'"{name}" = s."{name}"' for name in layout.replaced)
        inserts = _comma_join(
            f's."{name}"' for name in [*layout.schema.names, *length_columns]
        )
        return [
            f"CREATE TABLE {deduped_table} ({self._definitions(layout)})",
            f"INSERT INTO {deduped_table} SELECT DISTINCT {_comma_join(select_exprs)} FROM {staging_table}",
            f"MERGE INTO {table} t USING {deduped_table} s ON {merge_condition}"
            f" WHEN MATCHED THEN UPDATE SET {updates}"
            f" WHEN NOT MATCHED THEN INSERT VALUES ({inserts})",
            f"DROP TABLE {deduped_table}",
        ]

    def _lengths(self, layout: Layout) -> dict[str, str]:
        string_keys = [
            name for name in layout.key if layout.schema[name].dataType == TEXT
        ]
        return {f"{name}_length": name for name in string_keys}

    def _key(self, layout: Layout) -> list[str]:
        return [*layout.key, *self._lengths(layout)]

    def _definitions(self, layout: Layout) -> str:
        sql_types = {field.name: self._TYPES[field.dataType] for field in layout.schema}
        sql_types |= dict.fromkeys(self._lengths(layout), "INTEGER")
        key = self._key(layout)
        return _comma_join(
            f'"{name}" {sql_type}{" NOT NULL" if name in key else ""}'
            for name, sql_type in sql_types.items()
        )


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for prefix, dialect_cls in {"jdbc:mysql:": MySql, "jdbc:derby:": Derby}.items():
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError("only jdbc:mysql: and jdbc:derby: URLs are supported")


def _comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)
