"""Tests for JDBC tables, using an in-memory database embedded in the test JVM."""

import pytest
from py4j.protocol import Py4JJavaError

from tagtide.schemas import COUNT_ROW, SUMMARY_ROW
from tagtide.tables.dialects import get_dialect
from tagtide.tables.jdbc import Database, JdbcTable, embedded_database
from tagtide.tables.layouts import STORED_COUNTS, WINDOW_COUNTS, WINDOW_SUMMARIES
from tests.awkward import BALLOON, HASHTAGS
from tests.building import START, at, make_df
from tests.comparing import assert_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture
def counts(database):
    table = JdbcTable(database, "hashtag_counts", STORED_COUNTS)
    table.create()
    return table


def test_upsert_is_idempotent_and_keeps_spelling_variants_distinct(spark, counts):
    spellings = [*HASHTAGS, " ", "it's", BALLOON * 255]
    rows = [
        (at(0.001), hashtag, i, None, at(15)) for i, hashtag in enumerate(spellings)
    ]
    for _ in range(2):
        counts.create()
        counts.upsert(make_df(spark, rows, COUNT_ROW))
        assert_rows(counts.read(), rows)


def test_upsert_updates_count_and_preserves_window(spark, counts):
    initial = [(START, "a", 1, None, at(15)), (START, "b", None, None, None)]
    updates = [(START, "a", None, START, START), (START, "b", 2, START, START)]
    for rows in (initial, updates):
        counts.upsert(make_df(spark, rows, COUNT_ROW))
    assert_rows(
        counts.read(), [(START, "a", None, None, at(15)), (START, "b", 2, None, None)]
    )


def test_upsert_overwrites_string_with_padded_value_and_null(spark, database):
    summaries = JdbcTable(database, "window_summary", WINDOW_SUMMARIES)
    summaries.create()
    for hashtag in ("a", "a ", None):
        summaries.upsert(make_df(spark, [(START, at(15), 1, 1, hashtag)], SUMMARY_ROW))
        assert summaries.read().first().most_popular_hashtag == hashtag


def test_upsert_deduplicates_rows_staged_by_task_retry(spark, counts):
    row = (START, "a", 1, START, at(15))
    counts.upsert(make_df(spark, [row, row], COUNT_ROW))
    assert_rows(counts.read(), [row])


def test_failed_upsert_is_atomic_and_drops_staging_table(spark, database, counts):
    rows = [(START, "a", 1, START, at(15)), (START, None, 1, START, at(15))]
    with pytest.raises(Py4JJavaError):
        counts.upsert(make_df(spark, rows, COUNT_ROW))
    assert_rows(counts.read(), [])
    tables = spark.read.jdbc(database.url, "sys.systables").filter("tabletype = 'T'")
    assert_rows(tables.select("tablename"), [("HASHTAG_COUNTS",)])


def test_create_rejects_existing_table_with_different_primary_key(database, counts):
    with pytest.raises(ValueError, match="keyed by"):
        JdbcTable(database, counts.name, WINDOW_COUNTS).create()


def test_partitioned_read_returns_each_row_once(spark, counts):
    timestamps = [at(-30_000_000), *(at(i / 7) for i in range(200))]
    rows = [
        (timestamp, hashtag, 1, None, None)
        for timestamp in timestamps
        for hashtag in "ab"
    ]
    counts.upsert(make_df(spark, rows, COUNT_ROW))
    assert_rows(counts.read(), rows)


def test_mysql_uses_binary_collation_and_updates_only_count():
    mysql = get_dialect("jdbc:mysql://db.example/trends")
    create_sql = mysql.create_table("hashtag_counts", STORED_COUNTS)
    assert "PRIMARY KEY (`timestamp`, `hashtag`)" in create_sql
    assert create_sql.endswith("COLLATE utf8mb4_0900_bin")
    (upsert_sql,) = mysql.upsert("hashtag_counts", "staged", STORED_COUNTS)
    assert upsert_sql.endswith(
        "FROM staged AS s ON DUPLICATE KEY UPDATE `count` = s.`count`"
    )


def test_password_is_in_spark_options_but_not_in_repr(spark):
    # These are dummy credentials.
    database = Database(
        spark, "jdbc:mysql://db.example/trends", "reader", "made-up-secret"
    )
    assert database.spark_options()["password"] == "made-up-secret"
    assert "made-up-secret" not in repr(
        JdbcTable(database, "hashtag_counts", STORED_COUNTS)
    )


def test_rejects_unsupported_databases_and_invalid_table_names(spark):
    with pytest.raises(ValueError, match="supported"):
        get_dialect("jdbc:sqlite:trends")
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTable(Database(spark, "jdbc:derby:unused"), "two words", STORED_COUNTS)


def test_oversized_strings_are_quarantined_without_failing_upsert(
    spark, work, database
):
    oversized_tag = "x" * 40_000
    counts = JdbcTable(database, "counts", WINDOW_COUNTS, work.path("counts"))
    summaries = JdbcTable(
        database, "summaries", WINDOW_SUMMARIES, work.path("summaries")
    )
    count_rows = [
        (START, "a", 1, START, at(15)),
        (START, oversized_tag, 2, START, at(15)),
    ]
    for table, rows in [
        (counts, count_rows),
        (summaries, [(START, at(15), 3, 2, oversized_tag)]),
    ]:
        table.create()
        table.upsert(make_df(spark, rows, table.layout.schema))
        assert_rows(spark.read.parquet(table.set_aside), rows[-1:])
    assert_rows(counts.read(), count_rows[:1])
    assert_rows(summaries.read(), [(START, at(15), 3, 2, None)])
