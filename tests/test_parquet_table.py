"""Tests for Parquet table upserts, replayed writes and failure handling."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagtide.folders import WriteOnceFolder
from tagtide.schemas import COUNT_ROW, LONG, TEXT, schema_of
from tagtide.tables.layouts import STORED_COUNTS, WINDOW_COUNTS, Layout, WriteId
from tagtide.tables.parquet import ParquetTable
from tests.building import START, at, make_df
from tests.comparing import assert_rows

SCHEMA = schema_of(name=TEXT, amount=LONG, origin=TEXT)
UPSERT_LAYOUT = Layout(SCHEMA, key=("name",), insert_only=("origin",))
ADDITIVE_LAYOUT = Layout(
    SCHEMA,
    key=("name",),
    merge=lambda df: df.groupBy("name").agg(
        F.sum("amount").alias("amount"), F.min("origin").alias("origin")
    ),
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_read_raises_before_create_and_is_empty_after(work):
    table = work.table("t", UPSERT_LAYOUT)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create()
    assert table.read().schema == SCHEMA
    assert_rows(table.read(), [])


def test_upsert_overwrites_with_null_and_preserves_insert_only_columns(work, rows):
    table = work.table("t", UPSERT_LAYOUT)
    table.upsert(rows(("a", 1, None), ("a ", 2, "first"), (None, 3, "first")))
    table.upsert(rows(("a", None, "second"), ("b", 4, "second"), (None, 5, "second")))
    expected = [
        ("a", None, None),
        ("a ", 2, "first"),
        ("b", 4, "second"),
        (None, 5, "first"),
    ]
    assert_rows(table.read(), expected)


def test_upsert_is_idempotent_per_write_id(work, rows):
    table = work.table("t", ADDITIVE_LAYOUT)
    for write_id in [("one", 0), ("one", 0), ("one", 1), ("two", 0), ("one", 1)]:
        table.upsert(rows(("a", 1, "x")), WriteId(*write_id))
    assert_rows(table.read(), [("a", 3, "x")])


@pytest.mark.parametrize("write", [ParquetTable.upsert, ParquetTable.replace])
def test_failed_write_is_atomic_and_retryable(work, rows, write):
    table = work.table("t", UPSERT_LAYOUT)
    table.upsert(rows(("a", 1, "x")))
    updates = rows(("a", 2, "x"), ("b", 3, "x"))
    failing_col = F.when(F.col("name") == "b", F.raise_error("lost")).otherwise(
        F.col("amount")
    )
    with pytest.raises(PySparkException):
        write(
            table,
            updates.repartition(2).withColumn("amount", failing_col),
            WriteId("job", 0),
        )
    assert_rows(table.read(), [("a", 1, "x")])
    write(table, updates, WriteId("job", 0))
    assert_rows(table.read(), updates.collect())


def test_reader_keeps_snapshot_when_table_is_replaced(work, rows):
    table = work.table("t", UPSERT_LAYOUT)
    table.upsert(rows(("a", 1, "x")))
    snapshot = table.read()
    table.replace(rows(("b", 2, "y")))
    assert_rows(snapshot, [("a", 1, "x")])
    assert_rows(table.read(), [("b", 2, "y")])


@pytest.mark.parametrize(
    ("layout", "amount"), [(UPSERT_LAYOUT, 10), (ADDITIVE_LAYOUT, 55)]
)
def test_auto_compaction_preserves_rows(spark, work, rows, layout, amount):
    table = ParquetTable(spark, work.path("t"), layout, merge_every=3)
    for i in range(11):
        table.upsert(rows(("shared", i, f"{i:02}"), (f"own{i}", i, None)))
    unique_key_rows = [(f"own{i}", i, None) for i in range(11)]
    assert_rows(table.read(), [("shared", amount, "00"), *unique_key_rows])
    assert len(table.current_parts()) == 3


def test_compaction_preserves_rows_and_write_ids_and_reports_obsolete_parts(work, rows):
    table = work.table("t", ADDITIVE_LAYOUT)
    for batch_id in range(3):
        table.upsert(rows(("a", 1, "x")), WriteId("job", batch_id))
    original_parts = table.current_parts()
    assert table.obsolete_parts() == []
    table.compact()
    table.upsert(rows(("a", 1, "x")), WriteId("job", 2))
    Path(table.path, "part-000000000005-being-written").mkdir()
    assert_rows(table.read(), [("a", 3, "x")])
    assert table.obsolete_parts() == original_parts


def test_read_shuffles_only_dates_that_overlap_across_parts(spark, work, capsys):
    table = work.table("t", STORED_COUNTS)
    history = [
        (at(1440 * day), f"tag{n}", 1, None, None)
        for day in range(10)
        for n in range(50)
    ]
    updates = [(START, "tag0", 2, None, None), (at(-1440), "new", 3, None, None)]
    for rows in (history, updates):
        table.upsert(make_df(spark, rows, COUNT_ROW))
    merged = table.read()
    assert_rows(merged, history[1:] + updates)
    merged.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out
    )
    assert shuffle_row_counts in (["50"], ["51"])


def test_zero_count_deletes_row_across_compacted_parts(spark, work):
    table = ParquetTable(spark, work.path("t"), WINDOW_COUNTS, merge_every=2)
    table.replace(
        make_df(
            spark, [(START, hashtag, 5, START, None) for hashtag in "ab"], COUNT_ROW
        )
    )
    for hashtag, count in [("a", 0), ("b", 0), ("b", 1)]:
        table.upsert(make_df(spark, [(START, hashtag, count, START, None)], COUNT_ROW))
    assert_rows(table.read(), [(START, "b", 1, START, None)])


def test_read_rejects_layout_with_different_key(work, rows):
    work.table("t", UPSERT_LAYOUT).upsert(rows(("a", 1, "x")))
    with pytest.raises(ValueError, match="keyed by"):
        work.table("t", Layout(SCHEMA, key=("origin",))).read()


def test_write_once_folder_tracks_last_number_and_rejects_overwrites(spark, work):
    folder = WriteOnceFolder(spark, work.path("documents"))
    for number in range(1, 12):
        assert folder.last_number("{}.json") == number - 1
        folder.write_json(f"{number}.json", {"text": "naïve", "number": number})
    with pytest.raises(FileExistsError):
        folder.write_json("3.json", {})
    assert folder.read_json("3.json") == {"text": "naïve", "number": 3}
