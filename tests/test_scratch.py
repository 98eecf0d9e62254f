"""Tests for materialized intermediate results: storage location and size-based join strategy."""

import pytest
from pyspark.sql import functions as F

from tagtide import scratch
from tagtide.graph.edges import assign_group_ids
from tagtide.session import run_concurrently
from tests.building import make_df


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_size_counts_uncompressed_string_bytes(spark):
    df = make_df(
        spark, [("x" * 10**6, ["é" * 10**6]), (None, None)], "a string, b array<string>"
    )
    materialized = scratch.materialize_with_metrics(df, longest=F.max(F.length("a")))
    assert (materialized.count, materialized.measures) == (2, {"longest": 10**6})
    assert 3 * 10**6 < materialized.size < 3 * 10**6 + 100


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1600, True), (1599, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(1000).join(scratch.prepare_lookup(spark.range(100)), "id")
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(spark, as_if_large):
    nodes_df = spark.range(0, 30_000, 1, 8).selectExpr("sha1(string(id)) node", "id")
    labels = scratch.materialize_with_metrics(
        nodes_df.selectExpr("node", "if(id % 3 = 0, 0, id) label")
    )
    assert "skew=true" in get_final_plan(assign_group_ids(labels))


def test_concurrent_actions_inherit_local_properties_and_all_finish_when_one_fails(
    spark,
):
    sc, observed_owners = spark.sparkContext, []
    sc.setLocalProperty("tagtide.owner", "test")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: observed_owners.append(sc.getLocalProperty("tagtide.owner")),
        )
    assert observed_owners == ["test"]
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
