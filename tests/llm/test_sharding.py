"""Tests for jump consistent hashing against a reference implementation and its guarantees."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tagtide.llm import queries, sharding
from tests.comparing import assert_rows
from tests.llm.corpora import make_df_with_conflicting_columns, make_edge_case_documents


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(doc_id, num_shards):
    if doc_id is None:
        return reference_jump_hash(42, num_shards)
    key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed=42)
    return reference_jump_hash(key, num_shards)


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(1).integers(2**64, size=500, dtype=np.uint64)
    expected = [reference_jump_hash(key, shards) for key in keys.tolist()]
    assert sharding.jump_hash(keys, shards).tolist() == expected


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(2).integers(2**64, size=170_000, dtype=np.uint64)
    before = sharding.jump_hash(keys, 16)
    after = sharding.jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.allclose(np.bincount(after), 10_000, rtol=0.04)


def test_slots_are_contiguous_and_ordered_by_key(spark, any_documents, any_plan):
    expected, shard_sizes = [], defaultdict(int)
    for doc_id in sorted(
        (row[0] for row in any_documents), key=lambda n: (n is not None, n)
    ):
        shard = expected_shard(doc_id, 3)
        expected.append((doc_id, shard, shard_sizes[shard], "mine"))
        shard_sizes[shard] += 1
    sharded_df = sharding.assign_shards(
        make_df_with_conflicting_columns(spark, any_documents), 3
    )
    assert_rows(sharded_df.select("doc_id", "shard", "slot", "position"), expected)


def test_writes_shards_and_finds_rows_to_reshard(spark, work):
    rows = make_edge_case_documents()
    assignments = [
        (row[0], expected_shard(row[0], 3), expected_shard(row[0], 5)) for row in rows
    ]
    sharding.write_shards(make_df_with_conflicting_columns(spark, rows), work.root, 3)
    written_df = spark.read.parquet(work.root)
    assert_rows(written_df.select("doc_id", "shard"), [row[:2] for row in assignments])
    moved_df = sharding.find_rows_to_reshard(written_df, 3, 5).select(
        "doc_id", "shard", "grown_shard"
    )
    assert_rows(moved_df, [row for row in assignments if row[2] >= 3])


def test_sample_corpus_shards_match_reference(spark, sample_data):
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            "key",
            expected_shard(doc_id, 16),
            expected_shard(doc_id, 17),
        )
        for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
        for doc_id, text in [(row["doc_id"], row["text"])]
    ]
    assert_rows(
        queries.document_shards(spark, sample_data).drop("text_crc32", "slot"), expected
    )
