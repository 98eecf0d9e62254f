"""Tests for nearest-neighbour search against brute-force results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tagtide.llm import queries
from tagtide.llm.permutation_index import PermutationIndex, Pivots
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    make_df_with_conflicting_columns,
    make_invalid_embeddings,
)


def recall(result_df, vectors, query_stride):
    """Check ranks and distances and return recall@10, assuming each vector's ID is its index."""
    rows, hits = sorted(result_df.collect()), []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row.query_id == query_id))
        assert ranks == tuple(range(1, 11)) and scores == tuple(sorted(scores))
        assert np.allclose(scores, distances[list(ids)], rtol=1e-12, atol=0)
        hits += np.isin(np.argsort(distances, kind="stable")[:10], ids).tolist()
    return np.mean(hits)


def test_inverted_index_computes_footrule_distance():
    pivot_points, vectors = np.random.default_rng(1).normal(size=(2, 12, 3))
    pivots = Pivots(pivot_points, prefix=5)
    columns = {
        "vec_id": range(12),
        "embedding": vectors.tolist(),
        "home": [0] * 12,
        "shard": [0] * 12,
    }
    postings = pivots.post(pa.table(columns))
    shard = {name: postings[name][0].values for name in postings.column_names[1:]}
    pivot_ranks = np.minimum(
        np.linalg.norm(vectors[:, None] - pivot_points, axis=2).argsort().argsort(), 5
    )
    expected = np.abs(pivot_ranks[:, None] - pivot_ranks).sum(axis=2)
    assert (2 * pivots.footrules(pivots.order(vectors), shard) == expected).all()


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    rng = np.random.default_rng(2)
    centres = 3 * rng.normal(size=(40, 16))
    vectors = (rng.choice(centres, 3000) + rng.normal(size=(3000, 16))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_df_with_conflicting_columns(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    index = PermutationIndex.build(embeddings_df, pivots=256, prefix=32, shard_rows=300)
    search_params = index.calibrate()
    assert (
        search_params.probes < 25
        and search_params.candidates < 75
        and search_params.recall >= 0.98
    )
    result_df = index.search(embeddings_df.filter("vec_id % 10 = 0"), 10, search_params)
    assert recall(result_df, vectors.astype(float), 10) >= 0.95


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (9, [1.0, 0.0]),
        (2, [1.0, -3.0]),
    ]
    embeddings_df = make_df_with_conflicting_columns(
        spark, rows + make_invalid_embeddings(100, 2), EMBEDDING_SCHEMA
    )
    index = PermutationIndex.build(embeddings_df)
    result_df = index.search(
        embeddings_df.filter("vec_id NOT IN (4, 9)"), 10, index.calibrate()
    )
    expected = [(0, 1, 9, 0.0), (0, 2, 2, 3.0), (0, 3, 2, 3.0), (0, 4, 4, 3.0)]
    expected += [(102, 1, 109, 0.0), (109, 1, 102, 0.0)]
    assert_rows(result_df, expected + [(2, 1, 0, 3.0), (2, 2, 9, 3.0), (2, 3, 4, 6.0)])


def test_search_matches_vectors_of_the_same_dimension(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 3.0])]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [1.0, 3.0, 4.0])]
    embeddings_df = make_df_with_conflicting_columns(spark, rows, EMBEDDING_SCHEMA)
    index = PermutationIndex.build(embeddings_df)
    expected = [
        (0, 1, 1, 1.0),
        (1, 1, 0, 1.0),
        (2, 1, 1, 2.0),
        (3, 1, 4, 5.0),
        (4, 1, 3, 5.0),
    ]
    assert_rows(index.search(embeddings_df, 1, index.calibrate(1)), expected)


def test_empty_index_returns_no_results(spark):
    embeddings_df = make_df_with_conflicting_columns(spark, [], EMBEDDING_SCHEMA)
    index = PermutationIndex.build(embeddings_df)
    assert index.search(embeddings_df, 10, index.calibrate()).isEmpty()


def test_recall_on_sample_embeddings(spark, sample_data):
    table = pq.read_table(f"{sample_data}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert recall(queries.nearest_neighbours(spark, sample_data), vectors, 100) >= 0.9
