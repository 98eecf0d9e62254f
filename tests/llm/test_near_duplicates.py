"""Tests for text and vector near-duplicate detection against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import arrays, cross_polytope, families, lsh_forest, queries
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    make_invalid_embeddings,
    generate_text,
    compute_component_ids,
    split_words,
)

FOREST = lsh_forest.LSHForestConfig(shingle_words=3, threshold=0.85)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(families, "BLOCK_ROWS", 40)


@pytest.fixture
def journeys(monkeypatch):
    """Record each large family's average replication factor across block comparisons."""
    replication_factors = []
    original_stray_links = families._stray_links

    def record_replication(members_df, comparison):
        shuffled_bytes = dict(
            families._plan_block_comparisons(members_df)
            .groupBy("family")
            .sum("traffic")
            .collect()
        )
        input_bytes = dict(members_df.groupBy("family").sum("bytes").collect())
        replication_factors.extend(
            shuffled_bytes[family] / input_bytes[family] for family in shuffled_bytes
        )
        return original_stray_links(members_df, comparison)

    monkeypatch.setattr(families, "_stray_links", record_replication)
    return replication_factors


def build_expected_groups(ids, metrics, edges):
    rows = zip(ids, metrics, compute_component_ids(ids, edges))
    return [
        (row_id, metric, component_id, row_id == component_id)
        for row_id, metric, component_id in rows
    ]


def exact_text_groups(rows, shingle_size=3, threshold_percent=85):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(row[1]) for row in rows)
    ]
    ids = [row[0] for row in rows]
    valid_indices = [i for i in range(len(rows)) if shingles[i] and ids[i] is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 0.7 < len(shingles[a]) / len(shingles[b]) < 1.5
        if 100 * (overlap := len(shingles[a] & shingles[b]))
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return build_expected_groups(ids, map(len, shingles), edges)


def exact_vector_groups(rows):
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    labels = np.array(labels, float)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return build_expected_groups(
        ids, adjacency.sum(axis=1).tolist(), zip(*np.nonzero(adjacency))
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_edge_case_documents_match_brute_force(spark, any_documents):
    result_df = lsh_forest.near_duplicates(
        make_df_with_conflicting_columns(spark, any_documents), FOREST
    )
    assert_rows(result_df, exact_text_groups(any_documents))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_text("a", 22),
        make_text("a", 19),
        make_text("b", 22),
        make_text("b", 18),
    ]
    texts += ["One  two", "one\ntwo", "two one", "one", "Ä", "ä", "x x x x", "x x x"]
    result_df = lsh_forest.near_duplicates(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))), FOREST
    )
    components = [row.component_id for row in result_df.orderBy("doc_id").collect()]
    assert components == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 10]


@pytest.mark.parametrize(
    "any_plan, cheap", [("small", 0), ("large", 99)], indirect=["any_plan"]
)
def test_large_clusters_revision_chains_and_boilerplate_match_brute_force(
    spark, monkeypatch, small_blocks, any_plan, cheap
):
    monkeypatch.setattr(families, "CHEAP_STRAY_BLOCKS", cheap)
    rng = Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 120)
    revisions = [generate_text(rng, 100)]
    for _ in range(60):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    templated = [f"{boilerplate} {generate_text(rng, 60)}" for _ in range(150)]
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(200)]
    texts += (
        revisions
        + templated
        + [apply_random_edits(rng, text, 4) for text in templated[:30]]
    )
    texts += [generate_text(rng, 30)] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        lsh_forest.near_duplicates(
            make_df_with_conflicting_columns(spark, rows), FOREST
        ),
        exact_text_groups(rows),
    )


def test_long_revision_chain_avoids_all_pairs_block_comparison(
    spark, small_blocks, journeys
):
    # Texts two steps apart match but texts three apart do not, so only the wider gap splits the chain.
    steps = [step for step in range(2000) if step not in (500, 1200, 1201)]
    rows = [
        (step, " ".join(f"w{step + offset}" for offset in range(32))) for step in steps
    ]
    expected = [
        (step, 30, 0 if step < 1200 else 1202, step in (0, 1202)) for step in steps
    ]
    assert_rows(
        lsh_forest.near_duplicates(
            make_df_with_conflicting_columns(spark, rows), FOREST
        ),
        expected,
    )
    assert max(journeys) < 0.5 * len(rows) / families.BLOCK_ROWS


def test_shared_boilerplate_alone_does_not_group_documents(spark):
    rng = Random(6)
    boilerplate = generate_text(rng, 200)
    texts = [
        f"{boilerplate} {' '.join(f'{n}-{i}' for i in range(25))}" for n in range(100)
    ]
    members_df = make_df(
        spark, list(enumerate([*texts, f"{texts[7]} more"])), "id long, content string"
    )
    assert_rows(FOREST.sharing_rare_shingles(members_df), [(100, 7)])


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_edge_case_documents()
    long_text = rows[33][1]
    documents_df = make_df_with_conflicting_columns(
        spark, [*rows, (99, apply_random_edits(Random(4), long_text, 500))]
    )
    deduplicated_df = lsh_forest.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(set(rows))


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    expected = exact_text_groups(list(zip(table["doc_id"], table["text"])))
    assert_rows(queries.near_duplicate_documents(spark, sample_data), expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(
        cross_polytope.hadamard_transform(np.eye(16)), np.array(signs) / 4
    )


@pytest.mark.parametrize("dimension", [20, 100])
def test_vector_groups_and_neighbour_counts_match_brute_force(
    spark, small_blocks, dimension
):
    rng = np.random.default_rng(5)

    def make_cluster(size, stddev):
        return rng.normal(size=dimension) + stddev * rng.normal(size=(size, dimension))

    borderline_pairs = [make_cluster(2, 0.27) for _ in range(200)]
    vectors = np.vstack(
        [
            make_cluster(400, 0.1),
            make_cluster(150, 0.25),
            make_cluster(30, 0),
            *borderline_pairs,
        ]
    )
    vectors *= rng.choice([0.001, 1, 1024], size=(len(vectors), 1))
    labels = rng.choice([0, 0, 0, 0, 1, None], len(vectors))
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels))
    rows += rows[:3] + rows[-3:]
    invalid_rows = make_invalid_embeddings(5000, dimension)
    low_dim_rows = [row for row in invalid_rows if len(row[1] or []) == dimension - 1]
    paired_vectors = np.repeat(rng.normal(size=(60, 300)), 2, axis=0)
    paired_vectors += 0.27 * rng.normal(size=paired_vectors.shape)
    high_dim_rows = [
        (6000 + i, vector, 0) for i, vector in enumerate(paired_vectors.tolist())
    ]
    embeddings_df = make_df_with_conflicting_columns(
        spark, rows + invalid_rows + high_dim_rows, EMBEDDING_SCHEMA
    )
    expected = [
        row
        for same_dim_rows in (rows, low_dim_rows, high_dim_rows)
        for row in exact_vector_groups(same_dim_rows)
    ]
    expected += [
        (row[0], 0, row[0], True) for row in invalid_rows if row not in low_dim_rows
    ]
    assert_rows(
        cross_polytope.find_near_duplicate_vectors(embeddings_df, within="label"),
        expected,
    )


def test_drifting_family_is_compared_by_bucket_and_dense_family_in_full(
    spark, small_blocks, journeys
):
    rng = np.random.default_rng(7)
    random_walk = [rng.normal(size=64)]
    for step in rng.normal(size=(2500, 64)):
        random_walk.append(0.98 * random_walk[-1] + 0.2 * step)
    near_duplicates = random_walk[1000] + 0.05 * rng.normal(size=(60, 64))
    dense_cluster = rng.normal(size=64) + 0.33 * rng.normal(size=(400, 64))
    vectors = np.vstack(
        [dense_cluster, random_walk, random_walk[:20], near_duplicates]
    ).tolist()
    rows = [
        (i, vector, int(i < len(dense_cluster))) for i, vector in enumerate(vectors)
    ]
    result_df = cross_polytope.find_near_duplicate_vectors(
        make_df_with_conflicting_columns(spark, rows, EMBEDDING_SCHEMA), within="label"
    )
    assert_rows(result_df, exact_vector_groups(rows))
    assert min(journeys) <= 2 * len(dense_cluster) / families.BLOCK_ROWS
    assert max(journeys) < len(random_walk) / families.BLOCK_ROWS


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-9, 9), max_size=3), min_size=1), st.integers(1, 20)
)
def test_overlap_matrix_matches_set_intersection(lists, repeats):
    lists = lists * repeats
    expected = [[bool(set(left) & set(right)) for right in lists] for left in lists]
    assert (
        arrays.overlap_matrix(pa.array(lists, pa.list_(pa.int64()))).tolist()
        == expected
    )


def test_empty_input_returns_no_vector_groups(spark):
    assert cross_polytope.find_near_duplicate_vectors(
        make_df_with_conflicting_columns(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


def test_larger_inputs_use_more_hashes_and_hash_tables():
    small_lsh, large_lsh = (
        cross_polytope.CrossPolytopeLSH.tuned(64, n, 0.93, 1e-4, 3)
        for n in (10**3, 10**8)
    )
    assert small_lsh.hashes < large_lsh.hashes and small_lsh.tables < large_lsh.tables
