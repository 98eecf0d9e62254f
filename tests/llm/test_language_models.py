"""Test the unigram baseline against its formula, and the context mixing model's invariants."""

import bz2
import math
import pickle
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from tagtide.llm import arrays, context_mixing, context_tables, queries, unigrams
from tagtide.llm.context_mixing import ContextMixingModel, score_texts
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    return ContextMixingModel.fit(
        make_df_with_conflicting_columns(
            spark, [(n, generate_text(rng, 100)) for n in range(400)]
        )
    )


@pytest.fixture
def many_blocks(monkeypatch):
    """Simulate a corpus with many blocks per core."""
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 2**11)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


def exact_unigram_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    for tokens in ([*split_words(text), None] for text in texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(counts[token] > 0 for token in tokens), total, score


@pytest.mark.parametrize("frequent_words", [0, 50, unigrams.FREQUENT_WORDS])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", frequent_words)
    rows = make_edge_case_documents()
    expected = exact_unigram_scores(
        [row[1] for row in rows], [row[1] for row in rows[::2]]
    )
    scored_df = unigrams.unigram_scores(
        make_df_with_conflicting_columns(spark, rows),
        make_df_with_conflicting_columns(spark, rows[::2]),
    )
    metrics_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "word"
    )
    assert_rows(
        metrics_df, [(row[0], *metrics, "mine") for row, metrics in zip(rows, expected)]
    )


@pytest.mark.parametrize("beginning", [b"", b"kari", b"selo tomu " * 40 + b"x"])
def test_next_byte_probabilities_sum_to_one(model, monkeypatch, beginning):
    def compute_probability(prefix):
        # Use the last byte as the end-of-text marker so that only the prefix itself is scored.
        monkeypatch.setattr(context_mixing, "_END_OF_TEXT", prefix[-1])
        return 2 ** -model.bits(pa.array([prefix[:-1].decode()]))[0].as_py()

    total = sum(compute_probability(beginning + bytes([byte])) for byte in range(256))
    assert total / (
        compute_probability(beginning) if beginning else 1
    ) == pytest.approx(1, abs=1e-3)


def test_loss_is_near_entropy_in_domain_and_much_higher_out_of_domain(model):
    in_domain = generate_text(Random(2), 2000)
    out_of_domain = generate_text(Random(2), 2000, "bb")
    entropy = 2000 * (2 + 2.5 * 3)
    bits = model.bits(
        pa.array([in_domain, in_domain.upper(), out_of_domain])
    ).to_pylist()
    assert 0.98 * entropy < bits[0] < 1.08 * entropy
    assert bits[1] == pytest.approx(bits[0]) and bits[2] > 3 * bits[0]


def test_mixer_trains_on_corpus_of_only_long_texts(spark):
    rng = Random(4)
    rows = [(n, generate_text(rng, 12_000)) for n in range(8)]
    fitted_model = ContextMixingModel.fit(make_df_with_conflicting_columns(spark, rows))
    assert (
        np.ptp(fitted_model.mixer.weights) > 0.1
        and np.ptp(fitted_model.mixer.gains) > 0
    )
    assert fitted_model.bits(pa.array([generate_text(rng, 2000)]))[
        0
    ].as_py() < 1.08 * 2000 * (2 + 2.5 * 3)


def test_weights_adapt_online_during_scoring(model):
    out_of_domain = generate_text(Random(3), 16, "bb").ljust(127)[:127]
    single_bits, repeated_bits = model.bits(
        pa.array([out_of_domain, f"{out_of_domain} " * 100])
    ).to_pylist()
    assert repeated_bits < 0.95 * 100 * single_bits


def test_scores_are_independent_of_row_order_and_partitioning(
    spark, monkeypatch, any_documents
):
    scores = []
    for rows, num_partitions in ((any_documents, 1), (any_documents[::-1], 4)):
        monkeypatch.setattr(context_mixing, "BYTES_PER_TEAM", 300_000 // num_partitions)
        documents_df = make_df_with_conflicting_columns(spark, rows).repartition(
            num_partitions
        )
        model = ContextMixingModel.fit(documents_df, max_slot_bits=14)
        scored_rows = score_texts(documents_df, model).collect()
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            num_bytes = len((row.text or "").encode()) + 1
            assert 0 < row.bits == pytest.approx(row.bits_per_byte * num_bytes)
        scores.append({row.text or "": row.log10_probability for row in scored_rows})
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


@pytest.mark.parametrize("max_slot_bits", [0, 10])
def test_context_mixing_scores_are_independent_of_broadcast_size(spark, max_slot_bits):
    rows = make_edge_case_documents()
    documents_df = make_df_with_conflicting_columns(spark, rows)
    train_df = make_df_with_conflicting_columns(spark, rows[::2])
    texts = pa.array([row[1] for row in rows])
    expected = ContextMixingModel.fit(train_df).bits(texts).to_pylist()
    model = ContextMixingModel.fit(train_df, max_slot_bits)
    assert model.bits(texts).to_pylist() == pytest.approx(expected, rel=1e-6)
    scored_df = score_texts(documents_df, model)
    assert scored_df.columns[: len(documents_df.columns)] == documents_df.columns
    assert_rows(
        scored_df.select("doc_id", "text", "word"), [(*row[:2], "mine") for row in rows]
    )


def test_total_broadcast_size_is_smaller_than_slot_table(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    sizes = []

    def broadcast_spy(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    rng = Random(5)
    documents_df = make_df_with_conflicting_columns(
        spark, [(n, generate_text(rng, 100, "bb")) for n in range(200)]
    )
    model = ContextMixingModel.fit(documents_df, max_slot_bits=10)
    assert score_texts(documents_df, model).filter("bits > 0").count() == 200
    assert (
        model.contexts.stored is not None and sum(sizes) < model.contexts.slots.nbytes
    )


def test_fit_scans_input_once_for_sizing_and_once_for_training(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rng = Random(6)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = spark.createDataFrame(
        [(generate_text(rng, 30),) for _ in range(20)], "text string"
    )
    ContextMixingModel.fit(
        documents_df.coalesce(1).mapInArrow(count_rows, documents_df.schema)
    )
    assert rows_read.value == 2 * 20


def test_rare_context_lookups_are_batched_without_changing_scores(
    spark, monkeypatch, many_blocks
):
    original_lookup = context_tables._answer
    request_count = spark.sparkContext.accumulator(0)
    rng = Random(7)

    def lookup_spy(requests, stored):
        request_count.add(requests["stripe"].to_pylist().count(0))
        return original_lookup(requests, stored)

    def fit_and_score():
        model = ContextMixingModel.fit(documents_df, max_slot_bits=4)
        return score_texts(documents_df, model).select("doc_id", "bits")

    monkeypatch.setattr(context_tables, "_answer", lookup_spy)
    monkeypatch.setattr(context_mixing, "_LEAST_STRIPES", 4)
    rows = [(n, generate_text(rng, 25)) for n in range(300)]
    documents_df = make_df_with_conflicting_columns(spark, rows)
    num_blocks = sum(len(row[1]) for row in rows) // 2**11
    batched_scores = fit_and_score().collect()
    assert 0 < request_count.value < num_blocks / 2
    monkeypatch.setattr(context_mixing, "_BLOCKS_PER_BUNDLE", 1)
    assert_rows(fit_and_score(), batched_scores)


def test_high_entropy_texts_get_smaller_bundles(spark, monkeypatch, many_blocks):
    def count_bundles(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "block long, text string")
        return context_mixing._assign_bundles(df.coalesce(1), 32)[1]

    monkeypatch.setattr(context_mixing, "_EVENTS_PER_BUNDLE", 2**11)
    # Synthetic high-entropy text.
    noise = [Random(n).randbytes(50).hex() for n in range(640)]
    assert (
        count_bundles(["kari " * 20] * 640),
        count_bundles(noise),
        count_bundles([]),
    ) == (2, 32, 32)


def test_rejects_text_with_unrequested_contexts(model):
    packed_counts = context_tables.pack_counts(
        *context_mixing._count_events_chunked(pa.array(["kari selo"]))
    )
    with pytest.raises(RuntimeError, match="changed between two readings"):
        model.mixer.bits(model.contexts.local(), pa.array(["kari tomu"]), packed_counts)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    empty_df = make_df_with_conflicting_columns(spark, [])
    assert ContextMixingModel.fit(empty_df).bits(
        pa.array(["añ", None])
    ).to_pylist() == [32, 8]
    assert unigrams.unigram_scores(empty_df, empty_df).isEmpty()


def test_scores_on_sample_corpus(spark, sample_data):
    table = (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    texts = np.array(table["text"], object)
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in table["doc_id"]]
    )
    rows = sorted(queries.language_model_scores(spark, sample_data).collect())
    assert [row.held_out for row in rows] == held_out.tolist()
    expected = list(exact_unigram_scores(texts, texts[~held_out]))
    assert np.allclose([row[2:6] for row in rows], expected, rtol=1e-9)
    bits = -sum(row.score for row in rows if row.held_out) / math.log10(2)
    assert bits < 0.95 * 8 * len(
        bz2.compress("".join(texts[held_out]).encode().lower())
    )
