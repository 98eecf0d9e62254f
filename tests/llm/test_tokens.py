"""Tests for encoding, sequence packing and token files against full-text tokenization."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tagtide.llm import packing, queries, tokenization
from tagtide.llm.configurations import pack_histogram
from tagtide.llm.token_files import TokenFileLayout, TokenFiles
from tagtide.llm.tokenization import Vocabulary
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_text,
)

FRAGMENTS = [*" \n\t\r.,!'-1aBé×İΣ日😀\u0301\u00a0\u2003\u3000\x1c\x85"]
FRAGMENTS += [" the", "'s", "<|endoftext|>"]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@cache
def vocabulary_of(name, end_id=2):
    return Vocabulary.load(f"{name}.json", end_id)


@cache
def tokenizer_of(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def reference_token_ids(vocabulary, text):
    ids = tokenizer_of(vocabulary).encode(text or "", add_special_tokens=False).ids
    return [*ids, vocabulary.end_id]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_encoding(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(vocabulary, text) for text in texts]


def count_used_bins(spans, capacity):
    """Count the bins used by (bin, offset, length) spans, asserting no gaps or overflow."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(spans):
        assert offset == bin_sizes[bin_id] and offset + length <= capacity
        bin_sizes[bin_id] += length
    return len(bin_sizes)


def count_packed_bins(histogram, capacity):
    item_spans = {
        (placement.length, placement.first_item + i): (
            placement.first_bin + i // placement.each,
            placement.offset + i % placement.each * placement.length,
            placement.length,
        )
        for placement in pack_histogram(histogram, capacity)
        for i in range(placement.bins * placement.each)
    }
    assert set(item_spans) == {
        (length, n) for length, count in histogram.items() for n in range(count)
    }
    return count_used_bins(item_spans.values(), capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_encoding(vocabulary_of(name), texts)


def test_words_are_reencoded_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_matches_reference_encoding(
            vocabulary_of("word_bpe_49k"), [generate_text(Random(seed), 500)]
        )


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_str(vocabulary_of("byte_bpe_50k").definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_encoding(
        Vocabulary(tokenizer.to_str(), 7), ["one, two.\nThree", None]
    )


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 200)), st.integers(60, 70))
def test_every_histogram_item_is_packed_once(histogram, capacity):
    total_length = sum(length * count for length, count in histogram.items())
    assert count_packed_bins(histogram, capacity) <= 2 * total_length / capacity + 1


@pytest.mark.parametrize(
    ("histogram", "optimum"),
    [
        # Best-fit decreasing needs 11,000 bins for this histogram.
        ({1030: 6000, 530: 6000, 520: 6000, 494: 12000}, 9000),
        ({1100: 500, 700: 3000, 3: 10}, 1750),
        ({2048: 7, 2047: 2, 1: 5000}, 12),
    ],
)
def test_rounded_lp_solution_is_near_optimal(histogram, optimum):
    assert optimum <= count_packed_bins(histogram, 2048) <= 1.001 * optimum


def test_rejects_length_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_histogram({9: 1}, 8)


def test_packed_sequences_contain_every_chunk_once(spark, any_documents, any_plan):
    vocabulary = vocabulary_of("word_bpe_49k", 0)
    capacity = 128
    expected = [
        (doc_id, start, ids_to_bytes(ids[start : start + capacity]))
        for doc_id, ids in (
            (row[0], reference_token_ids(vocabulary, row[1])) for row in any_documents
        )
        for start in range(0, len(ids), capacity)
    ]
    chunks_df = packing.split_documents(
        make_df_with_conflicting_columns(spark, any_documents), vocabulary, capacity
    )
    packed_df = packing.pack(
        chunks_df.selectExpr("*", "7 AS offset", "7 AS id", "7 AS row"), capacity
    )
    sequences = packing.assemble_sequences(packed_df).collect()
    actual = [
        (
            span.doc_id,
            span.start,
            row.ids[4 * span.offset : 4 * (span.offset + span.length)],
        )
        for row in sequences
        for span in row.spans
    ]
    assert Counter(actual) == Counter(expected)
    spans = [
        (row.sequence_id, span.offset, span.length)
        for row in sequences
        for span in row.spans
    ]
    assert (
        count_used_bins(spans, capacity)
        <= sum(span[2] for span in spans) / capacity + 3
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    vocabulary = vocabulary_of("word_bpe_49k", 0)
    packed_df = queries.packed_sequences(spark, sample_data)
    expected = [
        (
            row["doc_id"],
            start // 2048,
            start,
            len(chunk),
            zlib.crc32(ids_to_bytes(chunk)),
        )
        for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
        for ids in [reference_token_ids(vocabulary, row["text"])]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    num_bins = count_used_bins(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert num_bins <= sum(chunk[3] for chunk in expected) / 2048 + 2


@pytest.mark.parametrize(
    "layout", [TokenFileLayout(), TokenFileLayout("delta", "zstd", file_rows=2)]
)
def test_token_files_return_all_ids_in_document_order(
    spark, work, any_documents, layout
):
    vocabulary = vocabulary_of("byte_bpe_50k")
    token_files = TokenFiles(spark, work.root)
    token_files.write(
        make_df_with_conflicting_columns(spark, any_documents), vocabulary, layout
    )
    rows = token_files.with_starts(token_files.documents()).orderBy("start").collect()
    expected = [
        (row[0], *reference_token_ids(vocabulary, row[1])) for row in any_documents
    ]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(expected)
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)
    token_stream = []
    for row in rows:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.ids))
        token_stream += row.ids
    range_rows = token_files.token_range(150, 2000).orderBy("start").collect()
    assert [token_id for row in range_rows for token_id in row.ids] == token_stream[
        150:2000
    ]


@pytest.mark.parametrize(
    ("encoding", "mark"), [("dictionary", "DICTIONARY"), ("delta", "DELTA")]
)
def test_token_files_use_configured_parquet_layout(spark, work, encoding, mark):
    rng = Random(2)
    documents_df = make_df(
        spark,
        [(doc_id, generate_text(rng, 200)) for doc_id in range(800)],
        DOCUMENT_SCHEMA,
    )
    layout = TokenFileLayout(encoding, row_group_bytes=2**15, page_bytes=2**13)
    TokenFiles(spark, work.root).write(
        documents_df, vocabulary_of("byte_bpe_50k"), layout
    )
    for path in Path(work.root, "tokens").glob("*.parquet"):
        metadata = pq.read_metadata(path)
        doc_id_column = metadata.row_group(0).column(0)
        ids_column = metadata.row_group(0).column(2)
        assert metadata.num_row_groups > 1
        assert mark in " ".join(ids_column.encodings)
        assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_sample_corpus_round_trips_through_token_files(spark, sample_data):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = reference_token_ids(vocabulary_of("byte_bpe_50k"), row["text"])
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert_rows(queries.token_file_contents(spark, sample_data), expected)
