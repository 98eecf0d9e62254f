"""An exact word unigram model with add-one smoothing, as a baseline for a stronger language model.

A fixed number of the most frequent words are broadcast and scored map-side. Only rare words are
shuffled to join with their counts, which avoids skewed join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm import arrays
from tagtide.llm.corpus import prepare_workers
from tagtide.scratch import materialize

FREQUENT_WORDS = 2**19

_LONGEST_FREQUENT_WORD = 64
# Per-chunk overhead is high: each emits its full vocabulary or is matched against all frequent words.
_CHUNK_BYTES = 8 * 2**20


def word_counts(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `word` in the texts. The empty string is the end-of-text token."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
            yield pa.record_batch({"word": tokens.vocabulary, "count": counts})

    prepare_workers(documents.sparkSession)
    partial_counts_df = documents.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(documents: DataFrame, training_df: DataFrame) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and log10 probability `base_score`.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end-of-text token;
    a null text has only that token. A token seen c times among the N tokens of `training_df`, V of
    them distinct, has probability (c + 1) / (N + V + 1). Each row is scored and counted separately.
    """
    counts_df = materialize(word_counts(training_df))
    # Safe to collect: there are fewer than sqrt(2 * N) distinct counts.
    histogram = sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    frequencies, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
    total_tokens = int(frequencies @ n_words)
    vocab_size = int(n_words.sum())
    max_rare_count = int(
        frequencies[np.cumsum(n_words) > FREQUENT_WORDS].max(initial=0)
    )
    is_frequent = (F.col("count") > max_rare_count) & (
        F.octet_length("word") <= _LONGEST_FREQUENT_WORD
    )

    partial_scores_df = _score_frequent_words(
        documents, counts_df.filter(is_frequent).toArrow()
    )
    partial_scores_df = materialize(
        partial_scores_df.withColumn("id", F.monotonically_increasing_id())
    )
    rare_words_df = partial_scores_df.select("id", F.inline("rare")).join(
        counts_df.filter(~is_frequent), "word"
    )
    rare_scores_df = rare_words_df.groupBy("id").agg(
        F.sum("times").alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    scored_row = (
        F.col("row")
        .withField("n_tokens", F.col("tokens"))
        .withField("n_known", F.col("known") + F.zeroifnull("rare_known"))
        .withField("train_tokens", F.lit(total_tokens).cast("long"))
        .withField(
            "base_score",
            log_count_sum - F.col("tokens") * math.log10(total_tokens + vocab_size + 1),
        )
    )
    return (
        partial_scores_df.join(rare_scores_df, "id", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
        .drop("text")
    )


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    words = arrays.split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], pc.index(vocabulary, "").as_py())
    return arrays.TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


def _score_frequent_words(documents: DataFrame, frequent_counts: pa.Table) -> DataFrame:
    """Return each `row` with sums over its frequent words and the `rare` words left to look up."""
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches, _CHUNK_BYTES):
            vocabulary, codes, offsets = _tokenize(chunk["text"])
            vocab_idx = pc.index_in(broadcast_counts.value["word"], vocabulary)
            counts = np.zeros(len(vocabulary), np.int64)
            counts[vocab_idx.drop_null().to_numpy()] = broadcast_counts.value[
                "count"
            ].filter(vocab_idx.is_valid())
            is_frequent = (counts > 0)[codes]
            rare_positions = np.flatnonzero(~is_frequent)
            pairs = (
                np.searchsorted(offsets, rare_positions, "right") - 1
            ) << 32 | codes[rare_positions]
            pairs, pair_counts = np.unique(pairs, return_counts=True)
            text_idx, word_idx = np.divmod(pairs, 2**32)
            rare_words = pa.StructArray.from_arrays(
                [vocabulary.take(word_idx), pair_counts], ["word", "times"]
            )
            columns = {
                "row": chunk["row"],
                "tokens": np.diff(offsets),
                "known": arrays.row_sums(is_frequent, offsets, np.int64),
                "logs": arrays.row_sums(np.log10(counts + 1)[codes], offsets),
                "rare": arrays.ragged_to_lists(
                    rare_words, np.searchsorted(text_idx, np.arange(len(offsets)))
                ),
            }
            yield pa.record_batch(columns)

    input_df = documents.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    scores_ddl = "tokens long, known long, logs double, rare array<struct<word string, times long>>"
    return input_df.mapInArrow(
        score_batches,
        StructType([input_df.schema["row"], *StructType.fromDDL(scores_ddl)]),
    )
