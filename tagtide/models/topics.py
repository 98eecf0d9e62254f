"""Fit a topic model to tweet text and describe each trending hashtag by its topics.

Tweets are too short for topic models, so all the words posted under a hashtag are pooled into
one document (Mehrotra et al., 2013) before latent Dirichlet allocation. Word counts are
feature-hashed into a fixed number of buckets, so the vocabulary needs no size limit and the
model, a dense topic-by-bucket matrix, stays at a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import array_or_empty
from tagtide.operators.ranking import top_per_group
from tagtide.operators.tweets import explode_mentions, tokenize_tweets
from tagtide.schemas import schema_of
from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)
from tagtide.session import shuffle_partitions
from tagtide.shipping import ship_library

HASHTAG_TOPIC = (
    "hashtag string, tweets long, position int, topic int, share double, words array<string>,"
    " word_uses long"
)

_BUCKETS = 2**15
# Words that appear in more than this fraction of tweets are treated as stop words.
_MAX_WORD_SHARE = 0.03
_MIN_WORD_TWEETS = 3
_MIN_TOPIC_SHARE = 0.1
_TYPICAL_WORDS = 8

# A cell is a counter index, encoded as `kind * _BUCKETS + bucket` with one of these kinds.
_TELLING_WORDS, _OTHER_WORDS, _TWEETS = range(3)
_COUNTED = "hashtag string, cells array<int>, counts array<long>"
_DOCUMENT = "hashtag string, tweets long, word_uses long, indices array<int>, counts array<long>"
_USES_AT_ONCE = 2**22
# Minimum cells per task, to amortize the cost of sending a full topic matrix on every pass.
_LEAST_TASK_CELLS = 2**17


def fit_hashtag_topics(
    tweets: DataFrame,
    model_path: str,
    topics: int = 20,
    min_tweets: int = 10,
    passes: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Fit and save an LDA model; return the main topics of hashtags with at least `min_tweets`.

    Training makes `passes` full passes over all hashtags, without subsampling. Each row contains a
    topic's rank (`position`), its `share` of the hashtag's `word_uses`, and its top `words`. The
    top topic is always returned; others need a share of at least 10%. Stop words and very rare
    words are counted only for hashtags with no other words. A hashtag with no words at all falls
    back to the model's prior topic distribution.
    """
    tokenized = materialize(tokenize_tweets(tweets))
    vocabulary = materialize_with_metrics(_build_vocabulary(tokenized))
    vocabulary.rows.write.parquet(f"{model_path}/vocabulary")
    corpus = materialize_with_metrics(
        _build_documents(tokenized, vocabulary, min_tweets),
        cells=F.sum(F.size("indices")),
    )
    if not corpus.count:
        return tweets.sparkSession.createDataFrame([], HASHTAG_TOPIC)

    documents = _repartition_across_cores(corpus)
    lda = LDA(
        k=topics, seed=seed, maxIter=passes, subsamplingRate=1.0, learningOffset=0.01
    )
    model = lda.fit(documents)
    model.save(f"{model_path}/topics")
    prior = model.estimatedDocConcentration().toArray()
    mixture = F.when(
        F.col("word_uses") > 0, vector_to_array("topicDistribution")
    ).otherwise(F.lit((prior / prior.sum()).tolist()))
    topic_shares = model.transform(documents).select(
        "hashtag", "tweets", "word_uses", F.posexplode(mixture).alias("topic", "share")
    )
    ranked = top_per_group(
        topic_shares, ["hashtag"], [F.desc("share"), "topic"], topics
    )
    main_topics = materialize_with_metrics(
        ranked.filter((F.col("position") == 1) | (F.col("share") >= _MIN_TOPIC_SHARE))
    )
    topic_words = _top_topic_words(model, vocabulary, tokenized, main_topics)
    return (
        main_topics.rows.join(F.broadcast(topic_words), "topic", "left")
        .withColumn("words", array_or_empty(F.col("words")))
        .select("hashtag", "tweets", "position", "topic", "share", "words", "word_uses")
    )


def _build_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each word's count and bucket `index`; `is_telling` is false for stop and rare words."""
    max_doc_freq = max(tokenized.count() * _MAX_WORD_SHARE, 10 * _MIN_WORD_TWEETS)
    return (
        tokenized.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .withColumn("index", _hash_bucket(F.col("word")))
        .withColumn(
            "is_telling", F.col("count").between(_MIN_WORD_TWEETS, max_doc_freq)
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_BUCKETS))


def _build_documents(
    tokenized: DataFrame, vocabulary: MaterializedResult, min_tweets: int
) -> DataFrame:
    """Build one `_DOCUMENT` row per hashtag, pre-aggregating word counts before the shuffle.

    The stop word list is always small, so it is sent to every task. Rare words are numerous but
    have few occurrences, so they are first counted as informative and then moved to
    `_OTHER_WORDS` by correction rows.
    """
    ship_library(tokenized.sparkSession)
    is_rare = F.col("count") < _MIN_WORD_TWEETS
    tagged = tokenized.filter(F.size("hashtags") > 0)
    stop_words_df = vocabulary.rows.filter(~is_rare & ~F.col("is_telling"))
    stop_words = [row.word for row in stop_words_df.collect()]

    def encode_cell(word: Column) -> Column:
        kind = F.when(word.isin(stop_words), _OTHER_WORDS).otherwise(_TELLING_WORDS)
        return kind * _BUCKETS + _hash_bucket(word)

    encoded = tagged.select(
        "hashtags", F.transform("words", encode_cell).alias("cells")
    )
    rare_words = prepare_lookup(vocabulary.rows.filter(is_rare), vocabulary)
    correction_cells = F.array(
        *(kind * _BUCKETS + F.col("index") for kind in (_TELLING_WORDS, _OTHER_WORDS))
    )
    corrections = (
        explode_mentions(
            tagged.select("hashtags", F.explode("words").alias("word")).join(
                rare_words, "word"
            )
        )
        .groupBy("hashtag", correction_cells)
        .agg(F.array(-F.count("*"), F.count("*")))
    )
    tweet_count_columns = F.array(F.lit(_TWEETS * _BUCKETS)), F.array(F.count("*"))
    return (
        encoded.mapInArrow(_count_cells, _COUNTED)
        .union(corrections)
        .union(explode_mentions(tokenized).groupBy("hashtag").agg(*tweet_count_columns))
        .repartition(shuffle_partitions(tokenized.sparkSession), "hashtag")
        .sortWithinPartitions("hashtag")
        .mapInArrow(partial(_merge_sorted_counts, min_tweets), _DOCUMENT)
    )


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each tweet's `cells` under each of its `hashtags` and yield `_COUNTED` batches."""
    for tweets in _chunk_batches(batches):
        hashtags = tweets["hashtags"].flatten().dictionary_encode()
        cells = tweets["cells"].take(tweets["hashtags"].value_parent_indices())
        keys, counts = np.unique(
            _pack_keys(hashtags.indices, cells), return_counts=True
        )
        yield _build_count_batch(hashtags.dictionary, keys, counts)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tweets so that each batch has about `_USES_AT_ONCE` (hashtag, cell) pairs."""
    buffer, buffered_pairs = [], 0
    for batch in batches:
        hashtag_counts, cell_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        cumulative_pairs = buffered_pairs + np.cumsum(
            hashtag_counts * (cell_counts.astype(np.int64) + 1)
        )
        start = 0
        buffered_pairs = cumulative_pairs[-1] % _USES_AT_ONCE
        for end in (
            np.flatnonzero(np.diff(cumulative_pairs // _USES_AT_ONCE, prepend=0)) + 1
        ):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_sorted_counts(
    min_tweets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum `_COUNTED` rows, which must be sorted by hashtag, into documents.

    The last hashtag of each batch is carried over because it may continue in the next batch.
    """
    carryover = []
    for batch in batches:
        partial_counts = pa.concat_batches([*carryover, batch])
        hashtags = partial_counts["hashtag"].dictionary_encode()
        keys, inverse = np.unique(
            _pack_keys(hashtags.indices, partial_counts["cells"]), return_inverse=True
        )
        counts = np.bincount(
            inverse, partial_counts["counts"].flatten().to_numpy()
        ).astype(np.int64)
        is_nonzero = counts != 0
        merged = _build_count_batch(
            hashtags.dictionary, keys[is_nonzero], counts[is_nonzero]
        ).cast(batch.schema)
        carryover = [merged[-1:]]
        yield _counts_to_documents(merged[:-1], min_tweets)
    for last_batch in carryover:
        yield _counts_to_documents(last_batch, min_tweets)


def _pack_keys(hashtag_indices: pa.Array, cells: pa.Array) -> np.ndarray:
    """Flatten `cells` into int64 keys: hashtag index in the high 32 bits, cell in the low 32."""
    repeated_indices = hashtag_indices.take(cells.value_parent_indices()).to_numpy()
    return repeated_indices.astype(np.int64) << 32 | cells.flatten().to_numpy()


def _build_count_batch(
    hashtags: pa.Array, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build a `_COUNTED` batch from sorted `_pack_keys` keys whose high bits index `hashtags`."""
    cells, counts = _to_list_arrays(
        keys >> 32, len(hashtags), keys.astype(np.int32), counts
    )
    return pa.record_batch({"hashtag": hashtags, "cells": cells, "counts": counts})


def _to_list_arrays(
    row_indices: np.ndarray, num_rows: int, *columns: np.ndarray
) -> list[pa.Array]:
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), pa.int32()
    )
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _counts_to_documents(counted: pa.RecordBatch, min_tweets: int) -> pa.RecordBatch:
    """Build each hashtag's document from its informative words, or its other words if it has none."""
    sizes = counted["cells"].value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    end_offsets = np.cumsum(sizes)
    kinds, indices = np.divmod(counted["cells"].flatten().to_numpy(), _BUCKETS)
    counts = counted["counts"].flatten().to_numpy()
    word_mask = (kinds == kinds[end_offsets - sizes][row_indices]) & (kinds != _TWEETS)
    columns = {
        "hashtag": counted["hashtag"],
        "tweets": counts[end_offsets - 1],
        "word_uses": np.bincount(
            row_indices[word_mask], counts[word_mask], len(sizes)
        ).astype(np.int64),
    }
    list_arrays = _to_list_arrays(
        row_indices[word_mask], len(sizes), indices[word_mask], counts[word_mask]
    )
    columns["indices"], columns["counts"] = list_arrays
    return pa.record_batch(columns).filter(columns["tweets"] >= min_tweets)


def _repartition_across_cores(corpus: MaterializedResult) -> DataFrame:
    """Repartition the documents evenly across cores and add the `features` vector.

    The files are small relative to their compute cost, so Spark would read them in too few tasks.
    """
    num_cores = corpus.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores, max(corpus.measures["cells"] // _LEAST_TASK_CELLS, 1)
    )
    # Random initialization depends on row position, so row order must be stable across task retries.
    repartitioned = corpus.rows.repartition(
        num_partitions, "hashtag"
    ).sortWithinPartitions("hashtag")
    return repartitioned.withColumn(
        "features", _sparse_vector("indices", "counts", _BUCKETS)
    )


def _sparse_vector(indices_col: str, values_col: str, size: int) -> Column:
    """Build an MLlib sparse vector from two array columns; JSON is the only JVM-side conversion."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col(indices_col).alias("indices"),
        F.col(values_col).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, schema_of(vector=VectorUDT()))["vector"]


def _top_topic_words(
    model: LDAModel,
    vocabulary: MaterializedResult,
    tokenized: DataFrame,
    topic_shares: MaterializedResult,
) -> DataFrame:
    """Return one word for each of a topic's highest-weighted buckets.

    Hash collisions resolve to the word that the topic uses most, preferring informative words.
    """
    top_buckets = model.describeTopics(_TYPICAL_WORDS).select(
        "topic", F.posexplode("termIndices").alias("place", "index")
    )
    candidates = prepare_lookup(
        vocabulary.rows.join(F.broadcast(top_buckets), "index"), vocabulary
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    tokens = tokenized.select("hashtags", F.explode("words").alias("word"))
    return (
        explode_mentions(tokens.join(candidates, "word"))
        .join(topic_shares.lookup, ["hashtag", "topic"], "left")
        .groupBy("topic", "place", "word", "is_telling")
        .agg(F.round(F.sum("share"), 6).alias("uses"))
        .groupBy("topic", "place")
        .agg(F.max_by("word", F.struct("is_telling", "uses", "word")).alias("word"))
        .groupBy("topic")
        .agg(ranked_words["word"].alias("words"))
    )
