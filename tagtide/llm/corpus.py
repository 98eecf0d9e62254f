"""Corpus table readers and text-processing helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.arrays import chunk_text_batches
from tagtide.shipping import ship_library

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTING_CHUNK_BYTES = 2**18


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size if it is not set.

    Batches are copied several times outside the executor's heap, so Spark's default size is costly.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * 2**20)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` as a string."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Return a composite `key` that distinguishes documents even with null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text")
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("digest")).alias("key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null ID belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest 64-bit `row_hash`.

    Rows are prefiltered by hash; otherwise every task would send `max_rows` rows of its own.
    """
    is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(is_candidate).orderBy(row_hash, *df.columns).limit(max_rows)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-limited chunks of texts.

    `func` is broadcast along with the model it is bound to, so the model's size must be bounded.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_func.value(chunk["text"]) for chunk in chunks]
        )

    # Spark would otherwise re-evaluate the UDF for each filter and field that uses its result.
    return apply_in_chunks.asNondeterministic()


def count_cells(
    df: DataFrame,
    index_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices that `index_fn` yields for chunks of `df` into an array of `shape`.

    Each task accumulates one array and emits only its nonzero cells, which are summed in parallel.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(math.prod(shape), np.int64)
        for chunk in chunk_text_batches(batches, _COUNTING_CHUNK_BYTES):
            for indices in index_fn(chunk):
                np.add.at(counts, indices, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "count": counts[nonzero]})

    prepare_workers(df.sparkSession)
    partial_counts = df.mapInArrow(count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.zeros(shape, np.int64)
    dense_counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return dense_counts
