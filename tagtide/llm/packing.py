"""Pack documents into training sequences, splitting only those that exceed the sequence length.

sequences = assemble_sequences(pack(split_documents(documents, vocabulary)))
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ragged_to_binary,
    chunk_text_batches,
)
from tagtide.llm.configurations import Placement, pack_histogram
from tagtide.llm.corpus import ids_and_texts, prepare_workers
from tagtide.llm.tokenization import CHUNK_BYTES, Vocabulary
from tagtide.operators.ranking import number_rows
from tagtide.scratch import prepare_lookup, materialize

CAPACITY = 2048


def split_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize and split each document into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit integers). A null or empty text produces one piece containing the
    end token. Each row is split independently, even if its `doc_id` is null or duplicated.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            token_ids, doc_offsets = vocabulary.encode(chunk["text"])
            piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            split_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(split_offsets),
                    "ids": ragged_to_binary(
                        token_ids.astype("<i4", copy=False), split_offsets
                    ),
                }
            )

    prepare_workers(documents.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return ids_and_texts(documents).mapInArrow(split_batches, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's `sequence_id` and `offset`.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`. Only the length
    histogram is collected to the driver, and the packing plan's size is bounded by the capacity.
    Pieces of equal length, however many, are numbered in parallel and assigned to the plan's slots
    in order. They are ordered by a hash of their ids, so the result is independent of the input
    order. Duplicate pieces each get their own slot.
    """
    wrapped = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
    )
    # Token ids are mostly zero bytes, so zstd compresses them to less than the source text's size.
    wrapped = materialize(wrapped, compression="zstd")
    metadata = wrapped.select("id", "row.length", "row.doc_id", "row.piece")
    placements = pack_histogram(
        dict(metadata.groupBy("length").count().collect()), capacity
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    numbered = number_rows(
        metadata, ["length"], [F.xxhash64("doc_id", "piece"), "doc_id", "piece"]
    )
    assignments = (
        numbered.join(F.broadcast(plan), "length")
        .withColumn("turn", F.col("position") - 1 - F.col("first_item"))
        .filter("turn >= 0 AND turn < bins * each")
        .selectExpr(
            "id",
            "first_bin + turn div each AS bin",
            "offset + turn % each * length AS at",
        )
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("at"))
    )
    return (
        wrapped.join(prepare_lookup(assignments), "id")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and its pieces' `spans`."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("in")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("in.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("in", lambda piece: piece.dropFields("ids")).alias("spans"),
    )
