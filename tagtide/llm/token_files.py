"""Parquet storage for a tokenized corpus, with lookups by document id or token range.

    tokens/   doc_id, n_tokens, ids (a list of 32-bit integers), sorted by doc_id
    index/    one row per token file: its name and its `start` and `end` token offsets in the corpus

Row group and page sizes are fixed, and Parquet page indexes record each page's `doc_id` range, so
a lookup by `doc_id` decodes only a few pages. Counting tokens never reads the `ids` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.llm.arrays import ragged_to_lists, chunk_text_batches
from tagtide.llm.corpus import ids_and_texts, prepare_workers
from tagtide.llm.tokenization import CHUNK_BYTES, Vocabulary
from tagtide.session import shuffle_partitions

_TOKENS_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "file string, start long, end long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, compression and size settings for token files.

    encoding: "dictionary" suits text, where token ids repeat; "delta" suits ids close in value.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    compression: str = "snappy"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 2**20
    page_rows: int = 256
    file_rows: int = 2**20

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": self.compression,
            "maxRecordsPerFile": self.file_rows,
            # With dictionary encoding off, the v2 writer stores integers as bit-packed deltas.
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check sizes more often than the default.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files under `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize and write the documents; `path` must not already contain token files.

        A null or empty text encodes to just the end id. Null ids sort first, and rows with
        duplicate ids are all written, ordered by text hash. The index is written last so readers
        never mistake a partial write for a complete corpus. Sorting happens before tokenization
        because texts are smaller than their token ids.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches, CHUNK_BYTES):
                ids, offsets = vocabulary.encode(chunk["text"])
                columns = [
                    chunk["doc_id"],
                    np.diff(offsets),
                    ragged_to_lists(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

        prepare_workers(self.spark)
        sorted_df = (
            ids_and_texts(documents)
            .repartitionByRange(
                shuffle_partitions(self.spark), "doc_id", F.xxhash64("text")
            )
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
        )
        writer = sorted_df.mapInArrow(encode_batches, _TOKENS_SCHEMA).write.options(
            **layout.options()
        )
        writer.parquet(f"{self.path}/tokens")
        self._file_index().write.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Read `doc_id`, `n_tokens` and `ids`, plus each document's `file` and `row` index."""
        return (
            self.spark.read.schema(_TOKENS_SCHEMA)
            .parquet(f"{self.path}/tokens")
            .selectExpr(
                "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
            )
        )

    def with_starts(self, documents: DataFrame) -> DataFrame:
        """Add `start`, each document's token offset in the corpus.

        The input must consist of complete files from `documents()`.
        """
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("file").orderBy("row")
        )
        return documents.join(self._index().drop("end"), "file").withColumn(
            "start", F.col("start") + running_total - F.col("n_tokens")
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at offsets [`start`, `end`) as per-document `doc_id`, `start`, `ids`.

        Only files that overlap the range are opened.
        """
        files = (
            self._index()
            .filter((F.col("start") < end) & (F.col("end") > start))
            .collect()
        )
        pruned_df = self.with_starts(
            self.documents().filter(F.col("file").isin([f.file for f in files]))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return pruned_df.filter(length > 0).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def _file_index(self) -> DataFrame:
        partition_id, file_number = (
            F.regexp_extract("file", r"^part-(\d+)-.*c(\d+)\.", group).cast("int")
            for group in (1, 2)
        )
        end = F.sum("size").over(Window.orderBy(partition_id, file_number))
        sizes_df = self.documents().groupBy("file").agg(F.sum("n_tokens").alias("size"))
        return sizes_df.select(
            "file", (end - F.col("size")).alias("start"), end.alias("end")
        )
