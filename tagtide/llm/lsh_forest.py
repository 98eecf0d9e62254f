"""Near-duplicate document detection with MinHash and LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a band of its MinHash signature. Sorting by label makes documents
with the longest common prefixes adjacent. Buckets are split only until they are small enough, so
an unusual text matches on a short prefix, while texts that share boilerplate must match on a
longer one. Candidate pairs are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm import arrays
from tagtide.llm.corpus import document_key, make_text_udf, prepare_workers
from tagtide.llm.families import SimilarityVerifier, find_duplicate_groups
from tagtide.llm.neighbours import Neighbourhood, max_sketch_distance
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and LSH Forest parameters for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text's shingle set contains its
    distinct n-grams of `shingle_words` words; a shorter text becomes a single shingle. Two texts
    match if the Jaccard similarity of their shingle sets is at least `threshold`.

    A pair with similarity s shares no bucket with probability (1 - s ** min_depth) ** trees. With
    the defaults, that is 2 in 10,000 at s = 0.8 and 7 in a million at s = 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 16
    min_depth: int = 4
    max_depth: int = 16
    leaf_size: int = 32

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a ragged array (values, offsets)."""
        words = arrays.split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        padded = np.insert(hashes[words.codes], np.repeat(words.bounds[1:], width), 0)
        ngram_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            ngram_hashes = arrays.splitmix64(
                ngram_hashes + padded[shift : shift + len(ngram_hashes)]
            )

        word_counts = np.diff(words.bounds)
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = ngram_hashes[
            arrays.concat_ranges(
                words.bounds[:-1] + width * np.arange(len(sizes)), sizes
            )
        ]
        offsets = arrays.sizes_to_offsets(sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_idx = np.flatnonzero(
            arrays.run_start_mask(shingles, arrays.offsets_to_row_indices(offsets))
        )
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def minhashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's MinHash signature, keeping 16 bits per permutation."""
        multipliers = (
            arrays.splitmix64(np.arange(self.trees * self.max_depth)).astype(np.uint32)
            | 1
        )
        elements = shingles.astype(np.uint32) | 1
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(elements)
        minima = np.zeros((len(non_empty), len(multipliers)), np.uint32)
        for i, multiplier in enumerate(multipliers):
            np.multiply(elements, multiplier, out=permuted)
            minima[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return arrays.splitmix64(minima).astype(np.uint16)

    def regions(self, texts: pa.Array) -> pa.Array:
        """Return each text's bucket keys at `min_depth`, one per tree."""
        chunks = arrays.chunk_text_batches([pa.record_batch({"text": texts})])
        minhashes = np.vstack(
            [self.minhashes(*self.shingles(chunk["text"])) for chunk in chunks]
        )
        keys = arrays.splitmix64(np.arange(self.trees))
        for depth in range(self.min_depth):
            keys = arrays.splitmix64(keys + minhashes[:, depth :: self.max_depth])
        return arrays.matrix_to_lists(keys.view(np.int64))

    def jaccards(self, texts: pa.Array, num_rows: int) -> np.ndarray:
        """Compute the exact Jaccard similarity of the first `num_rows` texts to every text.

        All texts must have at least one shingle.
        """
        shingles, offsets = self.shingles(texts)
        order = np.argsort(shingles)
        is_first = arrays.run_start_mask(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        row_idx = arrays.offsets_to_row_indices(offsets)[order[is_shared]]
        col_idx = np.cumsum(is_first[is_shared]) - 1
        sizes = np.diff(offsets)
        intersections = np.zeros((num_rows, len(texts)))
        block_offsets = arrays.run_offsets(
            arrays.run_start_mask(col_idx // _SHINGLES_PER_PRODUCT)
        )
        for start, end in zip(block_offsets[:-1], block_offsets[1:]):
            incidence = np.zeros(
                (len(texts), col_idx[end - 1] - col_idx[start] + 1), np.float32
            )
            incidence[row_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
            intersections += incidence[:num_rows] @ incidence.T
        np.fill_diagonal(intersections, sizes[:num_rows])
        return intersections / (sizes[:num_rows, None] + sizes - intersections)

    def reach(self, labels: pa.Array) -> tuple[np.ndarray, float]:
        """Return each entry's lookahead count and the maximum sketch distance for candidates.

        An entry is compared with the following entries in its leaf, the shallowest bucket with at
        most `leaf_size` entries. Adjacent entries are also compared across leaves, which keeps
        oversized buckets connected.
        """
        values = arrays.binary_to_matrix(labels, np.uint16)
        # The first label element is the tree index, which does not count towards the depth.
        prefix_lengths = (
            np.logical_and.accumulate(values[1:] == values[:-1], axis=1).sum(axis=1) - 1
        )
        lookahead = np.append(prefix_lengths >= self.min_depth, False).astype(np.int64)
        for depth in range(self.min_depth, self.max_depth + 1):
            offsets = arrays.run_offsets(np.append(True, prefix_lengths < depth))
            bucket_idx = arrays.offsets_to_row_indices(offsets)
            in_leaf = np.diff(offsets)[bucket_idx] <= self.leaf_size
            lookahead = np.maximum(
                lookahead,
                in_leaf * (offsets[bucket_idx + 1] - 1 - np.arange(len(lookahead))),
            )
            if in_leaf.all():
                break
        return lookahead, max_sketch_distance(
            self.trees * self.max_depth, (1 - self.threshold) / 2
        )

    def sharing_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Return edges connecting all similar members, but not those that only share boilerplate.

        Uses prefix filtering (Xiao et al., 2008). With each text's shingles ranked from most to
        least frequent, the last shingle that two similar texts share has a rank of at least their
        intersection size. Only shingles from that rank onwards need to generate edges.
        """
        shingle_sets = make_text_udf(
            members.sparkSession, self._shingle_lists, "array<long>"
        )("content")
        shingles = materialize(members.select("id", shingle_sets.alias("set")))
        shingles = shingles.select(
            "id", F.size("set").alias("size"), F.explode("set").alias("shingle")
        )
        doc_frequencies = shingles.groupBy("shingle").count().filter("count > 1")
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
        )
        rare_shingles = materialize(
            shingles.join(prepare_lookup(doc_frequencies), "shingle")
            .withColumn("number", rank)
            .filter(F.expr("number / size") >= self.threshold)
        )
        index_shingles = rare_shingles.filter(
            F.expr("number / (2 * size - number)") >= self.threshold
        )
        targets = index_shingles.groupBy("shingle").agg(F.min("id").alias("target"))
        edges = rare_shingles.join(prepare_lookup(targets), "shingle").filter(
            "id != target"
        )
        return edges.select(F.col("id").alias("source"), "target").distinct()

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingles(texts)
        return arrays.ragged_to_lists(shingles.view(np.int64), offsets)


def near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Rows with a null text, no words or a null id are never matched; a null id also gives a
    null `component_id`. Rows with duplicate ids are compared like any others. Long texts are not
    truncated.
    """
    return _group_near_duplicates(documents, config).select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return exactly one `kept` row per `near_duplicates` group, with all input columns."""
    duplicate_keys = materialize_with_metrics(
        _group_near_duplicates(documents, config)
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("kept"))
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1)),
        any_repeated=F.bool_or("kept"),
    )
    keyed = documents.select(document_key(), F.struct("*").alias("row"))
    deduplicated = keyed.join(duplicate_keys.lookup, "key", "left_anti")
    if duplicate_keys.measures["any_repeated"]:
        exact_duplicates = keyed.join(
            duplicate_keys.lookup.filter("kept"), "key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _group_near_duplicates(documents: DataFrame, config: LSHForestConfig) -> DataFrame:
    prepare_workers(documents.sparkSession)
    texts = documents.select(document_key(), F.col("text").cast("string"))

    def generate_candidates(items: DataFrame) -> DataFrame:
        entries = items.select(F.explode("labels").alias("label"), "id", "sketch")
        return Neighbourhood(config.reach, config.leaf_size).candidates(entries)

    def fetch_texts(items: DataFrame) -> DataFrame:
        lookup = prepare_lookup(items.drop("labels", "sketch", "digest"))
        matched = texts.join(lookup, "key").dropDuplicates(["id"])
        return matched.withColumns(
            {"content": F.col("text"), "bytes": F.octet_length("text")}
        )

    verifier = SimilarityVerifier(
        config.jaccards,
        config.regions,
        config.threshold,
        divide=config.sharing_rare_shingles,
    )
    return find_duplicate_groups(
        _compute_signatures(texts, config), generate_candidates, fetch_texts, verifier
    )


def _compute_signatures(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            shingles, offsets = config.shingles(chunk["text"])
            halves = (shingles, arrays.splitmix64(shingles))
            digests = np.column_stack(
                [arrays.row_sums(half, offsets, np.uint64) for half in halves]
            )
            minhashes = config.minhashes(shingles, offsets)
            tree_ids = np.tile(np.arange(config.trees, dtype=np.uint16), len(chunk))
            labels = np.column_stack(
                [tree_ids, minhashes.reshape(-1, config.max_depth)]
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": np.diff(offsets),
                    "digest": arrays.matrix_to_binary(digests),
                    "labels": arrays.ragged_to_lists(
                        arrays.matrix_to_binary(labels),
                        np.arange(len(chunk) + 1) * config.trees,
                    ),
                    "sketch": arrays.pack_bits(minhashes & 1),
                }
            )

    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, "
        "n_shingles long, digest binary, labels array<binary>, sketch binary"
    )
    is_eligible = F.col("key.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return texts.mapInArrow(hash_batches, schema).withColumn(
        "digest", F.when(is_eligible, F.col("digest"))
    )
