"""Exact next-byte counts for every context in a corpus, with no limit on the number of contexts.

A bounded number of the most frequent contexts are broadcast. The rest stay in a Spark table that is
hash-partitioned into stripes, from which each bundle of texts requests the contexts it needs.

Contexts are stored per nibble. A key packs up to seven bytes, the high nibble of the next byte once
it is known, and the predictor index. A key's slot holds its confidence level, followed by the log
odds of its 15 bit contexts, in units of 1/16 and in binary heap order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm import arrays
from tagtide.scratch import materialize
from tagtide.session import shuffle_partitions

FOLDS = 2
# Schema of n-gram counts. An n-gram is a context followed by a byte, packed into one integer.
GRAMS = "stripe long, predictor long, fold long, counted binary"

# Minimum context counts for low, medium and high confidence.
_ACQUAINTANCE = (1, 6, 64)
_GROUPS_PER_TASK = 16
_KEYS_PER_ROW = 128
_DIGEST_BYTES_PER_STRIPE = 2**17


def context_keys(ngrams: np.ndarray, predictor: int) -> np.ndarray:
    """Return the lookup keys for the high and low nibbles of each n-gram's last byte."""
    high_keys = ngrams >> 8 << 7 | predictor
    return np.column_stack([high_keys, high_keys | ((ngrams >> 4 & 15) + 1) << 2])


def merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (values, counts) pairs into sorted distinct values and their total counts."""
    values, counts = map(np.concatenate, zip(*parts))
    # Multiple parts arrive presorted, and the stable sort merges sorted runs in linear time.
    order = np.argsort(values, stable=len(parts) > 1)
    values = values.take(order)
    runs = arrays.run_offsets(arrays.run_start_mask(values))
    return values.take(runs[:-1]), np.diff(
        arrays.sizes_to_offsets(counts.take(order)).take(runs)
    )


def pack_counts(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize sorted values and counts, using delta encoding and byte planes to compress well."""
    planes = []
    for column in (np.diff(values.view(np.uint64), prepend=np.uint64(0)), counts):
        downcast = column.astype(np.min_scalar_type(column.max()))
        planes.append(downcast.view(np.uint8).reshape(len(downcast), -1).T.copy())
    header = len(values).to_bytes(4) + bytes(map(len, planes))
    return header + pa.compress(np.concatenate(planes, axis=None), "zstd", asbytes=True)


def unpack_counts(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the values and counts written by `pack_counts`."""
    size = int.from_bytes(content[:4])
    widths = list(content[4:6])
    decompressed = pa.decompress(content[6:], size * sum(widths), "zstd", asbytes=True)
    deltas, counts = (
        np.stack(planes, axis=1).view(f"<u{len(planes)}").ravel()
        for planes in np.split(
            np.frombuffer(decompressed, np.uint8).reshape(-1, size), widths[:1]
        )
    )
    return np.cumsum(deltas, dtype=np.uint64), counts.astype(np.int64)


def partition_by_stripe(
    ngrams: np.ndarray, counts: np.ndarray, predictor: int, fold: int, num_stripes: int
) -> pa.RecordBatch:
    """Partition n-gram counts into one `GRAMS` row per non-empty stripe."""
    order, stripe_ids, offsets = _sort_by_stripe(ngrams >> 8, num_stripes)
    parts = [order[start:end] for start, end in zip(offsets, offsets[1:])]
    columns = {
        "stripe": stripe_ids,
        "predictor": np.full(len(stripe_ids), predictor),
        "fold": np.full(len(stripe_ids), fold),
        "counted": [pack_counts(ngrams[part], counts[part]) for part in parts],
    }
    return pa.record_batch(columns)


@dataclass(frozen=True)
class ContextTable:
    """Slots for all contexts: `frequent` ones in memory and the rest in the `stored` DataFrame.

    `slots` is indexed by (view, key). The first view covers all texts, and each other view holds
    out one fold. `stored` is None if all contexts fit in the broadcast. `shared_keys` is the
    broadcast of the frequent keys, reused by every pass over the texts.
    """

    frequent: _HashIndex
    slots: np.ndarray
    stored: DataFrame | None
    stripes: int
    shared_keys: Broadcast

    @classmethod
    def of(
        cls,
        ngrams: DataFrame,
        num_stripes: int,
        num_salts: int,
        max_broadcast_keys: int,
    ) -> ContextTable:
        """Build the table from `GRAMS` rows, with salted pre-aggregation if `num_salts` > 1."""

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (predictor, fold), ngram_counts in _sum_ngram_counts(batches).items():
                yield partition_by_stripe(*ngram_counts, predictor, fold, num_stripes)

        if num_salts > 1:
            salted = ngrams.withColumn("team", F.spark_partition_id() % num_salts)
            ngrams = salted.groupBy("stripe", "team").applyInArrow(pre_aggregate, GRAMS)
        schema = "stripe long, seen long, keys binary, " + ", ".join(
            f"view{view} binary" for view in range(1 + FOLDS)
        )
        summary = (
            _repartition_by_key(ngrams, "stripe", num_stripes)
            .groupBy("stripe")
            .applyInArrow(_summarize_stripe, schema)
        )
        stored = materialize(
            summary, compression="zstd", **{"parquet.block.size": str(8 * 2**20)}
        )

        histogram = stored.groupBy("seen").agg(F.sum(F.octet_length("keys"))).collect()
        frequencies, sizes = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
        )
        cutoff = int(
            frequencies[np.cumsum(sizes // 8) > max_broadcast_keys].max(initial=0)
        )
        frequent = stored.filter(F.col("seen") > cutoff).toArrow()
        key_index, order = _HashIndex.of(_binary_to_numpy(frequent["keys"], np.uint64))
        slots = np.zeros((1 + FOLDS, len(order) + 1, 16), np.int8)
        for view in range(1 + FOLDS):
            slots[view, :-1] = _binary_to_numpy(
                frequent[f"view{view}"], np.int8
            ).reshape(-1, 16)[order]
        rare = stored.filter(F.col("seen") <= cutoff) if cutoff else None
        return cls(
            key_index,
            slots,
            rare,
            num_stripes,
            _broadcast_compressed(ngrams.sparkSession, key_index),
        )

    def local(self, holdout_fold: int | None = None) -> ContextLookup:
        """Return an in-memory lookup of the broadcast contexts."""
        return ContextLookup(self.frequent, self.slots[_view_index(holdout_fold)])

    def map_bundles(
        self,
        df: DataFrame,
        num_bundles: int,
        digest: Callable[[pa.Table], bytes],
        keys: Callable[[bytes], Iterable[np.ndarray]],
        func: Callable[[pa.Table, bytes, ContextLookup], pa.Table],
        schema: StructType | str,
        holdout_fold: int | None = None,
    ) -> DataFrame:
        """Call `func` per `bundle` with its rows, their `digest` and a lookup of the digest's `keys`.

        Each digest is computed once and shuffled with the lookup requests under negative stripe IDs.
        """
        frequent = self.shared_keys
        num_stripes = self.stripes
        slots = _broadcast_compressed(
            df.sparkSession, self.slots[_view_index(holdout_fold)]
        )

        def build_lookup(rare: ContextLookup | None = None) -> ContextLookup:
            return ContextLookup(frequent.value, slots.value, rare)

        # Use about twice as many partitions as bundles so that few tasks get more than one bundle.
        groups = df.repartition(2 * num_bundles - 1, "bundle").groupBy("bundle")
        if self.stored is None:
            return groups.applyInArrow(
                lambda bundle: func(bundle, digest(bundle), build_lookup()), schema
            )

        def build_requests(bundle: pa.Table) -> pa.Table:
            bundle_id = bundle["bundle"][0].as_py()
            digest_bytes = digest(bundle)
            missing = [
                part[frequent.value.find(part) < 0] for part in keys(digest_bytes)
            ]
            missing = np.sort(np.concatenate(missing))
            missing = missing[arrays.run_start_mask(missing)]
            order, stripe_ids, offsets = _sort_by_stripe(missing >> 7, num_stripes)
            requested_keys = arrays.ragged_to_binary(missing[order], offsets)
            chunk_offsets = np.append(
                np.arange(0, len(digest_bytes), _DIGEST_BYTES_PER_STRIPE),
                len(digest_bytes),
            )
            chunks = arrays.ragged_to_binary(
                np.frombuffer(digest_bytes, np.uint8), chunk_offsets
            )
            columns = {
                "bundle": np.full(len(chunks) + len(stripe_ids), bundle_id),
                "stripe": np.append(
                    bundle_id + num_bundles * np.arange(-len(chunks), 0), stripe_ids
                ),
                "keys": pa.concat_arrays([chunks, requested_keys]),
            }
            return pa.table(columns)

        def process_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("stripe")
            num_chunks = np.count_nonzero(responses["stripe"].to_numpy() < 0)
            digest_bytes = b"".join(responses["keys"][:num_chunks].to_pylist())
            return func(
                bundle,
                digest_bytes,
                build_lookup(ContextLookup.of(responses[num_chunks:])),
            )

        requests = groups.applyInArrow(
            build_requests, "bundle long, stripe long, keys binary"
        )
        view = F.col(f"view{_view_index(holdout_fold)}").alias("slots")
        responses = (
            _repartition_by_key(requests, "stripe", num_stripes)
            .groupBy("stripe")
            .cogroup(self.stored.select("stripe", "keys", view).groupBy("stripe"))
            .applyInArrow(
                _answer, "bundle long, stripe long, keys binary, slots binary"
            )
        )
        return groups.cogroup(responses.groupBy("bundle")).applyInArrow(
            process_bundle, schema
        )


@dataclass(frozen=True)
class ContextLookup:
    """A lookup from the keys in `directory` to `slots`, with `rest` as an optional fallback.

    A key missing from both was never observed and maps to a trailing all-zero slot.
    """

    directory: _HashIndex
    slots: np.ndarray
    rest: ContextLookup | None = None

    @classmethod
    def of(cls, table: pa.Table) -> ContextLookup:
        """Build a lookup from a table with `keys` and `slots` columns."""
        key_index, order = _HashIndex.of(_binary_to_numpy(table["keys"], np.uint64))
        slots = np.zeros((len(order) + 1, 16), np.int8)
        slots[:-1] = (
            _binary_to_numpy(table["slots"], np.int8)
            .reshape(-1, 16)
            .take(order, axis=0)
        )
        return cls(key_index, slots)

    def read(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        indices = self.directory.find(keys)
        slots = self.slots.take(indices, axis=0)
        if self.rest is not None:
            missing = np.flatnonzero(indices < 0)
            slots.view("V16").put(
                missing, self.rest.read(keys.take(missing)).view("V16")
            )
        return slots


@dataclass(frozen=True)
class _HashIndex:
    """An index of `keys` sorted by hash, with a trailing sentinel and bucket offsets in `starts`."""

    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> tuple[_HashIndex, np.ndarray]:
        """Index distinct keys, returning the index and the permutation applied to the keys."""
        bits = len(keys).bit_length() + 1
        hashes = arrays.multiplicative_hash(keys, bits)
        order = np.argsort(hashes)
        starts = arrays.sizes_to_offsets(np.bincount(hashes, minlength=2**bits))
        return (
            cls(np.append(keys[order], np.uint64(2**64 - 1)), starts.astype(np.int32)),
            order,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        flat_keys = keys.ravel()
        hashes = arrays.multiplicative_hash(
            flat_keys, len(self.starts).bit_length() - 1
        )
        indices = self.starts.take(hashes)
        pending = np.flatnonzero(self.keys.take(indices) != flat_keys)
        probes = indices[pending]
        ends = self.starts.take(hashes[pending] + 1)
        indices[pending] = -1
        while len(pending):
            remaining = np.flatnonzero(probes + 1 < ends)
            pending = pending[remaining]
            probes = probes[remaining] + 1
            ends = ends[remaining]
            found = np.flatnonzero(self.keys.take(probes) == flat_keys[pending])
            indices[pending[found]] = probes[found]
        return indices.reshape(keys.shape)


@dataclass(frozen=True)
class _CompressedPickle:
    """A wrapper that is compressed when pickled and unpickles as the unwrapped `value`."""

    value: Any

    def __reduce__(self) -> tuple[Callable, tuple[bytes, int]]:
        pickled = pickle.dumps(self.value)
        return _unpickle_compressed, (
            pa.compress(pickled, "zstd", asbytes=True),
            len(pickled),
        )


def _unpickle_compressed(content: bytes, size: int) -> Any:
    return pickle.loads(pa.decompress(content, size, "zstd"))


def _broadcast_compressed(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast `value` compressed, because every executor writes the pickle to disk as is."""
    return spark.sparkContext.broadcast(_CompressedPickle(value))


def _view_index(holdout_fold: int | None) -> int:
    return 0 if holdout_fold is None else 1 + holdout_fold


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _repartition_by_key(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    num_partitions = max(
        shuffle_partitions(df.sparkSession), num_groups // _GROUPS_PER_TASK
    )
    return df.repartition(min(num_partitions, num_groups // 4 + 1), key)


def _sort_by_stripe(
    contexts: np.ndarray, num_stripes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the order that sorts contexts by stripe, the non-empty stripes and their offsets."""
    context_stripes = (arrays.splitmix64(contexts) % num_stripes).astype(
        np.min_scalar_type(num_stripes)
    )
    sizes = np.bincount(context_stripes)
    stripe_ids = np.flatnonzero(sizes)
    return (
        np.argsort(context_stripes, kind="stable"),
        stripe_ids,
        arrays.sizes_to_offsets(sizes[stripe_ids]),
    )


def _sum_ngram_counts(
    batches: Iterator[pa.RecordBatch],
) -> dict[tuple[int, int], tuple[np.ndarray, ...]]:
    """Return the distinct n-grams and their total counts for each (predictor, fold)."""
    parts = {}
    for batch in batches:
        for row in batch.to_pylist():
            ngram_counts = unpack_counts(row["counted"])
            parts.setdefault((row["predictor"], row["fold"]), []).append(ngram_counts)
        parts = {
            key: [merge_counts(ngram_counts)] for key, ngram_counts in parts.items()
        }
    return {key: ngram_counts[0] for key, ngram_counts in parts.items()}


def _summarize_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a stripe's keys and slots by descending count. `seen` is each row's highest count."""
    parts = []
    for (predictor, fold), (ngrams, occurrences) in _sum_ngram_counts(batches).items():
        nibbles = np.column_stack([ngrams >> 4 & 15, ngrams & 15]).astype(np.int64)
        parts.append(
            (
                context_keys(ngrams, predictor),
                16 * fold + nibbles,
                np.repeat(occurrences, 2),
            )
        )
    keys, cells, occurrences = (
        np.concatenate(column).ravel() for column in zip(*parts)
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    counts = np.bincount(
        cells * len(keys) + key_indices, occurrences, FOLDS * 16 * len(keys)
    )
    counts = counts.reshape(FOLDS, 16, -1)
    total_counts = counts.sum(axis=0)
    frequencies = total_counts.sum(axis=0).astype(np.int64)
    order = np.argsort(-frequencies, kind="stable")
    offsets = np.append(np.arange(0, len(keys), _KEYS_PER_ROW), len(keys))
    columns = {
        "stripe": np.full(len(offsets) - 1, key[0].as_py()),
        "seen": frequencies[order[offsets[:-1]]],
        "keys": arrays.ragged_to_binary(keys[order], offsets),
    }
    for view, holdout_counts in enumerate([0, *counts]):
        slots = _counts_to_slots(total_counts - holdout_counts).T[order].ravel()
        columns[f"view{view}"] = arrays.ragged_to_binary(slots, 16 * offsets)
    yield pa.record_batch(columns)


def _counts_to_slots(counts: np.ndarray) -> np.ndarray:
    """Convert each column of 16 nibble counts to a slot column."""
    slots = np.empty(counts.shape, np.int8)
    for num_nodes in (8, 4, 2, 1):
        odds = (counts[1::2] + 0.3) / (counts[::2] + 0.3)
        slots[num_nodes : 2 * num_nodes] = np.round(16 * np.log(odds)).clip(-127, 127)
        counts = counts[1::2] + counts[::2]
    slots[0] = np.searchsorted(_ACQUAINTANCE, counts[0], "right")
    return slots


def _answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the keys and slots that each bundle requested from a stripe, omitting unseen keys."""
    if not len(asked) or asked["stripe"][0].as_py() < 0:
        return asked.append_column("slots", pa.nulls(len(asked), pa.binary()))
    key_bytes, offsets = arrays.binary_to_ragged(asked["keys"].combine_chunks())
    lookup = ContextLookup.of(stored)
    keys = key_bytes.view(np.uint64)
    indices = lookup.directory.find(keys)
    found = np.flatnonzero(indices >= 0)
    slots = lookup.slots.take(indices[found], axis=0)
    offsets = np.searchsorted(found, offsets // 8)
    columns = {
        "bundle": asked["bundle"],
        "stripe": asked["stripe"],
        "keys": arrays.ragged_to_binary(keys[found], offsets),
        "slots": arrays.ragged_to_binary(slots.ravel(), 16 * offsets),
    }
    return pa.table(columns)
