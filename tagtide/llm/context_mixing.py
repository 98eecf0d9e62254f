"""Text scoring with online logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

Each bit of a text is predicted from corpus-wide counts for several exact contexts: the previous
one, three and five bytes, and the current word prefix. A mixer takes a weighted sum of these
predictions as log odds, using a weight set that a gate selects by each context's confidence level.
An adaptive probability map (APM) then calibrates the sum. During scoring, per-text weights are also
learned online from the text's earlier bits. A text's score is the total coding cost of its bits.

Tables are stored per nibble: a slot summarizes the counts of the 16 values that can follow a
context, which determine the counts for their four bits. All log odds are relative to the observed
bit. The mixer and APM are symmetric in sign, so this saves work without leaking the bit.

Texts are hashed into blocks, and blocks are grouped into bundles. The blocks of a bundle share many
contexts, so lookups are done once per bundle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm import arrays
from tagtide.llm.context_tables import (
    FOLDS,
    GRAMS,
    ContextTable,
    ContextLookup,
    context_keys,
    pack_counts,
    partition_by_stripe,
    merge_counts,
    unpack_counts,
)
from tagtide.llm.corpus import make_text_udf, prepare_workers
from tagtide.scratch import materialize
from tagtide.session import default_settings

ORDERS = (1, 3, 5)
PREDICTORS = len(ORDERS) + 1
MAX_SLOT_BITS = 18
# Upper bound on the amount of text whose counts a single task aggregates.
BYTES_PER_TEAM = 2**36

# This byte never occurs in valid UTF-8.
_END_OF_TEXT = 0xFF
_GATES = 2 * 4 ** (PREDICTORS - 1)
_MAP_STEPS = 16
_LEARNING_STEPS = 256
# Maximum occurrences per training sample. Frequent events are split so that none dominates a step.
_LOT = 64
_LEAST_STRIPES = 256
_BYTES_PER_STRIPE = 8 * 2**20
# Bound task memory by limiting a bundle's text size and the distinct events in its blocks.
_BLOCKS_PER_BUNDLE = 16
_EVENTS_PER_BUNDLE = 6_000_000
# Sentinel block ID for the event counts of an entire bundle.
_ALL_BLOCKS = -1
_TALLIES = "fold long, bundle long, block long, counted binary"
# Clean up the shuffle files of each training pass before the next one starts.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SEGMENT_BYTES = 128
# Chunk sizes are chosen to fit in a core's CPU cache.
_SEGMENTS_AT_ONCE = 24
_EVENTS_AT_ONCE = 4096
_LOOKUPS_AT_ONCE = 2**16
# Quantization scales of the predictor and mixer log odds that feed the per-text weights.
_UNITS = np.array([1 / 16] * PREDICTORS + [1 / 7], np.float32)
# Sentinel event for the positions between texts.
_PADDING = np.uint64(2**64 - 1)

# For each nibble value, the slot indices and signs of the log odds of its four bits.
_NODES = (16 + np.arange(16)[:, None]) >> (4 - np.arange(4))
_SIGNS = (2 * (np.arange(16)[:, None] >> (3 - np.arange(4)) & 1) - 1).astype(np.int8)
# The same for the eight bits of each byte, across the slots of its two nibbles.
_HALVES = np.column_stack(np.divmod(np.arange(256), 16))
_BYTE_NODES = (_NODES[_HALVES] + [[0], [16]]).reshape(-1, 8)
_BYTE_SIGNS = _SIGNS[_HALVES].reshape(-1, 8)


def _extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as fixed-size segments of events, and each text's segment offsets.

    An event is a byte plus the preceding bytes that its contexts use (up to seven), packed into one
    integer. Most events repeat, so values that depend only on the event are computed once for each.
    """
    text_bytes, offsets = arrays.binary_to_ragged(pc.ascii_lower(texts))
    sizes = np.diff(offsets) + 1
    # Pad each text with at least seven zeros so it cannot leak into the next text's contexts.
    segment_offsets = arrays.sizes_to_offsets(-(-(sizes + 7) // _SEGMENT_BYTES))
    run_lengths = np.column_stack(
        [sizes, np.diff(segment_offsets) * _SEGMENT_BYTES - sizes]
    )
    is_text = np.repeat(np.tile([True, False], len(sizes)), run_lengths.ravel())
    padded = np.zeros(7 + len(is_text), np.uint8)
    padded[7:][is_text] = np.insert(text_bytes, offsets[1:], _END_OF_TEXT)

    events = np.ndarray(len(is_text), "<u8", padded, strides=1).copy()
    is_letter = padded >= ord("a")
    in_word = is_text.copy()
    for lag in range(1, 8):
        in_word &= is_letter[7 - lag : -lag]
        if lag > max(ORDERS):
            events.view(np.uint8)[7 - lag :: 8] = padded[7 - lag : -lag] * in_word.view(
                np.uint8
            )
    events[~is_text] = _PADDING
    return events.reshape(-1, _SEGMENT_BYTES), segment_offsets


class _EventIndex:
    """A hash table mapping distinct events to IDs, with the fastest lookups for earlier events.

    An event that collides with an earlier one is rehashed into a smaller overflow table.
    """

    def __init__(self, events: np.ndarray, ids: np.ndarray) -> None:
        self.bits = len(events).bit_length()
        buckets = arrays.multiplicative_hash(events, self.bits)
        entries = np.column_stack([events, ids])
        first_in_bucket = np.zeros(2**self.bits, np.int32)
        first_in_bucket.put(buckets[::-1], np.arange(len(events), dtype=np.int32)[::-1])
        self.table = entries.take(first_in_bucket, axis=0)
        collisions = np.flatnonzero(
            first_in_bucket.take(buckets) != np.arange(len(events))
        )
        self.rest = (
            _EventIndex(arrays.splitmix64(events[collisions]), ids[collisions])
            if len(collisions)
            else None
        )

    def find(self, events: np.ndarray) -> np.ndarray:
        """Return the ID of each event."""
        entries = self.table.take(arrays.multiplicative_hash(events, self.bits), axis=0)
        ids = entries[..., 1].copy()
        misses = np.flatnonzero(entries[..., 0] != events)
        if len(misses):
            if self.rest is None:
                raise RuntimeError(
                    "the rows changed between two readings; materialize them first"
                )
            ids.put(misses, self.rest.find(arrays.splitmix64(events.take(misses))))
        return ids


def _count_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct events of the texts and their counts."""
    events = _extract_events(texts)[0].ravel()
    events.sort()
    runs = arrays.run_offsets(
        arrays.run_start_mask(events[: np.searchsorted(events, _PADDING)])
    )
    return events.take(runs[:-1]), np.diff(runs).astype(np.int32)


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in arrays.chunk_text_batches([pa.record_batch({"text": texts})])
    )


def _merged(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge event counts, replacing the events in `parts` in place with indices into the result."""
    distinct = np.concatenate([events for events, _ in parts])
    distinct.sort()
    distinct = distinct.take(np.flatnonzero(arrays.run_start_mask(distinct)))
    totals = np.zeros(len(distinct), np.int64)
    for i, (events, counts) in enumerate(parts):
        parts[i] = indices, _ = np.searchsorted(distinct, events), counts
        np.add.at(totals, indices, counts.astype(np.int64))
    return distinct, totals


def _count_events_chunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count events like `_count_events`, extracting one chunk at a time to limit memory use."""
    return _merged([_count_events(chunk) for chunk in _chunk_texts(texts)])


def _extract_ngrams(events: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each predictor's n-grams and their offsets into the sorted `events`.

    An n-gram is a context followed by its next byte. Events sort by their most recent bytes first,
    so events that share an n-gram are contiguous.
    """
    word_bytes, in_word = np.uint8(0), True
    for lag in range(1, 8):
        in_word = in_word & (events.view(np.uint8)[7 - lag :: 8] >= ord("a"))
        word_bytes = word_bytes + in_word
    for length in (*ORDERS, word_bytes):
        unused_bits = 56 - 8 * length
        offsets = arrays.run_offsets(
            arrays.run_start_mask(events >> unused_bits << unused_bits)
        )
        first_events = events.take(offsets[:-1])
        unused_bits = (
            unused_bits.take(offsets[:-1]) if length is word_bytes else unused_bits
        )
        yield first_events << 8 >> (unused_bits + 8) << 8 | first_events >> 56, offsets


def _iter_lookup_keys(tally: bytes) -> Iterator[np.ndarray]:
    events = unpack_counts(tally)[0]
    for chunk in _iter_slices(len(events), _LOOKUPS_AT_ONCE):
        for predictor, (ngrams, _) in enumerate(_extract_ngrams(events[chunk])):
            yield context_keys(ngrams, predictor)


def _predict_log_odds(
    events: np.ndarray, lookup: ContextLookup
) -> tuple[np.ndarray, np.ndarray]:
    """Return log odds by (predictor, event) and gates by (event, nibble) for sorted events.

    The log odds of a byte's bits are quantized to units of 1/16 and packed into one integer.
    """
    log_odds = np.empty((PREDICTORS, len(events)), np.int64)
    gates = np.zeros((len(events), 2), np.int8)
    gates[:, 1] = 1
    for chunk in _iter_slices(len(events), _LOOKUPS_AT_ONCE):
        for predictor, (ngrams, offsets) in enumerate(_extract_ngrams(events[chunk])):
            slots = lookup.read(context_keys(ngrams, predictor))
            ngram_indices = arrays.offsets_to_row_indices(offsets)
            last_bytes = ngrams.astype(np.uint8)
            signed = np.empty((len(ngrams), 8), np.int8)
            runs = arrays.run_offsets(arrays.run_start_mask(last_bytes))
            for byte, run in zip(last_bytes[runs[:-1]], map(slice, runs, runs[1:])):
                signed[run] = (
                    slots[run].reshape(-1, 32)[:, _BYTE_NODES[byte]] * _BYTE_SIGNS[byte]
                )
            log_odds[predictor, chunk] = signed.view(np.int64).take(ngram_indices)
            if predictor:
                gates[chunk] = 4 * gates[chunk] + slots[..., 0].take(
                    ngram_indices, axis=0
                )
    return log_odds, gates


def _unpack_log_odds(packed: np.ndarray) -> np.ndarray:
    """Unpack log odds into an array indexed by (predictor, event, nibble, bit)."""
    return packed.view(np.int8).reshape(PREDICTORS, -1, 2, 4).astype(np.float32)


@dataclass(frozen=True)
class Mixer:
    """A mixer with `weights` by (predictor, gate, bit) and APM `gains` by log-odds magnitude."""

    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def shifted(cls, deltas: np.ndarray | float = 0.0) -> Mixer:
        """Create a mixer from uniform weights and unit gains, plus `deltas` in that order."""
        values = np.append(
            np.full(PREDICTORS * _GATES * 4, 1 / PREDICTORS), np.ones(_MAP_STEPS)
        )
        weights, gains = np.split((values + deltas).astype(np.float32), [-_MAP_STEPS])
        return cls(weights.reshape(PREDICTORS, _GATES, 4), gains)

    @classmethod
    def learn(
        cls, all_log_odds: np.ndarray, all_gates: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Run one online AdaGrad pass over a block, given its events' log odds, gates and counts.

        Returns the change (`shift`) in each `parameter` and its gradient norm (`evidence`).
        """
        mixer, initial = cls.shifted(), cls.shifted()
        params = [*mixer.weights.reshape(PREDICTORS, -1), mixer.gains]
        squared_grads = [np.zeros(len(param)) for param in params]
        repeats = -(-counts // _LOT)
        shuffled = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(counts)), repeats)
        )
        sample_weights = (counts / repeats).astype(np.float32)[shuffled]
        batch_size = max(len(shuffled) // _LEARNING_STEPS, 64)
        all_log_odds = all_log_odds.take(shuffled, axis=0)
        all_gates = all_gates.take(shuffled, axis=0)
        weight_indices = np.arange(4 * _GATES).reshape(_GATES, 4)
        for batch in _iter_slices(len(shuffled), batch_size):
            log_odds = _unpack_log_odds(all_log_odds[batch].T.copy())
            gates = all_gates[batch].astype(np.int64)
            mixed, bins, calibrated = mixer.mix(log_odds, gates)
            errors = (1 - np.tanh(calibrated / 2)) * (sample_weights[batch] / 2).repeat(
                8
            ).reshape(-1, 2, 4)
            param_indices = [weight_indices.take(gates, axis=0)] * PREDICTORS + [bins]
            grad_terms = (*log_odds * (errors / 16), mixed * errors)
            for param, squared_grad, indices, terms in zip(
                params, squared_grads, param_indices, grad_terms
            ):
                grad = np.bincount(indices.ravel(), terms.ravel(), len(param))
                squared_grad += grad**2
                param += 0.08 * grad / np.sqrt(25 + squared_grad)
        deltas = np.append(mixer.weights - initial.weights, mixer.gains - initial.gains)
        grad_norms = np.sqrt(np.concatenate(squared_grads))
        return pa.table(
            {"parameter": range(len(deltas)), "shift": deltas, "evidence": grad_norms}
        )

    def mix(self, log_odds: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mixed log odds, APM bin and calibrated log odds for each bit."""
        weights = self.weights.take(gates, axis=1)
        mixed = np.einsum("p...,p...->...", log_odds, weights) / 16
        bins = np.minimum(np.abs(mixed) * 2, _MAP_STEPS - 1).astype(np.int64)
        return mixed, bins, mixed * self.gains.take(bins)

    def bits(
        self, lookup: ContextLookup, batch: pa.Array, tally: bytes | None = None
    ) -> pa.Array:
        """Return the bit cost of each text with its end marker. `tally` avoids an event recount."""
        distinct, counts = (
            _count_events_chunked(batch) if tally is None else unpack_counts(tally)
        )
        # Put frequent events first for cache locality.
        order = np.argsort(~np.minimum(counts, 255).astype(np.uint8), kind="stable")
        order = np.append(len(order), order)
        inputs = self._inputs(distinct, lookup).take(order, axis=0)
        ids = np.arange(len(order), dtype=np.uint64)
        costs = []
        event_index = _EventIndex(np.append(distinct, _PADDING).take(order), ids)
        for events, segment_offsets in map(_extract_events, _chunk_texts(batch)):
            event_ids = np.empty(events.shape, np.int32)
            for chunk in _iter_slices(len(events), _LOOKUPS_AT_ONCE // _SEGMENT_BYTES):
                event_ids[chunk] = event_index.find(events[chunk])
            costs.append(_adaptive_costs(inputs, event_ids, segment_offsets))
        return pa.array(np.concatenate(costs))

    def _inputs(self, events: np.ndarray, lookup: ContextLookup) -> np.ndarray:
        """Return the int8 log odds of each event's bits from each predictor and from the mixer.

        A trailing row of zeros represents padding, which adds no cost or gradient.
        """
        log_odds, gates = _predict_log_odds(events, lookup)
        inputs = np.zeros((len(events) + 1, len(_UNITS)), np.int64)
        for chunk in _iter_slices(len(events), _EVENTS_AT_ONCE):
            calibrated = self.mix(_unpack_log_odds(log_odds[:, chunk]), gates[chunk])[2]
            calibrated = (
                np.round(calibrated / _UNITS[-1]).clip(-127, 127).astype(np.int8)
            )
            for column, packed in enumerate(
                [*log_odds[:, chunk], calibrated.ravel().view(np.int64)]
            ):
                inputs[:-1][chunk, column] = packed
        return inputs


def _adaptive_costs(
    inputs: np.ndarray, event_ids: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return each text's bit cost. Segments of `event_ids` index rows of `inputs`; 0 is padding.

    Per-text weights are updated each time the processed prefix doubles in length.
    """
    text_ids = arrays.offsets_to_row_indices(segment_offsets)
    stages = np.log2(np.arange(len(text_ids)) - segment_offsets[text_ids] + 1).astype(
        int
    )
    costs = np.zeros(len(segment_offsets) - 1)
    weights = np.zeros((len(costs), len(_UNITS)), np.float32)
    weights[:, -1] = 1
    max_log_odds = np.full((_SEGMENTS_AT_ONCE, 1, 8 * _SEGMENT_BYTES), 20, np.float32)
    for stage in range(stages.max() + 1):
        grads = np.zeros_like(weights)
        active = np.flatnonzero(stages == stage)
        segment_costs = np.empty(len(active))
        segment_grads = np.empty((len(active), len(_UNITS), 1), np.float32)
        neg_weights = (-_UNITS * weights)[text_ids[active], None]
        active_event_ids = event_ids[active]
        for chunk in _iter_slices(len(active), _SEGMENTS_AT_ONCE):
            rows = inputs.take(active_event_ids[chunk], axis=0)
            log_odds = rows.swapaxes(1, 2).copy().view(np.int8).astype(np.float32)
            odds = neg_weights[chunk] @ log_odds
            np.exp(np.minimum(odds, max_log_odds[: len(odds)], out=odds), out=odds)
            odds.reshape(-1, 8)[np.flatnonzero(active_event_ids[chunk] == 0)] = 0
            inverse_probs = 1 + odds
            np.matmul(
                log_odds,
                np.divide(odds, inverse_probs, out=odds).mT,
                out=segment_grads[chunk],
            )
            segment_costs[chunk] = np.log2(inverse_probs, out=odds).sum(axis=(1, 2))
        np.add.at(costs, text_ids[active], segment_costs)
        np.add.at(grads, text_ids[active], segment_grads[..., 0])
        updates = 0.1 * _UNITS * grads / (_SEGMENT_BYTES * 2**stage + 512)
        weights += updates.clip(-0.1, 0.1)
    return costs


@dataclass(frozen=True)
class ContextMixingModel:
    """A byte-level language model over ASCII-lowercased text."""

    contexts: ContextTable
    mixer: Mixer

    @classmethod
    def fit(
        cls, documents: DataFrame, max_slot_bits: int = MAX_SLOT_BITS
    ) -> ContextMixingModel:
        """Fit the model on `text`, treating nulls as empty and counting every duplicate.

        Counts are exact for every context. At most `PREDICTORS` * 2 ** `max_slot_bits` contexts are
        broadcast and the rest are joined, which does not affect scores. The mixer's initial weights
        are cross-fitted on all texts: each of two hash-based folds is predicted from the other's
        counts. With an empty corpus, every byte costs eight bits.
        """
        prepare_workers(documents.sparkSession)
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        total_bytes = _total_text_size(documents)
        fold = F.pmod(F.xxhash64(text), F.lit(FOLDS))
        num_blocks = _block_count(total_bytes // FOLDS)
        texts = documents.select(
            text.alias("text"), fold.alias("fold"), _block_id(num_blocks)
        )
        texts, num_bundles = _assign_bundles(texts, num_blocks)
        num_stripes = max(_LEAST_STRIPES, total_bytes // _BYTES_PER_STRIPE)
        num_salts = total_bytes // BYTES_PER_TEAM + 1
        with default_settings(documents.sparkSession, _FREE_SHUFFLES):
            event_counts = _build_event_counts(texts, num_bundles)
            bundle_counts = event_counts.filter(F.col("block") == _ALL_BLOCKS)
            ngrams = bundle_counts.mapInArrow(
                partial(_count_ngrams, num_stripes), GRAMS
            )
            contexts = ContextTable.of(
                ngrams, num_stripes, num_salts, PREDICTORS * 2**max_slot_bits
            )
            return cls(contexts, _fit_mixer(event_counts, num_bundles, contexts))

    def bits(self, batch: pa.Array) -> pa.Array:
        """Return the bit cost of each text with its end marker. Rare contexts need a Spark job."""
        if self.contexts.stored is None:
            return self.mixer.bits(self.contexts.local(), batch)
        texts = pa.table(
            {"number": np.arange(len(batch)), "text": batch.cast(pa.string())}
        )
        scored = score_texts(
            self.contexts.stored.sparkSession.createDataFrame(texts), self
        )
        return (
            scored.select("number", "bits")
            .toArrow()
            .sort_by("number")["bits"]
            .combine_chunks()
        )


def score_texts(documents: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add `bits`, `bits_per_byte` and `log10_probability` columns, computed over each full text.

    The end marker counts as a byte, so a null or empty text has length one. A row's score depends
    only on its own text. If the model is too large to broadcast, the rows are shuffled to join with
    its rare contexts, and `documents` must be deterministic across reads.
    """
    if model.contexts.stored is None:
        cost_fn = partial(model.mixer.bits, model.contexts.local())
        bits = make_text_udf(documents.sparkSession, cost_fn, "double")("text")
        scored = documents.withColumn("bits", bits)
    else:
        scored = _score_in_bundles(documents, model.contexts, model.mixer)
    bits = F.col("bits")
    return scored.withColumns(
        {
            "bits_per_byte": bits / _text_size(),
            "log10_probability": -bits * math.log10(2),
        }
    )


def _score_in_bundles(
    documents: DataFrame, contexts: ContextTable, mixer: Mixer
) -> DataFrame:
    def count_bundle_events(bundle: pa.Table) -> bytes:
        return pack_counts(
            *_count_events_chunked(bundle["text"].fill_null("").unique())
        )

    def score_bundle(
        bundle: pa.Table, packed_counts: bytes, lookup: ContextLookup
    ) -> pa.Table:
        texts = bundle["text"].combine_chunks().fill_null("").dictionary_encode()
        bits = mixer.bits(lookup, texts.dictionary, packed_counts).take(texts.indices)
        return bundle.select(["row", "text"]).append_column("bits", bits)

    num_blocks = _block_count(_total_text_size(documents))
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    bundled, num_bundles = _assign_bundles(
        documents.select(row, "text", _block_id(num_blocks)), num_blocks
    )
    schema = StructType(
        [bundled.schema["row"], *StructType.fromDDL("text string, bits double")]
    )
    output_row = (
        F.col("row").withField("text", F.col("text")).withField("bits", F.col("bits"))
    )
    scored = contexts.map_bundles(
        bundled,
        num_bundles,
        count_bundle_events,
        _iter_lookup_keys,
        score_bundle,
        schema,
    )
    return scored.select(output_row.alias("row")).select("row.*")


def _build_event_counts(texts: DataFrame, num_bundles: int) -> DataFrame:
    """Materialize event counts per (fold, bundle) and per block, indexed into the bundle's events.

    Training needs only these counts, so it extracts each text's events just once.
    """

    def count_bundle_events(key: tuple[pa.Scalar, ...], bundle: pa.Table) -> pa.Table:
        block_ids = bundle["block"].unique().to_pylist()
        bundle_texts = bundle["text"]
        parts = [
            bundle_texts.filter(pc.equal(bundle["block"], block_id))
            for block_id in block_ids
        ]
        parts = [_count_events(part.combine_chunks()) for part in parts]
        bundle_counts = _merged(parts)
        columns = {
            "fold": [key[0].as_py()] * (len(block_ids) + 1),
            "bundle": [key[1].as_py()] * (len(block_ids) + 1),
            "block": [_ALL_BLOCKS, *block_ids],
            "counted": [
                pack_counts(*event_counts) for event_counts in (bundle_counts, *parts)
            ],
        }
        return pa.table(columns)

    groups = texts.repartition(2 * FOLDS * num_bundles, "fold", "bundle").groupBy(
        "fold", "bundle"
    )
    return materialize(
        groups.applyInArrow(count_bundle_events, _TALLIES), compression="none"
    )


def _get_bundle_counts(tallies: pa.Table) -> bytes:
    return tallies["counted"][pc.index(tallies["block"], _ALL_BLOCKS).as_py()].as_py()


def _train_block_mixers(
    tallies: pa.Table, whole: bytes, lookup: ContextLookup
) -> pa.Table:
    """Train a mixer on each block of a bundle held out from `lookup`, and return the updates."""
    log_odds, gates = _predict_log_odds(unpack_counts(whole)[0], lookup)
    log_odds, updates = log_odds.T.copy(), []
    for packed_counts in tallies["counted"].filter(
        pc.not_equal(tallies["block"], _ALL_BLOCKS)
    ):
        indices, counts = (
            column.view(np.int64) for column in unpack_counts(packed_counts.as_py())
        )
        updates.append(
            Mixer.learn(
                log_odds.take(indices, axis=0), gates.take(indices, axis=0), counts
            )
        )
    return pa.concat_tables(updates)


def _fit_mixer(tallies: DataFrame, num_bundles: int, contexts: ContextTable) -> Mixer:
    """Train one mixer per block and average their parameters, weighted by `evidence`."""
    schema = "parameter long, shift float, evidence double"
    updates = []
    for fold in range(FOLDS):
        fold_counts = tallies.filter(F.col("fold") == fold).drop("fold")
        updates.append(
            contexts.map_bundles(
                fold_counts,
                num_bundles,
                _get_bundle_counts,
                _iter_lookup_keys,
                _train_block_mixers,
                schema,
                fold,
            )
        )
    mean = F.try_divide(F.sum(F.col("shift") * F.col("evidence")), F.sum("evidence"))
    means = (
        reduce(DataFrame.union, updates)
        .groupBy("parameter")
        .agg(F.zeroifnull(mean))
        .collect()
    )
    return Mixer.shifted(np.array([delta for _, delta in sorted(means)] or 0.0))


def _text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def _total_text_size(documents: DataFrame) -> int:
    return documents.agg(F.sum(_text_size())).first()[0] or 1


def _block_count(size: int) -> int:
    return size // arrays.CHUNK_BYTES + 1


def _block_id(num_blocks: int) -> Column:
    """Return a `block` column that hashes the full row to spread duplicate texts across blocks."""
    row_hash = F.xxhash64(
        F.struct("*").withField("text", F.xxhash64("text")).cast("string")
    )
    return F.pmod(row_hash, F.lit(num_blocks)).alias("block")


def _assign_bundles(df: DataFrame, num_blocks: int) -> tuple[DataFrame, int]:
    """Return `df` with a `bundle` column derived from `block`, and the number of bundles.

    A higher ratio of distinct events in a small sample gives smaller bundles. Scores are unaffected.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks_per_bundle = min(_BLOCKS_PER_BUNDLE, num_blocks // (2 * cores))
    if blocks_per_bundle > 1:
        sample = df.sample(1 / num_blocks, seed=0).select(
            F.substring("text", 1, arrays.CHUNK_BYTES)
        )
        events, counts = _count_events(sample.toArrow()[0].combine_chunks())
        distinct_ratio = (len(events) + 1) / (counts.sum() + 1)
        blocks_per_bundle = min(
            blocks_per_bundle,
            int(_EVENTS_PER_BUNDLE / (distinct_ratio * arrays.CHUNK_BYTES)),
        )
    num_bundles = -(-num_blocks // max(blocks_per_bundle, 1))
    return df.withColumn("bundle", F.col("block") % num_bundles), num_bundles


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _count_ngrams(
    stripes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each row of event counts to n-gram counts, partitioned by stripe."""
    for record in (row for batch in batches for row in batch.to_pylist()):
        events, counts = unpack_counts(record["counted"])
        cumulative_counts = arrays.sizes_to_offsets(counts)
        for predictor, (ngrams, offsets) in enumerate(_extract_ngrams(events)):
            ngram_counts = merge_counts(
                [(ngrams, np.diff(cumulative_counts.take(offsets)))]
            )
            yield partition_by_stripe(*ngram_counts, predictor, record["fold"], stripes)
