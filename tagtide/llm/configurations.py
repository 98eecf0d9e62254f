"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one bin. The LP minimizes the total
number of configurations needed to cover each length's demand (Gilmore and Gomory, 1961).

It is solved by multiplicative weights. Each length's weight is the exponential of its dual price.
A configuration is used in proportion to the product of its lengths' weights, discounted for
unused capacity, and each step multiplies a weight by a power of the length's demand-to-coverage
ratio. A knapsack recurrence prices all configurations at once, using a sum in place of the usual
maximum. The discount is sharpened until only the highest-priced configurations contribute.

Runtime depends on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import concat_ranges

_SHARPNESS_GROWTH_FACTOR = 1.5
_STEPS_PER_SHARPNESS = 8
_LARGEST_LOG_WEIGHT = 200
# Rounding assigns each length in roughly this many lots, which limits the size of the plan.
_LOTS = 24


class Placement(NamedTuple):
    """An assignment of items of one `length` to `bins` consecutive bins starting at `first_bin`.

    Items are numbered from `first_item`. Each bin holds `each` items, contiguous from `offset`.
    """

    length: int
    first_item: int
    first_bin: int
    bins: int
    each: int
    offset: int


class Relaxation(NamedTuple):
    """A fractional packing into `bins` bins, represented by a weight per length."""

    log_weights: dict[int, float]
    log_discounts: np.ndarray
    bins: float


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Pack exactly `histogram[length]` items of each length, contiguously within each bin."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return []
    relaxation = solve_relaxation(demand)
    # The solver overestimates the bin count, so also try rounding with the lower bound.
    lower_bound = -(-int(demand @ np.arange(capacity + 1)) // capacity)
    bin_counts = sorted(
        {lower_bound, min(max(lower_bound, int(relaxation.bins)), int(demand.sum()))}
    )
    packings = (
        _round_relaxation(relaxation, demand, num_bins) for num_bins in bin_counts
    )
    return min(packings, key=_BinPool.used).placements


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    """Solve the LP relaxation for `demand[length]` items of each length up to the capacity."""
    capacity = len(demand) - 1
    sizes = np.arange(len(demand))
    lengths = np.flatnonzero(demand)
    volume = demand @ sizes / capacity
    # A run is `copies` items of length `lengths[length_idx]`, with total size `span`.
    length_idx = np.repeat(np.arange(len(lengths)), capacity // lengths)
    copies = concat_ranges(np.ones_like(lengths), capacity // lengths)
    span = copies * lengths[length_idx]
    log_weights = np.log(demand[lengths] / demand.sum())
    prev_log_weights = None
    sharpness = 2.0
    while True:
        discounts = np.exp(-sharpness * sizes / capacity)
        for _ in range(_STEPS_PER_SHARPNESS):
            run_weights = np.exp(copies * log_weights[length_idx])
            exact_sums = _knapsack_sums(
                np.bincount(span, run_weights * lengths[length_idx], capacity + 1)
            )
            discounted_sums = np.convolve(exact_sums, discounts)[: capacity + 1]
            item_sums = np.convolve(np.bincount(span, run_weights), discounted_sums)
            run_coverage = run_weights * discounted_sums[capacity - span]
            coverage = np.bincount(length_idx, run_coverage)
            # All weights update simultaneously, so damp each step by the expected items per bin.
            damping = (
                np.bincount(
                    length_idx,
                    copies * run_coverage + run_weights * item_sums[capacity - span],
                )
                / coverage
            )
            log_weights = (
                log_weights + np.log(demand[lengths] / volume / coverage) / damping
            )
        max_log_magnitude = max(np.log(exact_sums.max()), -log_weights.min())
        if sharpness >= 2 * capacity or max_log_magnitude > _LARGEST_LOG_WEIGHT:
            num_bins = volume * (discounted_sums[capacity] - discounts[capacity])
            log_weight_by_length = dict(zip(lengths.tolist(), log_weights))
            return Relaxation(
                log_weight_by_length, -sharpness * sizes / capacity, num_bins
            )
        momentum = 0 if prev_log_weights is None else log_weights - prev_log_weights
        log_weights, prev_log_weights, sharpness = (
            log_weights + momentum,
            log_weights,
            sharpness * _SHARPNESS_GROWTH_FACTOR,
        )


def _knapsack_sums(terms: np.ndarray) -> np.ndarray:
    """Return, for each size, the total weight of the configurations of exactly that size.

    `terms[span]` sums weight times item length over the runs of that span. Removing each run
    from a configuration in turn counts it once per unit of size, hence the division by size.
    """
    capacity = len(terms) - 1
    reversed_terms = terms[::-1].copy()
    sums = np.zeros(capacity + 1)
    sums[0] = 1
    for size in range(1, capacity + 1):
        sums[size] = sums[:size] @ reversed_terms[capacity - size : capacity] / size
    return sums


class _BinPool:
    """Bins grouped by residual capacity, stored as ranges of consecutive bin IDs."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.with_room = np.zeros(capacity + 1, np.int64)
        self.placed: dict[int, int] = defaultdict(int)
        self.placements: list[Placement] = []
        self._runs: dict[int, list[range]] = defaultdict(list)

    def used(self) -> int:
        return int(self.with_room[:-1].sum())

    def open(self, num_bins: int) -> None:
        first_bin = int(self.with_room.sum())
        self._runs[self.capacity].append(range(first_bin, first_bin + num_bins))
        self.with_room[self.capacity] += num_bins

    def fill(
        self, residual: int, num_bins: int, length: int, items_per_bin: int
    ) -> None:
        """Add `items_per_bin` items of `length` to `num_bins` bins with `residual` free space."""
        self.with_room[residual] -= num_bins
        self.with_room[residual - items_per_bin * length] += num_bins
        while num_bins:
            bin_range = self._runs[residual].pop()
            selected = bin_range[:num_bins]
            offset = self.capacity - residual
            if bin_range[num_bins:]:
                self._runs[residual].append(bin_range[num_bins:])
            self._runs[residual - items_per_bin * length].append(selected)
            self.placements.append(
                Placement(
                    length,
                    self.placed[length],
                    selected.start,
                    len(selected),
                    items_per_bin,
                    offset,
                )
            )
            self.placed[length] += items_per_bin * len(selected)
            num_bins -= len(selected)

    def best_fit(self, length: int, num_items: int) -> None:
        """Place items of `length` in the fullest bins they fit until `num_items` are placed."""
        while remaining := num_items - self.placed[length]:
            if not self.with_room[length:].any():
                self.open(-(-remaining // (self.capacity // length)))
            residual = length + int(np.flatnonzero(self.with_room[length:])[0])
            items_per_bin = min(residual // length, remaining)
            self.fill(
                residual,
                min(remaining // items_per_bin, int(self.with_room[residual])),
                length,
                items_per_bin,
            )


def _round_relaxation(
    relaxation: Relaxation, demand: np.ndarray, num_bins: int
) -> _BinPool:
    """Assign items, longest first, to `num_bins` bins in the proportions of the relaxation.

    Items left over after rounding are placed by best fit, opening new bins if needed.
    """
    pool = _BinPool(len(demand) - 1)
    pool.open(num_bins)
    for length, log_copies, log_completions in reversed(
        _completion_log_weights(relaxation, demand)
    ):
        num_items = int(demand[length])
        residuals = length + np.flatnonzero(pool.with_room[length:])
        slack = residuals[:, None] - length * np.arange(len(log_copies))
        logits = np.where(
            slack >= 0, log_copies + log_completions[np.maximum(slack, 0)], -np.inf
        )
        allocations = _allocate_bin_counts(
            logits, pool.with_room[residuals], num_items
        )[:, 1:].T
        lot_sizes = np.minimum(-(-num_items // _LOTS), pool.with_room[residuals])
        lot_counts = np.diff(
            np.round(np.cumsum(allocations / lot_sizes)), prepend=0
        ).reshape(allocations.shape)
        for row, column in zip(*np.nonzero(lot_counts)):
            residual = int(residuals[column])
            items_per_bin = int(row) + 1
            max_bins = min(
                pool.with_room[residual],
                (num_items - pool.placed[length]) // items_per_bin,
            )
            pool.fill(
                residual,
                int(min(lot_counts[row, column] * lot_sizes[column], max_bins)),
                length,
                items_per_bin,
            )
        pool.best_fit(length, num_items)
    return pool


def _completion_log_weights(
    relaxation: Relaxation, demand: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return `(length, log_copies, log_completions)` for each length.

    `log_copies[n]` is the log weight of n items of that length. `log_completions[residual]` is
    the log weight of filling that residual capacity with shorter items.
    """
    capacity = len(demand) - 1
    discounted_sums = np.exp(relaxation.log_discounts)
    results = []
    for length, log_weight in relaxation.log_weights.items():
        multiplicities = np.arange(min(capacity // length, demand[length]) + 1)
        log_copies = multiplicities * log_weight
        log_completions = np.log(
            discounted_sums,
            where=discounted_sums > 0,
            out=relaxation.log_discounts.copy(),
        )
        results.append((length, log_copies, log_completions))
        prev_sums = discounted_sums.copy()
        for copies in multiplicities[1:]:
            discounted_sums[copies * length :] += (
                np.exp(log_copies[copies]) * prev_sums[: -copies * length]
            )
    return results


def _allocate_bin_counts(
    logits: np.ndarray, bin_counts: np.ndarray, num_items: int
) -> np.ndarray:
    """Return how many bins of each residual capacity receive 0, 1, 2, ... items.

    The counts are fractional and exponentially tilted to place about `num_items` items in total.
    """
    multiplicities = np.arange(logits.shape[1])
    tilt = 0.0
    for iteration in range(30):
        tilted_logits = logits + tilt * multiplicities
        probs = np.exp(tilted_logits - tilted_logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        means = probs @ multiplicities
        error = num_items - bin_counts @ means
        variance = bin_counts @ (probs @ multiplicities**2 - means**2)
        if abs(error) < 0.3 + num_items / 1000:
            break
        tilt += np.clip(error / max(variance, 1e-9), -2, 2) * 0.9**iteration
    return bin_counts[:, None] * probs
