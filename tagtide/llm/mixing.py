"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent: 1 preserves the original proportions
and 0 weights all sources equally. The exponent is found by bisection, flattening the weights until
they reach the target entropy or the smallest source would exceed the epoch limit. Each source then
fills its token quota with full epochs over its documents, followed by one partial epoch. Documents
are grouped into blocks, whose order is permuted for each epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.scratch import (
    MaterializedResult,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)

# A single task sorts each source's blocks, so cap their count and let the block size grow instead.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    target_entropy: target entropy of the weights, as a fraction of the entropy of uniform weights.
    max_epochs: maximum number of epochs per source. Takes precedence over `target_entropy`.
    budget: the mixture's token count as a multiple of the corpus token count.
    """

    target_entropy: float = 0.999
    max_epochs: float = 2.0
    budget: float = 1.0
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and at most max_epochs")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Find the sampling exponent given `source_counts[i]` sources of `sizes[i]` tokens each."""

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (source_counts @ sizes**exponent)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy < self.target_entropy * np.log(source_counts.sum())

        def is_within_epoch_limit(exponent: float) -> bool:
            epochs = (
                self.budget
                * (source_counts @ sizes)
                * compute_weights(exponent)
                / sizes
            )
            return epochs.max() <= self.max_epochs

        return (
            max(
                _find_min_exponent(is_below_target_entropy),
                _find_min_exponent(is_within_epoch_limit),
            )
            if len(sizes)
            else 1.0
        )


def compute_source_weights(source_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's sampling `weight` and token `quota`, based on its `tokens` count.

    Only distinct source sizes are collected to the driver; there are fewer than
    sqrt(2 * total tokens) of them.
    """
    histogram = np.array(
        sorted(source_sizes.groupBy("tokens").count().collect()), float
    )
    tokens, source_counts = histogram.reshape(-1, 2).T
    exponent = config.exponent(tokens, source_counts)
    weight = F.pow("tokens", exponent) / float(source_counts @ tokens**exponent)
    target_tokens = F.round(weight * float(config.budget * (source_counts @ tokens)))
    quota = F.least(target_tokens, F.col("tokens") * config.max_epochs).cast("long")
    return source_sizes.withColumns({"weight": weight, "quota": quota})


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with `epoch`, `source_weight` and `position`.

    Sorting by `position` (0 to 1) interleaves the blocks of all sources evenly. A source never
    exceeds its quota and falls short by less than one document; duplicate rows are included or
    excluded together. The result depends on the seed but not on the input row order.

    token_count: tokens per document, by default the word count plus one. Nulls and values below 1
        are treated as 1.

    A null `source` is treated as a separate source. Texts are shuffled only if there are too many
    sources to broadcast.
    """
    if token_count is None:
        token_count = F.regexp_count("text", F.lit(r"\S+")) + 1
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot")
    size = F.greatest(token_count.cast("long"), F.lit(1)).alias("size")
    doc_sizes = materialize(documents.select(source_key, doc_hash, size))

    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    )
    num_blocks = F.least(
        F.ceil(F.col("tokens") / config.block_tokens), F.lit(MAX_BLOCKS)
    )
    quotas = materialize_with_metrics(
        compute_source_weights(source_sizes, config).select(
            "source",
            "weight",
            F.expr("quota div tokens").alias("passes"),
            (F.col("quota") % F.col("tokens")).alias("rest"),
            num_blocks.alias("blocks"),
        )
    )
    plan = prepare_lookup(
        quotas.rows.join(
            _find_partial_epoch_cutoffs(doc_sizes, quotas, config), "source"
        ),
        quotas,
    )

    with_plan = documents.select(source_key, doc_hash, F.struct("*").alias("row")).join(
        plan, "source"
    )
    candidates = with_plan.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), "passes"))
    )
    sort_key = F.array("epoch", _block_sort_key(config, "epoch"), "lot")
    epoch_progress = F.col("epoch") + _hash_to_unit_interval(
        _block_sort_key(config, "epoch")
    )
    output_row = (
        F.col("row")
        .withField("epoch", F.col("epoch").cast("int"))
        .withField("source_weight", F.col("weight"))
        .withField(
            "position",
            epoch_progress
            / (F.col("passes") + _hash_to_unit_interval(F.col("stop_turn"))),
        )
    )
    sampled = candidates.filter(sort_key < F.array("passes", "stop_turn", "stop_lot"))
    return sampled.select(output_row.alias("row")).select("row.*")


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate; return 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_sort_key(config: MixtureConfig, epoch_col: str) -> Column:
    """Return a pseudo-random sort key that orders a source's blocks within an epoch."""
    return F.xxhash64(F.lit(config.seed), "source", epoch_col, F.pmod("lot", "blocks"))


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: MaterializedResult, config: MixtureConfig
) -> DataFrame:
    """Find where each source's partial epoch ends: first the block, then the document within it."""
    with_block_keys = doc_sizes.join(quotas.lookup, "source").withColumn(
        "turn", _block_sort_key(config, "passes")
    )
    cutoff_blocks = prepare_lookup(
        _find_first_over_budget(with_block_keys, ["turn"]), quotas
    )
    block_docs = with_block_keys.drop("rest").join(cutoff_blocks, ["source", "turn"])
    cutoff_docs = _find_first_over_budget(block_docs, ["turn", "lot"])
    return cutoff_docs.select("source", "turn", "lot").toDF(
        "source", "stop_turn", "stop_lot"
    )


def _find_first_over_budget(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each source's first group whose cumulative size exceeds the `rest` budget.

    In the result, `rest` is the budget remaining before that group.
    """
    group_sizes = df.groupBy("source", "rest", *group_cols).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(*group_cols)
    ) - F.col("size")
    with_remaining = group_sizes.withColumn("rest", F.col("rest") - preceding_size)
    return with_remaining.filter(
        (F.col("rest") >= 0) & (F.col("rest") < F.col("size"))
    ).drop("size")
