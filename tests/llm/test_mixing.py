"""Test source weights against closed-form values and mixtures against their token quotas."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.mixing import MixtureConfig, mix_sources
from tests.comparing import assert_rows
from tests.llm.corpora import make_df_with_conflicting_columns

SOURCE_SIZES = {"large": 1600, "middle": 400, None: 100}


def make_skewed_documents():
    rng = Random(1)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return [
        (n, "", "aa", source, rng.randint(1, 9)) for n, source in enumerate(sources)
    ]


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs():
    sizes = np.array([900.0, 100.0])
    source_counts = np.array([1.0, 2.0])
    # With exponent 0.5, the weights are 3/5, 1/5 and 1/5, and the small sources get 2.2 epochs.
    entropy = -(0.6 * np.log(0.6) + 0.4 * np.log(0.2)) / np.log(3)
    assert MixtureConfig(entropy, max_epochs=9).exponent(
        sizes, source_counts
    ) == pytest.approx(0.5)
    assert MixtureConfig(1.0, max_epochs=2.2).exponent(
        sizes, source_counts
    ) == pytest.approx(0.5)
    assert MixtureConfig(0.1).exponent(sizes, source_counts) == 1
    assert MixtureConfig(1.0, max_epochs=9).exponent(
        sizes, source_counts
    ) == pytest.approx(0, abs=1e-6)


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=3, max_epochs=2)


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(
    spark, any_plan
):
    rows = make_skewed_documents()
    config = MixtureConfig(0.9, max_epochs=9, budget=1.5, block_tokens=40)
    token_counts = np.array(
        [sum(row[4] for row in rows if row[3] == source) for source in SOURCE_SIZES],
        float,
    )
    weights = token_counts ** config.exponent(token_counts, np.ones(3))
    weights /= weights.sum()
    assert -weights @ np.log(weights) == pytest.approx(0.9 * np.log(3))

    mixed_rows = mix_sources(
        make_df_with_conflicting_columns(spark, rows), config, F.col("n_chars")
    ).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for source, size, weight in zip(SOURCE_SIZES, token_counts, weights):
        source_rows, quota = [
            row for row in mixed_rows if row.source == source
        ], 1.5 * token_counts.sum() * weight
        assert 0 <= round(quota) - sum(row.n_chars for row in source_rows) < 9
        assert source_rows[0].source_weight == pytest.approx(weight)
        epochs_per_doc = Counter(row.doc_id for row in source_rows)
        assert set(epochs_per_doc.values()) <= {quota // size, quota // size + 1}
        first_half_tokens = sum(
            row.n_chars for row in source_rows if 0 <= row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.3)


def test_mixture_depends_on_seed_but_not_row_order(spark):
    rows = make_skewed_documents()
    config = MixtureConfig(block_tokens=20)
    baseline_rows = mix_sources(
        make_df_with_conflicting_columns(spark, rows), config
    ).collect()
    assert_rows(
        mix_sources(
            make_df_with_conflicting_columns(spark, rows[::-1]).repartition(5), config
        ),
        baseline_rows,
    )
    reseeded_rows = mix_sources(
        make_df_with_conflicting_columns(spark, rows), replace(config, seed=1)
    ).collect()
    assert {row.doc_id for row in reseeded_rows} != {
        row.doc_id for row in baseline_rows
    }


def test_proportional_weights_and_integer_budget_repeat_rows_equally(
    spark, any_documents
):
    mixed_df = mix_sources(
        make_df_with_conflicting_columns(spark, any_documents),
        MixtureConfig(target_entropy=0, budget=2),
    )
    expected = [(*row[:2], epoch, "mine") for row in any_documents for epoch in (0, 1)]
    assert_rows(mixed_df.select("doc_id", "text", "epoch", "lot"), expected)


def test_sample_corpus_source_weights_are_nearly_uniform(spark, sample_data):
    mixed_rows = queries.source_mixture(spark, sample_data).collect()
    weights = np.array(
        list({row.source: row.source_weight for row in mixed_rows}.values())
    )
    assert -weights @ np.log(weights) / np.log(len(weights)) >= 0.999 - 1e-9
