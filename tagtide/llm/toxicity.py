"""Toxicity scoring that is robust to leetspeak, inserted spaces and repetition.

Texts are first normalized by `deobfuscation`. A few words can make a text of any length toxic, so
the model is a learned lexicon of cues plus a logistic regression on the cues matched in the
normalized text. A cue is a whole word ("idiot "), a stem followed by a short suffix ("idiot"), or
a stem shared by multiple distinct words in the text ("idiot+").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm import arrays
from tagtide.llm.corpus import ids_and_texts, make_text_udf
from tagtide.llm.deobfuscation import CharacterModel
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics

# Number of candidate cues compared pairwise per batch. Does not affect the fitted model.
CUES_PER_BATCH = 512

_ENDING_LENGTHS = range(1, 5)
_SHORTEST_STEM = 3
_IN_SEVERAL_WORDS = "+"
_LEAST_SUPPORT = 3
_RIDGE = 0.05
_LONGEST_STEP = 5
_FEATURES = 4
_LOSS_SUMS = 1 + _FEATURES + _FEATURES**2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of `cues`, each with the toxic rate of its texts, and the regression weights."""

    characters: CharacterModel
    cues: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit the model on the full text of all labelled documents.

        `labels` has `doc_id` and `toxic` (0 or 1). Null labels and ids are ignored, and a document
        with multiple labels is toxic if any is positive. One text is used per duplicate id, and
        examples are deduplicated by text and label. No cues are learned unless both classes are
        present. All candidate cues are evaluated. Only the candidates and aggregates over the
        texts are collected to the driver.
        """
        doc_labels_df = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        )
        labelled_df = ids_and_texts(documents).join(
            prepare_lookup(doc_labels_df), "doc_id"
        )
        texts_df = labelled_df.groupBy("doc_id", "toxic").agg(
            F.min("text").alias("text")
        )
        examples = materialize_with_metrics(
            texts_df.select("text", "toxic").distinct(), toxic=F.count_if("toxic")
        )
        characters = CharacterModel.fit(examples.rows)
        base_rate = _smoothed_toxic_rate(examples.measures["toxic"], examples.count)
        candidates, min_llr = _find_candidate_cues(examples.rows, characters, base_rate)
        toxic_counts = candidates["toxic"].to_numpy()
        clean_counts = candidates["clean"].to_numpy()
        occurrences_df = _count_cue_occurrences(
            examples.rows, characters, candidates["cue"].combine_chunks()
        )

        accepted = _select_independent_cues(
            occurrences_df.filter("toxic"),
            toxic_counts,
            clean_counts,
            base_rate,
            min_llr,
        )
        accepted = _add_residual_cues(occurrences_df, accepted, base_rate, min_llr)
        toxic_rates = (
            (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1) * accepted
        )
        lexicon = dict(
            zip(candidates["cue"].filter(accepted).to_pylist(), toxic_rates[accepted])
        )
        return cls(
            characters,
            lexicon,
            _fit_logistic_regression(
                _aggregate_training_examples(occurrences_df, toxic_rates), base_rate
            ),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = arrays.split_words(self.characters.restore(texts))
        text_idx, cue_idx = _match_cues(words, pa.array(list(self.cues), pa.string()))
        toxic_rates = np.array(list(self.cues.values()))[cue_idx]
        return pa.array(
            _sigmoid(
                _build_features(text_idx, toxic_rates, np.diff(words.bounds))
                @ self.weights
            )
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed only from each row's full `text`.

    A null text is scored as an empty one, which matches no cues. Requires no shuffle.
    """
    score_udf = make_text_udf(documents.sparkSession, model.scores, "double")
    return documents.withColumn("toxicity", score_udf("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that `score_toxicity` would score below `threshold`, preserving the schema."""
    score_udf = make_text_udf(documents.sparkSession, model.scores, "double")
    return documents.filter(score_udf("text") < threshold)


def _build_word_forms(vocabulary: pa.Array) -> pa.Array:
    """Return all words with a trailing space, then their stems (or null) per suffix length."""
    forms = [pc.binary_join_element_wise(vocabulary, "", " ")]
    lengths = pc.utf8_length(vocabulary)
    for suffix_len in _ENDING_LENGTHS:
        stemmable = pc.if_else(
            pc.greater_equal(lengths, _SHORTEST_STEM + suffix_len), vocabulary, None
        )
        forms.append(pc.utf8_slice_codeunits(stemmable, 0, -suffix_len))
    return pa.concat_arrays(forms)


def _word_forms_to_cues(forms: pa.Array) -> list[tuple[pa.Array, int]]:
    """Return the cue variants of `forms`, each with the number of distinct words it requires."""
    return [(forms, 1), (pc.binary_join_element_wise(forms, _IN_SEVERAL_WORDS, ""), 2)]


def _distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated pairs from two parallel index arrays."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 2**32)


def _count_word_form_matches(
    words: arrays.TokenizedTexts, form_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, word form id and number of distinct matching words.

    form_ids: an id for each entry of `_build_word_forms(words.vocabulary)`, or null to skip it.
    """
    form_ids = form_ids.fill_null(-1).to_numpy().reshape(1 + len(_ENDING_LENGTHS), -1)
    positions = np.flatnonzero((form_ids >= 0).any(axis=0)[words.codes])
    text_idx, word_idx = _distinct(
        np.searchsorted(words.bounds, positions, "right") - 1, words.codes[positions]
    )
    pairs = text_idx << 32 | form_ids[:, word_idx]
    pairs, match_counts = np.unique(pairs[pairs >= 0], return_counts=True)
    return *np.divmod(pairs, 2**32), match_counts


def _match_cues(words: arrays.TokenizedTexts, cues: pa.Array) -> np.ndarray:
    """Return the text and cue indices of matches, sorted by text, once per distinct word."""
    forms = pc.ascii_rtrim(cues, _IN_SEVERAL_WORDS).unique()
    parts = []
    text_idx, form_idx, match_counts = _count_word_form_matches(
        words, pc.index_in(_build_word_forms(words.vocabulary), forms)
    )
    for variants, min_words in _word_forms_to_cues(forms):
        cue_idx = pc.index_in(variants, cues).fill_null(-1).to_numpy()[form_idx]
        parts.append(
            np.repeat(
                [text_idx, cue_idx],
                match_counts * (cue_idx >= 0) * (match_counts >= min_words),
                axis=1,
            )
        )
    matches = np.hstack(parts)
    return matches[:, np.lexsort(matches[::-1])]


def _find_candidate_cues(
    examples: DataFrame, characters: CharacterModel, base_rate: float
) -> tuple[pa.Table, float]:
    """Return cues found mostly in toxic texts, strongest first, and the significance threshold.

    The threshold is a minimum log-likelihood ratio (LLR).
    """

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            words = arrays.split_words(characters.restore(chunk["text"]))
            is_toxic = np.array(chunk["toxic"], bool)
            forms = _build_word_forms(words.vocabulary).dictionary_encode()
            text_idx, form_idx, match_counts = _count_word_form_matches(
                words, forms.indices
            )
            bins = 2 * form_idx + is_toxic[text_idx]
            for cues, min_words in _word_forms_to_cues(forms.dictionary):
                counts = np.bincount(
                    bins[match_counts >= min_words], minlength=2 * len(cues)
                )
                columns = {"cue": cues, "toxic": counts[1::2], "clean": counts[::2]}
                yield pa.record_batch(columns).filter(counts[1::2] + counts[::2] > 0)

    cue_counts = materialize_with_metrics(
        examples.mapInArrow(count_cues, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= _LEAST_SUPPORT)
    )
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    min_llr = math.log(cue_counts.count + 1)
    llr_upper_bound = F.col("toxic") * -math.log(base_rate)
    candidates_df = cue_counts.rows.filter(
        (toxic_rate > (1 + base_rate) / 2) & (llr_upper_bound >= min_llr / 2)
    )
    sort_order = (
        F.desc(F.col("toxic") - F.col("clean")),
        F.desc(F.length("cue")),
        "cue",
    )
    cues = candidates_df.orderBy(*sort_order).toArrow()
    llr = _log_likelihood_ratio(
        cues["toxic"].to_numpy(), cues["clean"].to_numpy(), base_rate
    )
    return cues.filter(llr >= min_llr / 2), min_llr


def _count_cue_occurrences(
    examples: DataFrame, characters: CharacterModel, cues: pa.Array
) -> DataFrame:
    """Count `texts` by label, number of `words` and list of matched indices into `cues`."""
    extract_cues = partial(_extract_cue_occurrences, characters, cues)
    matches = make_text_udf(
        examples.sparkSession, extract_cues, "words long, cues array<long>"
    )("text")
    matches_df = examples.select("toxic", matches.alias("seen")).select(
        "toxic", "seen.*"
    )
    return materialize(
        matches_df.groupBy("toxic", "words", "cues").agg(F.count("*").alias("texts"))
    )


def _extract_cue_occurrences(
    characters: CharacterModel, cues: pa.Array, texts: pa.Array
) -> pa.Array:
    words = arrays.split_words(characters.restore(texts))
    text_idx, cue_idx = _match_cues(words, cues)
    cue_lists = arrays.ragged_to_lists(
        cue_idx, np.searchsorted(text_idx, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), cue_lists], ["words", "cues"]
    )


def _smoothed_toxic_rate(toxic: int, texts: int) -> float:
    return (toxic + 0.1) / (texts + 1)


def _log_likelihood_ratio(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio that each cue's toxic rate exceeds `base_rate`."""
    toxic_rate = np.clip(toxic / np.maximum(toxic + clean, 1), base_rate, 1 - 1e-9)
    return toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _filter_cues(occurrences_df: DataFrame, selected_cues: np.ndarray) -> Column:
    """Filter each row's `cues` to the indices in `selected_cues`, deduplicated and sorted."""
    broadcast_cues = occurrences_df.sparkSession.sparkContext.broadcast(selected_cues)

    @F.arrow_udf("array<long>")
    def filter_selected(cues: pa.Array) -> pa.Array:
        row_idx, cue_idx = _distinct(
            cues.value_parent_indices().to_numpy(), cues.flatten().to_numpy()
        )
        mask = np.isin(cue_idx, broadcast_cues.value)
        return arrays.ragged_to_lists(
            cue_idx[mask], np.searchsorted(row_idx[mask], np.arange(len(cues) + 1))
        )

    return filter_selected("cues")


def _count_cue_cooccurrences(
    occurrences_df: DataFrame, cues: np.ndarray, rivals: np.ndarray
) -> DataFrame:
    """Count the `texts` where each `cue` in `cues` co-occurs with a stronger one in `rivals`."""
    filtered_columns = {
        "cues": _filter_cues(occurrences_df, cues),
        "rivals": _filter_cues(occurrences_df, rivals),
    }
    return (
        occurrences_df.withColumns(filtered_columns)
        .select("texts", "rivals", F.explode("cues").alias("cue"))
        .select("texts", "cue", F.explode("rivals").alias("rival"))
        .filter(F.col("rival") < F.col("cue"))
        .groupBy("cue", "rival")
        .agg(F.sum("texts").alias("texts"))
    )


def _collect_numpy_columns(sums: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in sums.toArrow().columns]


def _select_independent_cues(
    occurrences_df: DataFrame,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
    min_llr: float,
) -> np.ndarray:
    """Return a mask of the significant cues that are not redundant with a stronger cue.

    A cue must reach `min_llr`, and still reach half of it after excluding the texts it shares with
    any one stronger accepted cue. This rejects harmless words from a heavily duplicated toxic text
    and other word forms of an accepted cue. `occurrences_df` must cover toxic texts only. After
    each batch, all candidates made redundant by its accepted cues are pruned from the queue.
    """
    accepted = np.zeros(len(toxic_counts), bool)
    max_overlap = np.zeros(len(toxic_counts), np.int64)

    def is_independent(cue_idx: np.ndarray) -> np.ndarray:
        return (
            _log_likelihood_ratio(
                toxic_counts[cue_idx] - max_overlap[cue_idx],
                clean_counts[cue_idx],
                base_rate,
            )
            >= min_llr / 2
        )

    pending = np.flatnonzero(
        _log_likelihood_ratio(toxic_counts, clean_counts, base_rate) >= min_llr
    )
    while len(pending):
        batch, pending = np.split(pending, [CUES_PER_BATCH])
        cue_idx, stronger_idx, text_counts = _collect_numpy_columns(
            _count_cue_cooccurrences(occurrences_df, batch, batch)
        )
        cooccurrences = np.zeros((len(batch), len(batch)), np.int64)
        cooccurrences[
            np.searchsorted(batch, cue_idx), np.searchsorted(batch, stronger_idx)
        ] = text_counts
        for candidate, overlaps in zip(batch, cooccurrences):
            max_overlap[candidate] = overlaps[accepted[batch]].max(
                initial=max_overlap[candidate]
            )
            accepted[candidate] = is_independent(candidate)
        if len(pending):
            pairs_df = _count_cue_cooccurrences(
                occurrences_df, pending, batch[accepted[batch]]
            )
            cue_idx, text_counts = _collect_numpy_columns(
                pairs_df.groupBy("cue").agg(F.max("texts"))
            )
            max_overlap[cue_idx] = np.maximum(max_overlap[cue_idx], text_counts)
            pending = pending[is_independent(pending)]
    return accepted


def _add_residual_cues(
    occurrences_df: DataFrame, accepted: np.ndarray, base_rate: float, min_llr: float
) -> np.ndarray:
    """Greedily add cues that reach `min_llr` among the texts that match no accepted cue.

    Few of those texts are toxic, so a few examples suffice, e.g. for insults in a rare language.
    Their toxic rate has a floor; otherwise any word shared by a few mislabelled texts would pass.
    """
    accepted = accepted.copy()
    # Append a sentinel index to every row so the same aggregation also counts all texts.
    cues_with_sentinel = F.array_append(
        F.array_distinct("cues"), F.lit(len(accepted)).cast("long")
    )
    while True:
        unmatched_df = occurrences_df.filter(
            F.size(_filter_cues(occurrences_df, np.flatnonzero(accepted))) == 0
        )
        exploded_df = unmatched_df.select(
            F.explode(cues_with_sentinel).alias("cue"),
            F.col("toxic").cast("int"),
            "texts",
        )
        cue_idx, label, text_counts = _collect_numpy_columns(
            exploded_df.groupBy("cue", "toxic").agg(F.sum("texts"))
        )
        clean, toxic = counts = np.zeros((2, len(accepted) + 1), np.int64)
        counts[label, cue_idx] = text_counts
        residual_rate = max(
            _smoothed_toxic_rate(toxic[-1], toxic[-1] + clean[-1]), base_rate / 4
        )
        llr = _log_likelihood_ratio(toxic[:-1], clean[:-1], residual_rate)
        significant = np.flatnonzero((llr >= min_llr) & (toxic[:-1] >= _LEAST_SUPPORT))
        if not len(significant):
            return accepted
        accepted[significant[llr[significant].argmax()]] = True


def _build_features(
    text: np.ndarray, toxic_rates: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build features: intercept, max cue rate, log of summed rates, log length if a cue matched."""
    max_rate = np.zeros(len(word_counts))
    np.maximum.at(max_rate, text, toxic_rates)
    log_rate_sum = np.log1p(np.bincount(text, toxic_rates, len(word_counts)))
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            max_rate,
            log_rate_sum,
            np.log1p(word_counts) / 10 * (max_rate > 0),
        ]
    )


def _aggregate_training_examples(
    occurrences_df: DataFrame, toxic_rates: np.ndarray
) -> DataFrame:
    """Count `texts` by label and `features` vector."""
    broadcast_rates = occurrences_df.sparkSession.sparkContext.broadcast(toxic_rates)

    @F.arrow_udf("array<double>")
    def compute_features(cues: pa.Array, word_counts: pa.Array) -> pa.Array:
        row_idx = cues.value_parent_indices().to_numpy()
        cue_idx = cues.flatten().to_numpy()
        return arrays.matrix_to_lists(
            _build_features(
                row_idx, broadcast_rates.value[cue_idx], word_counts.to_numpy()
            )
        )

    features_df = occurrences_df.withColumn(
        "features", compute_features("cues", "words")
    )
    return materialize(
        features_df.groupBy("toxic", "features").agg(F.sum("texts").alias("texts"))
    )


def _fit_logistic_regression(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps, shrinking towards the base rate."""
    prior = np.append(math.log(base_rate / (1 - base_rate)), np.zeros(_FEATURES - 1))
    weights = prior
    step = np.zeros(_FEATURES)
    best_loss = math.inf
    while True:
        partial_sums_df = examples.mapInArrow(
            partial(_compute_loss_and_derivatives, weights + step), "sums array<double>"
        )
        sums = np.reshape(
            [row.sums for row in partial_sums_df.collect()], (-1, _LOSS_SUMS)
        ).sum(axis=0)
        (loss,), neg_gradient, hessian = np.split(sums, [1, 1 + _FEATURES])
        loss += _RIDGE / 2 * np.sum((weights + step - prior) ** 2)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        hessian = hessian.reshape(_FEATURES, -1) + _RIDGE * np.eye(_FEATURES)
        step = np.linalg.solve(hessian, neg_gradient - _RIDGE * (weights - prior))
        if np.abs(step).max() <= 1e-8:
            return weights + step
        step /= max(1, np.abs(step).max() / _LONGEST_STEP)


def _compute_loss_and_derivatives(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with a partition's summed log loss, negative gradient and Hessian."""
    sums = np.zeros(_LOSS_SUMS)
    for batch in batches:
        features = arrays.lists_to_matrix(batch["features"])
        text_counts = batch["texts"].to_numpy()
        logits = features @ weights
        is_toxic = np.array(batch["toxic"], bool)
        probs = _sigmoid(logits)
        losses = np.logaddexp(0, np.where(is_toxic, -logits, logits))
        neg_gradient = features.T @ (text_counts * (is_toxic - probs))
        hessian = features.T * (text_counts * probs * (1 - probs)) @ features
        sums += np.concatenate([[text_counts @ losses], neg_gradient, hessian.ravel()])
    yield pa.record_batch({"sums": [sums]})


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
