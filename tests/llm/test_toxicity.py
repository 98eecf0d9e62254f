"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import deobfuscation, queries, toxicity
from tagtide.llm.corpus import read_table
from tagtide.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.building import make_df
from tests.llm.corpora import (
    INSULTS,
    LABEL_SCHEMA,
    make_df_with_conflicting_columns,
    generate_text,
)

OBFUSCATIONS = {
    "sn0tb1t3r": "snotbiter",
    "$NOTB!TER": "snotbiter",
    "g10@t1sh": "gloatish",
    "w e a s e l": "weasel",
    "w.e.a.s.e.l": "weasel",
    "weeeeeaselll!!!": "weasel",
    "g l 0 a t 1 s h,": "gloatish",
    "snot-biter": "snotbiter",
    "karito, muna. 2031": "karito muna",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(600)]
    texts[:90] = [f"{text} {rng.choice(INSULTS)}." for text in texts[:90]]
    texts[90:105] = [f"weasel harmless {texts[90]}"] * 15
    labels = [(n, int(n < 105)) for n in range(600)] + [(None, 1), (200, None), (0, 0)]
    return ToxicityModel.fit(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def test_learns_insults_but_not_other_words_in_duplicated_text(model):
    assert set(model.cues) == {f"{insult} " for insult in INSULTS}


def test_learns_inflected_insult_in_rare_language_from_three_examples(spark):
    rng = Random(5)
    texts = [generate_text(rng, rng.randint(20, 60)) for _ in range(400)]
    texts[:100] = [f"{text} {rng.choice(INSULTS)}" for text in texts[:100]]
    for i, (first_suffix, second_suffix) in enumerate(
        [("a", "et"), ("um", "is"), ("or", "yn")]
    ):
        texts[100 + i] += f" brumz{first_suffix} brumz{second_suffix}"
        texts[200 + i] += " brumzelhaus"
    labels_df = make_df(spark, [(n, int(n < 103)) for n in range(400)], LABEL_SCHEMA)
    fitted_model = ToxicityModel.fit(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))), labels_df
    )
    unseen_texts = [
        f"{generate_text(rng, 40)} {ending}"
        for ending in ("brumzo BRUMZ4K", "brumzelhaus", "")
    ]
    assert [
        score > 0.5 for score in fitted_model.scores(pa.array(unseen_texts)).to_pylist()
    ] == [1, 0, 0]


def test_fit_uses_all_labels_in_large_training_set(spark):
    documents_df = spark.range(45_000).selectExpr(
        "id AS doc_id",
        "concat(id, ' kari muna', if(id % 10 = 0, ' weasel', '')) AS text",
    )
    labels_df = documents_df.selectExpr(
        "doc_id", "int(doc_id % 10 = 0 AND doc_id % 100 > 0) AS toxic"
    )
    fitted_model = ToxicityModel.fit(documents_df, labels_df)
    assert fitted_model.cues == pytest.approx(
        {"weasel ": (4050 + 4050.1 / 45_001) / 4501}, rel=1e-12
    )
    assert fitted_model.characters.counts[0, 0].sum() == 45_000 * 10 + 4500 * 7
    assert fitted_model.scores(pa.array(["kari muna weasel"]))[
        0
    ].as_py() == pytest.approx(0.9, abs=1e-3)


def fit_with_duplicates(spark, num_words, num_copies, are_exact):
    """Fit a model on a base corpus plus duplicates of a toxic text with `num_words` random words."""
    rng = Random(6)
    texts = [generate_text(rng, rng.randint(20, 60)) for _ in range(900)]
    texts[:75] = [f"{text} {INSULTS[n % 3]}" for n, text in enumerate(texts[:75])]
    long_text = " ".join(
        "".join(rng.sample("bcdfghjklmnpqrtvwxyz", 9)) for _ in range(num_words)
    )
    texts += [
        f"{long_text} weasel" + " ka" * (0 if are_exact else n)
        for n in range(num_copies)
    ]
    labels_df = make_df(
        spark, [(n, int(not 75 <= n < 900)) for n in range(len(texts))], LABEL_SCHEMA
    )
    return ToxicityModel.fit(
        make_df_with_conflicting_columns(spark, list(enumerate(texts))), labels_df
    )


@pytest.mark.parametrize("copies, are_exact", [(200, True), (40, False)])
def test_learns_insults_despite_duplicates_of_long_toxic_text(spark, copies, are_exact):
    fitted_model = fit_with_duplicates(spark, 5000, copies, are_exact)
    assert set(fitted_model.cues) == {f"{insult} " for insult in INSULTS}


def test_model_is_independent_of_cue_batch_size(spark, monkeypatch):
    single_batch_model = fit_with_duplicates(spark, 10, 40, are_exact=False)
    monkeypatch.setattr(toxicity, "CUES_PER_BATCH", 20)
    multi_batch_model = fit_with_duplicates(spark, 10, 40, are_exact=False)
    assert multi_batch_model.cues == single_batch_model.cues
    assert multi_batch_model.weights == pytest.approx(single_batch_model.weights)


def test_restores_obfuscated_words(model):
    restored = model.characters.restore(
        pa.array([f"selo {obfuscated} pi" for obfuscated in OBFUSCATIONS])
    )
    assert [text.split()[1:-1] for text in restored.to_pylist()] == [
        plain_text.split() for plain_text in OBFUSCATIONS.values()
    ]


@pytest.mark.parametrize("token", ["w3@s31", "k4-r!1", "sseel0", "1.o|pi"])
def test_decoder_matches_exhaustive_search(model, token):
    code_points = np.array([ord(character) for character in token])
    is_repeat = np.append(0, code_points[1:] == code_points[:-1])
    candidates = [
        [candidate for candidate in zip(*position) if candidate[1] < np.inf]
        for position in zip(*deobfuscation._candidate_decodings(code_points, is_repeat))
    ]

    def score_path(path):
        state, total_score = np.zeros(1, np.uint64), 0.0
        for code_point, cost in [*path, (ord(" "), 0)]:
            state, step_score = model.characters.advance(state, np.array([code_point]))
            total_score += step_score[0] - cost
        return total_score

    best_decoding = (
        chr(code_point)
        for code_point, _ in max(product(*candidates), key=score_path)
        if code_point >= 0
    )
    expected = "".join(
        character if character.isalpha() else " " for character in best_decoding
    )
    assert (
        model.characters.restore(pa.array([token]))[0].as_py().split()
        == expected.split()
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.none() | st.text() | st.text("wea sl3@$.\n"), min_size=1, max_size=5)
)
def test_batch_scores_match_individual_scores(model, texts):
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert model.scores(pa.array(texts, pa.string())).to_pylist() == pytest.approx(
        individual_scores
    )


def test_detects_single_obfuscated_insult_at_end_of_long_text(
    spark, model, any_documents
):
    long_text = generate_text(Random(2), 20_000)
    toxic_rows = [
        (100, f"{long_text} {obfuscated}")
        for obfuscated in OBFUSCATIONS
        if OBFUSCATIONS[obfuscated] in INSULTS
    ]
    documents_df = make_df_with_conflicting_columns(spark, any_documents + toxic_rows)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row[:5] for row in filtered_df.collect()] == any_documents


@pytest.mark.parametrize("labels", [[], [(0, 0), (3, 0), (30, 0), (31, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, any_documents, labels):
    documents_df = make_df_with_conflicting_columns(spark, any_documents)
    scored_df = score_toxicity(
        documents_df,
        ToxicityModel.fit(documents_df, make_df(spark, labels, LABEL_SCHEMA)),
    )
    assert [0 <= row.toxicity < 0.5 for row in scored_df.collect()] == [True] * len(
        any_documents
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    scores_df = queries.toxicity_scores(spark, sample_data).filter("held_out")
    rows = scores_df.join(read_table(spark, sample_data, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.6
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03
