"""Test language identification: held-out accuracy and the contribution of each signal."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.corpus import read_table
from tagtide.llm.language import (
    UNDETERMINED,
    TrigramLanguageModel,
    identify_languages,
    extract_page_signals,
)
from tests.building import make_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_df_with_conflicting_columns,
    generate_text,
)

# Substituting these letters yields a similar language. Words without them are the same in both.
SIMILAR_LANGUAGE_MAP = str.maketrans("krmp", "gdbf")
AMBIGUOUS_TEXT = "tona selo"


def test_handles_edge_case_documents(spark, any_documents, any_plan):
    documents_df = make_df_with_conflicting_columns(spark, any_documents)
    rows = identify_languages(
        documents_df, TrigramLanguageModel.fit(documents_df), host=F.col("source")
    ).collect()
    assert len(rows) == len(any_documents)
    for row in rows:
        assert row.host == row.votes == "mine" and 0 <= row.confidence <= 1
        if not any(map(str.isalpha, row.text or "")):
            assert (row.language, row.confidence) == (UNDETERMINED, 0)
        elif row.lang and row.doc_id != 35:
            assert row.language == row.lang


def test_unknown_language_is_undetermined(spark):
    rng = Random(1)
    train_df = make_df(
        spark,
        [(0, generate_text(rng, 500, lang), lang) for lang in SYLLABLES],
        DOCUMENT_SCHEMA,
    )
    unknown_df = make_df(
        spark, [(1, "совсем другой язык и другие буквы")], DOCUMENT_SCHEMA
    )
    assert (
        identify_languages(unknown_df, TrigramLanguageModel.fit(train_df))
        .first()
        .language
        == UNDETERMINED
    )


def test_markup_and_url_signals_only_resolve_ambiguous_text(spark):
    text = generate_text(Random(2), 400)
    texts = {"aa": text, "zz": text.translate(SIMILAR_LANGUAGE_MAP)}
    model = TrigramLanguageModel.fit(
        make_df(spark, [(0, texts[lang], lang) for lang in texts], DOCUMENT_SCHEMA)
    )

    def make_page(host, body, lang_attr=""):
        boilerplate = f"<script>{text}</script><!-- {text} --><nav>{text}</nav>"
        return (
            f"https://{host}:80/a?b",
            f"<HTML {lang_attr}>{boilerplate}<p>{body}&nbsp;</p></HTML>",
        )

    host_langs = dict.fromkeys(
        ["alt.one.test", "www.two.test", "www.far.invalid"], "zz"
    )
    background_pages = [
        make_page(host, texts[lang], f"lang={lang}")
        for host, lang in host_langs.items()
    ] * 30
    background_pages += [make_page("www.one.test", text, "lang=aa")] * 150
    cases = {
        "the host": (make_page("ALT.one.test", AMBIGUOUS_TEXT), "zz"),
        "the domain": (make_page("new.two.test", AMBIGUOUS_TEXT), "zz"),
        "the other domain": (make_page("new.one.test", AMBIGUOUS_TEXT), "aa"),
        "the suffix": (make_page("new.near.invalid", AMBIGUOUS_TEXT), "zz"),
        "all pages": ((None, AMBIGUOUS_TEXT), "aa"),
        "the markup": (
            make_page("new.one.test", AMBIGUOUS_TEXT, 'xml:lang="ZZ-xx"'),
            "zz",
        ),
        "the text": (make_page("www.two.test", text, "lang='zz'"), "aa"),
        "nothing": (("::", None), UNDETERMINED),
    }
    rows = background_pages + [(*page, name) for name, (page, _) in cases.items()]
    pages_df = make_df(spark, rows, "url string, html string, decisive string")
    result_df = identify_languages(pages_df, model, **extract_page_signals()).filter(
        "decisive IS NOT NULL"
    )
    expected = {name: lang for name, (_, lang) in cases.items()}
    assert dict(result_df.select("decisive", "language").collect()) == expected

    tie = identify_languages(
        make_df(spark, [(1, AMBIGUOUS_TEXT)], DOCUMENT_SCHEMA), model
    ).first()
    assert (tie.language, tie.confidence) == ("aa", pytest.approx(0.5, abs=1e-3))


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    predictions = queries.identified_languages(spark, sample_data).collect()
    labels = dict(
        read_table(spark, sample_data, "documents").select("doc_id", "lang").collect()
    )
    pages = dict(
        read_table(spark, sample_data, "pages").select("page_id", "html").collect()
    )
    assert len(predictions) == len(labels) + len(pages)
    held_out = [row for row in predictions if row.held_out and row.doc_id is not None]
    assert sum(row.language == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    markup_matches = [
        row
        for row in predictions
        if f'lang="{row.language}"' in pages.get(row.page_id, "")
    ]
    assert len(markup_matches) > 0.97 * len(pages)
