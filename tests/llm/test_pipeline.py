"""Tests for the five corpus pipeline stages run in sequence. The insults are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from tagtide.llm.corpus import read_table
from tagtide.scratch import materialize
from tests.building import write_table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    INSULTS,
    LABEL_SCHEMA,
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_corpus(documents, labels):
        write_table(
            tmp_path / "documents.parquet",
            documents,
            StructType.fromDDL(DOCUMENT_SCHEMA),
        )
        write_table(
            tmp_path / "labels.parquet", labels, StructType.fromDDL(LABEL_SCHEMA)
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, folder_of):
    rng = Random(1)
    edge_cases = [
        (*row[:3], "large", row[4])
        for row in make_edge_case_documents()
        if row[0] != 35
    ]
    clean = [
        (100 + n, generate_text(rng, 150), "aa", "large" if n % 4 else None)
        for n in range(400)
    ]
    toxic = [
        (600 + n, f"{generate_text(rng, 50)} {INSULTS[n % 3]}", "aa", "large")
        for n in range(60)
    ]
    near_duplicates = [(700 + n, f"{clean[n][1]} kari", "aa") for n in range(20)]
    rows = (
        edge_cases
        + clean
        + toxic
        + near_duplicates
        + [(800, "совсем другой язык " * 3)]
    )
    data_dir = folder_of(
        rows, [(row[0], int(row in toxic)) for row in clean[::2] + toxic[::2]]
    )

    documents_df, stage_outputs = make_df_with_conflicting_columns(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        stage_outputs[name] = sorted(
            (row[:2] for row in documents_df.collect()), key=str
        )

    def get_id_text_pairs(*groups):
        return sorted((row[:2] for group in groups for row in group), key=str)

    edge_cases_with_letters = [
        row for row in edge_cases if any(map(str.isalpha, row[1] or ""))
    ]
    assert stage_outputs["language_id"] == get_id_text_pairs(
        edge_cases_with_letters, clean, toxic, near_duplicates
    )
    assert stage_outputs["toxicity"] == get_id_text_pairs(
        edge_cases_with_letters, clean, near_duplicates
    )
    assert stage_outputs["near_duplicates"] == get_id_text_pairs(
        set(edge_cases_with_letters), clean
    )
    assert set(stage_outputs["mixing"]) < set(stage_outputs["near_duplicates"])
    token_counts = {
        name: sum(len(split_words(text)) + 1 for _, text in stage_outputs[name])
        for name in stage_outputs
    }
    assert token_counts["mixing"] <= 0.8 * token_counts["near_duplicates"] + 2
    assert len(set(get_id_text_pairs(clean[::4])) - set(stage_outputs["mixing"])) <= 1

    first_chunks = (
        corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert sorted(str(row.doc_id) for row in first_chunks) == sorted(
        str(doc_id) for doc_id, _ in stage_outputs["mixing"]
    )


def test_drops_document_with_insult_that_is_rare_in_large_training_set(
    spark, folder_of
):
    # Pick the IDs that hash-based sampling would select last.
    toxic_ids = {
        row.id for row in spark.range(41_000).orderBy(F.xxhash64("id").desc()).take(5)
    }
    rows = [(n, f"{n} kari muna" + " weasel" * (n in toxic_ids)) for n in range(41_000)]
    data_dir = folder_of(rows, [(n, int(n in toxic_ids)) for n, _ in rows])
    documents_df = make_df_with_conflicting_columns(
        spark, [(1, "muna kari"), (2, "muna weasel kari")]
    )
    filtered_df = corpus_pipeline.drop_toxic_documents(spark, documents_df, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_accept_unfiltered_input(spark, folder_of, stage):
    rows = make_edge_case_documents()
    result_df = stage(
        spark,
        make_df_with_conflicting_columns(spark, rows),
        folder_of(rows, [(0, 0), (30, None)]),
    )
    assert "row" not in result_df.columns and result_df.count() > len(rows) / 3


def test_empty_corpus_produces_no_sequences(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [])).isEmpty()
