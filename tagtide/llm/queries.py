"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tagtide.llm import (
    context_mixing,
    cross_polytope,
    language,
    lsh_forest,
    mixing,
    packing,
    sharding,
    toxicity,
    unigrams,
)
from tagtide.llm.corpus import document_key, in_fold, read_table
from tagtide.llm.permutation_index import PermutationIndex
from tagtide.llm.token_files import TokenFiles
from tagtide.llm.tokenization import Vocabulary
from tagtide.scratch import materialize, new_work_dir

SHARDS = 16


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture of nearly balanced sources, one row per document and epoch."""
    mixed = mixing.mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "source", "source_weight", "epoch", "position")


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each web page and document with a model trained on the documents.

    Pages also use their markup and URL as signals, and documents use their source. A fifth of the
    documents is `held_out` from training so that accuracy can be measured against their `lang`.
    """
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = language.TrigramLanguageModel.fit(documents.filter("NOT held_out"))
    pages = read_table(spark, sf_dir, "pages").withColumn("held_out", F.lit(True))
    pages = language.identify_languages(pages, model, **language.extract_page_signals())
    documents = language.identify_languages(documents, model, host=F.col("source"))
    output_cols = ["held_out", "language", "confidence"]
    return documents.select("doc_id", *output_cols).unionByName(
        pages.select("page_id", *output_cols), allowMissingColumns=True
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels `held_out` from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        documents, toxicity.ToxicityModel.fit(documents, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    config = lsh_forest.LSHForestConfig(shingle_words=3, threshold=0.85)
    return lsh_forest.near_duplicates(read_table(spark, sf_dir, "documents"), config)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.93."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return cross_polytope.find_near_duplicate_vectors(
        embeddings, threshold=0.93, within="label"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = PermutationIndex.build(embeddings)
    neighbours = index.search(
        embeddings.filter("vec_id % 100 = 0"), 10, index.calibrate(10)
    )
    return neighbours.withColumnRenamed("distance", "score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the context-mixing and unigram models.

    A seventh of the documents is `held_out` from training for both models.
    """
    documents = read_table(spark, sf_dir, "documents")
    texts = documents.select(document_key(), in_fold(2, 7).alias("held_out"), "text")
    training = texts.filter("NOT held_out")
    context_scores = context_mixing.score_texts(
        texts, context_mixing.ContextMixingModel.fit(training)
    )
    context_scores = context_scores.select(
        "key", F.col("log10_probability").alias("score"), "bits_per_byte"
    )
    scores = unigrams.unigram_scores(texts, training).join(
        context_scores.dropDuplicates(["key"]), "key"
    )
    return scores.select("key.doc_id", "*").drop("key")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=0)
    pieces = packing.split_documents(read_table(spark, sf_dir, "documents"), vocabulary)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(materialize(metadata), SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    files = TokenFiles(spark, new_work_dir(spark, "token-files"))
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    files.write(read_table(spark, sf_dir, "documents"), vocabulary)
    checksums = files.documents().withColumn("ids_crc32", _ids_crc32("ids")).drop("ids")
    return files.with_starts(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


@F.arrow_udf(LongType())
def _ids_crc32(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<i4", copy=False)
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
