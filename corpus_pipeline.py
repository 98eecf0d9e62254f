"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written as Parquet to the
cluster's shared directory and read back, so losing an executor does not recompute earlier stages.

All stages accept empty DataFrames and ignore columns outside the documents schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import language, lsh_forest, mixing, packing, toxicity
from tagtide.llm.corpus import read_table
from tagtide.llm.tokenization import Vocabulary
from tagtide.scratch import new_work_dir, write_and_read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is detected with confidence above 0.5, and update `lang`.

    The model is trained on documents that have a `lang`. Documents whose text is null or has no
    letters are dropped. If no document has a `lang`, no language is known and the result is empty.
    """
    docs = docs.select(COLUMNS)
    predictions = language.identify_languages(
        docs, language.TrigramLanguageModel.fit(docs), host=F.col("source")
    )
    is_confident = (F.col("language") != language.UNDETERMINED) & (
        F.col("confidence") > 0.5
    )
    return (
        predictions.filter(is_confident)
        .withColumn("lang", F.col("language"))
        .select(COLUMNS)
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on all labelled documents in `sf_dir`.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(
        docs.select(COLUMNS), toxicity.ToxicityModel.fit(*training_tables)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping one row with the lowest ID.

    Rows with no ID or no words never match and are always kept.
    """
    return lsh_forest.drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens without replacement, balancing sources as evenly as possible.

    A null source is treated as a separate source. Null or empty text counts as one token.
    """
    config = mixing.MixtureConfig(budget=0.8, max_epochs=1)
    return mixing.mix_sources(docs.select(COLUMNS), config).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token `ids` and pack them into 2,048-token sequences.

    Every row is packed; null or empty text yields only the end token. Use
    `packing.assemble_sequences` to concatenate the chunks of each sequence.
    """
    chunks = packing.split_documents(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=0)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
