"""Small test corpora. All languages, texts, insults and addresses are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
LABEL_SCHEMA = "doc_id long, toxic int"

SYLLABLES = {
    "aa": "ka ri to mu na se lo pi".split(),
    "bb": "sch ung ver eit ich zen öl grü".split(),
    "cc": "eau oi que ré ç ille on vè".split(),
}
INSULTS = ("snotbiter", "gloatish", "weasel")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id key row count size position turn lot shard slot epoch length offset piece ids bin at "
    "sequence_id language confidence votes host belief toxicity toxic bits digest content family "
    "kept component_id home scope tokens weight word n_tokens number file a.b"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words in the given language."""
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_edge_case_documents() -> list[tuple]:
    """Build regular documents plus nulls in each column, blank or huge texts, and duplicates."""
    rng = Random(1)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 90), lang),
            lang,
            f"site{doc_id % 2}",
            1,
        )
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    return rows + [
        (30, None, "aa", "site0", None),
        (31, "", None, "site0", 0),
        (32, " \t\r\n\x0b\x0c ", "bb", None, 7),
        (33, generate_text(rng, 30_000), "aa", None, 1),
        (34, "ka" * 3000, "aa", "site1", 1),
        (
            35,
            "ÄÖ Kari\u00a0to 日本語 😀 a\0b <|endoftext|> it's  12,5%\n\nx",
            "aa",
            "",
            1,
        ),
        (-36, "12 34", "cc", "site1", 1),
        (2**62, generate_text(rng, 20, "cc"), None, "site1", 1),
        (None, generate_text(rng, 20), "aa", "site0", 1),
        (None, None, None, None, None),
        (3, generate_text(rng, 40), "aa", "site1", 1),
        rows[6],
        rows[6],
    ]


def make_invalid_embeddings(first_id: int, dimension: int) -> list[tuple]:
    """Build two rows for each kind of invalid embedding."""
    ones = [1.0] * (dimension - 1)
    invalid_vectors = [None, [], ones, [0.0] * dimension]
    invalid_vectors += [[value, *ones] for value in (None, float("nan"), float("inf"))]
    rows = [(first_id + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    return rows + [(None, [1.0, *ones], 0)] * 2


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with those the operators use."""
    extra_cols = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return make_df(spark, rows, schema).coalesce(3).select("*", *extra_cols)


def compute_component_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(ids[node] for node in component) for component in components]
