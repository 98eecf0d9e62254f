"""Language identification by Bayesian fusion of text, markup and URL signals.

    P(language | all) ∝ P(text | language) P(declared | language) P(language | host)

The first factor is a naive Bayes model over byte trigrams. The other two, the reliability of each
declared language and each host's language distribution, are estimated from the input by summing
the text model's probabilities per group. Distributions are smoothed hierarchically: host towards
domain, domain towards top-level domain, and top-level domain towards the global distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm import arrays
from tagtide.llm.corpus import count_cells, make_text_udf
from tagtide.operators.messages import with_column_no_pushdown
from tagtide.scratch import prepare_lookup, materialize_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HOST_LEVELS = ("suffix", "domain", "host")
_BUCKET_BITS = 16
_FOREIGN_SHARE = 0.1
_CORRECT_DECLARATION_RATE = 0.9
# Lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Naive Bayes model storing the log probability of each trigram bucket per language.

    The last language is `UNDETERMINED`, which has a uniform trigram distribution. It scores highest
    when a text matches none of the other languages.
    """

    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> TrigramLanguageModel:
        """Fit the model on trigram counts of `text` per `lang`, skipping rows missing either."""
        labelled = documents.filter(F.col("lang") != UNDETERMINED)
        lang_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        languages = [*sorted(row.lang for row in lang_rows), UNDETERMINED]

        def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            buckets, offsets = _hash_trigrams(batch["text"])
            yield np.repeat(
                batch["number"].to_numpy() << _BUCKET_BITS, np.diff(offsets)
            ) + buckets

        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        indexed = labelled.select("text", lang_idx.alias("number"))
        counts = count_cells(
            indexed, iter_cell_indices, (len(languages), 2**_BUCKET_BITS)
        )
        counts[-1] = 1
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        probs = (1 - _FOREIGN_SHARE) * frequencies + _FOREIGN_SHARE / 2**_BUCKET_BITS
        return cls(languages, np.log(probs).astype(np.float32))

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return each text's letter byte count (`letters`) and normalized likelihoods (`votes`)."""
        buckets, offsets = _hash_trigrams(texts)
        # Each byte appears in three trigrams, so divide the log-likelihoods by three.
        scores = (
            np.array(
                [
                    arrays.row_sums(log_probs[buckets], offsets)
                    for log_probs in self.log_chances
                ]
            ).T
            / 3
        )
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs = arrays.matrix_to_lists(
            likelihoods / likelihoods.sum(axis=1, keepdims=True)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), probs], ["letters", "votes"]
        )


def extract_page_signals(
    html_col: str = "html", url_col: str = "url"
) -> dict[str, Column]:
    """Extract the `text`, `declared` language and `host` of web pages for `identify_languages`."""
    markup_re = r"<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    lang_attr_re = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return {
        "text": F.regexp_replace(html_col, f"(?is){markup_re}", " "),
        "declared": F.regexp_extract(html_col, lang_attr_re, 1),
        "host": F.regexp_extract(
            url_col, r"^\s*(?:\w+://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        ),
    }


def identify_languages(
    df: DataFrame,
    model: TrigramLanguageModel,
    text: Column | str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    concentration: float = 10.0,
) -> DataFrame:
    """Add each row's most likely `language` and its posterior probability as `confidence`.

    declared: the row's declared language code. Ignored if omitted, null or empty.
    host: the row's source hostname. Ignored if omitted, null or empty.
    concentration: smoothing strength, as the weight of the parent level in number of rows.

    Texts that are null or have no letters are `UNDETERMINED` with confidence 0. Ties are broken
    alphabetically. Each row is excluded from its own prior (leave-one-out), but duplicate rows each
    contribute. The input is scanned twice. It is shuffled once if there are too many hosts to
    broadcast, and not at all otherwise.
    """
    spark = df.sparkSession
    score_udf = make_text_udf(spark, model.weigh, "letters long, votes array<double>")
    declared = _normalize_name(declared)
    fallback = F.when(declared.isNotNull(), UNDETERMINED)
    signals = df.select(
        F.struct("*").alias("row"),
        score_udf(text).alias("text"),
        F.when(declared.isin(model.languages), declared)
        .otherwise(fallback)
        .alias("declared"),
        *_extract_host_levels(_normalize_name(host)),
    ).select("*", "text.*")

    sum_probs = F.array(
        *(F.sum(F.col("votes")[i]) for i in range(len(model.languages)))
    )
    grouped = signals.filter("letters > 0").groupBy("declared", *_HOST_LEVELS)
    counts = materialize_with_metrics(grouped.agg(sum_probs.alias("votes")))
    counts_by_declared = dict(counts.rows.groupBy("declared").agg(sum_probs).collect())
    global_counts = sum(
        map(np.array, counts_by_declared.values()), np.ones(len(model.languages))
    )

    hosts = counts.rows.select(*_HOST_LEVELS).distinct()
    for level in _HOST_LEVELS:
        level_counts = counts.rows.groupBy(level).agg(sum_probs.alias(f"of_{level}"))
        hosts = hosts.join(prepare_lookup(level_counts, counts), level, "left")

    scored = signals.join(
        prepare_lookup(hosts.drop("suffix", "domain"), counts), "host", "left"
    )
    scored = scored.withColumn(
        "belief", F.lit((global_counts / global_counts.sum()).tolist())
    )
    for level in _HOST_LEVELS:
        leave_one_out = F.zip_with(
            f"of_{level}", "votes", lambda total, own: F.abs(total - own)
        )
        smoothed = F.zip_with(
            leave_one_out, "belief", lambda n, prior: n + concentration * prior
        )
        scored = _update_posterior(scored, smoothed)
    declaration_probs = spark.createDataFrame(
        _estimate_declaration_likelihoods(counts_by_declared, model, concentration)
    )
    scored = scored.join(F.broadcast(declaration_probs), "declared", "left")
    for likelihood_col in ("chances", "votes"):
        scored = _update_posterior(
            scored, F.zip_with("belief", likelihood_col, lambda prior, p: prior * p)
        )

    max_prob = F.array_max("belief")
    has_letters = F.col("letters") > 0
    language = F.get(
        F.lit(model.languages), F.array_position("belief", max_prob).cast("int") - 1
    )
    output_row = (
        F.col("row")
        .withField("language", F.when(has_letters, language).otherwise(UNDETERMINED))
        .withField("confidence", F.when(has_letters, max_prob).otherwise(0.0))
    )
    return with_column_no_pushdown(scored, "row", output_row).select("row.*")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of byte trigrams with a letter in the middle, and offsets by text."""
    content, offsets = arrays.binary_to_ragged(texts)
    folded = _CASE_FOLD_TABLE[np.insert(content, offsets, 0)]
    pos = np.flatnonzero(folded[1:-1])
    trigrams = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:])[pos]
    padded_offsets = offsets + np.arange(len(offsets))
    return arrays.multiplicative_hash(trigrams, _BUCKET_BITS), np.searchsorted(
        pos, padded_offsets
    )


def _normalize_name(name: Column | None) -> Column:
    return F.nullif(F.lower(F.lit(name).cast("string")), F.lit(""))


def _extract_host_levels(host: Column) -> list[Column]:
    suffix = F.regexp_substr(host, F.lit(r"\.[a-z][a-z0-9-]*$"))
    domain_re = (
        r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"
    )
    domain = F.regexp_substr(host, F.lit(domain_re))
    return [
        level.alias(name) for level, name in zip((suffix, domain, host), _HOST_LEVELS)
    ]


def _update_posterior(df: DataFrame, weights: Column) -> DataFrame:
    """Replace `belief` with `weights` normalized to sum to 1, where `weights` is not null."""
    updated = df.withColumn("belief", F.coalesce(weights, "belief"))
    summed = updated.withColumn(
        "sum", F.aggregate("belief", F.lit(0.0), lambda acc, x: acc + x)
    )
    return summed.withColumn(
        "belief", F.transform("belief", lambda x: x / F.col("sum"))
    )


def _estimate_declaration_likelihoods(
    counts: dict[str | None, list[float]],
    model: TrigramLanguageModel,
    concentration: float,
) -> pa.Table:
    """Estimate P(declared | language), returned as a `chances` array per `declared` language."""
    n_langs = len(model.languages)
    confusion = np.array(
        [counts.get(declared, np.zeros(n_langs)) for declared in model.languages]
    )
    confusion += concentration * (
        _CORRECT_DECLARATION_RATE * np.eye(n_langs)
        + (1 - _CORRECT_DECLARATION_RATE) / n_langs
    )
    likelihoods = arrays.matrix_to_lists(confusion / confusion.sum(axis=0))
    return pa.table({"declared": model.languages, "chances": likelihoods})
