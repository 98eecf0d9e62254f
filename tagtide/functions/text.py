"""Column expressions for hashtags and tweet text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.times import TIME_FORMAT

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def sorted_distinct_hashtags(hashtags: Column) -> Column:
    """Return the distinct non-null hashtags in ascending order, or null for a null array."""
    return F.sort_array(F.array_except(hashtags, F.array(F.lit(None).cast("string"))))


def array_or_empty(values: Column) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(values, F.array().cast("array<string>"))


def extract_hashtags(content: Column) -> Column:
    """Extract each run of letters, marks, numbers and underscores that directly follows a '#'."""
    return F.regexp_extract_all(content, F.lit(f"#({_WORD_PATTERN})"))


def extract_plain_words(content: Column) -> Column:
    """Extract distinct lowercased words, skipping everything from a '#' to the next whitespace."""
    matches = F.regexp_extract_all(
        F.lower(content), F.lit(rf"(?U)({_WORD_PATTERN})|#\S*")
    )
    return array_or_empty(F.array_except(matches, F.array(F.lit(""))))


def normalize_hashtag(hashtag: Column) -> Column:
    """Normalize a hashtag: apply NFKC, trim spaces, strip leading '#' characters and lowercase."""
    # Spark has no Unicode normalization function, but bundles ICU; calling it keeps rows in the JVM.
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), hashtag, F.lit(True)
    )
    return F.lower(F.ltrim(F.trim(normalized), F.lit("#")))


def to_compact_json(columns: Sequence[str]) -> Column:
    """Serialize the columns as a compact JSON object, including null fields."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
    return F.to_json(F.struct(*columns), options)


def sha256_digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of large values in shuffles and state."""
    return F.unhex(F.sha2(value, 256))
