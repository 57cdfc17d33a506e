"""Small text helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def or_unknown(name: str) -> Column:
    """Replace nulls in a grouping column with `unknown`, keeping the column name."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def stable_id(*parts: Column) -> Column:
    """Hash `parts` into a deterministic 32-character id that is stable across reruns."""
    return F.substring(
        F.sha2(F.to_json(F.array(*[part.cast("string") for part in parts])), 256), 1, 32
    )


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into sequences of ASCII letters, digits and underscores."""
    # Only these two letters have locale-dependent lowercasing. Dotted I becomes i plus a dot that ends the token.
    normalized = F.replace(
        F.replace(text, F.lit("I"), F.lit("i")), F.lit("İ"), F.lit("i ")
    )
    return F.regexp_extract_all(F.lower(normalized), F.lit(r"\w+"), 0)
