"""Text helpers: words, normalisation and stable hashing."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopreel.functions.times import col_of

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def words(text: str | Column) -> Column:
    """Array of the lower-cased text's words (maximal runs of Unicode letters).

    An empty array for NULL text.
    """
    t = F.lower(col_of(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(f"({WORD_PATTERN})"), 1), F.array().cast("array<string>"))


def squeeze_spaces(text: str | Column) -> Column:
    """Runs of white space become one space; the result is trimmed. NULL stays NULL."""
    return F.trim(F.regexp_replace(col_of(text), r"\s+", " "))


def sha256_hex(*parts: str | Column, sep: str = "|") -> Column:
    """Lower-case SHA-256 hex of the parts joined by ``sep``."""
    cols = [col_of(p).cast("string") for p in parts]
    joined = cols[0] if len(cols) == 1 else F.concat_ws(sep, *cols)
    return F.sha2(joined, 256)


def canonical_label(c: str | Column, null_as: str = "unknown") -> Column:
    """Stripped, lower-cased, spaces to underscores; NULL becomes ``null_as``."""
    return F.coalesce(F.regexp_replace(norm_label(c), " ", "_"), F.lit(null_as))


def trimmed_or_unknown(c: str | Column) -> Column:
    """Stripped text; NULL becomes 'Unknown'; an empty string stays empty."""
    return F.coalesce(strip(c), F.lit("Unknown"))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks). NULL stays NULL."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def norm_label(c: str | Column) -> Column:
    """Stripped and lower-cased, for comparing spellings."""
    return F.lower(strip(c))
