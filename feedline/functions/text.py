"""Column expressions for cleaning, splitting and typing delimited text.

All functions take and return ``Column`` objects and use only built-in Spark
expressions, so they stay inside whole-stage code generation and work the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else. \A and \z anchor
# at the true ends of the text (Java's $ would also match before a final
# line break).
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote (U+0022); nothing else changes, NULL stays NULL.

    A fixed-string replace works on the UTF-8 bytes directly, with no
    per-character lookup.
    """
    return F.replace(_col(text), F.lit('"'), F.lit(""))


def drop_trailing(text: Column | str, separator: str) -> Column:
    """Remove every trailing occurrence of the one-character ``separator``."""
    return F.rtrim(_col(text), F.lit(separator))


def split_all(text: Column | str, separator: str) -> Column:
    """Split on the one-character ``separator`` keeping every empty field; empty text is one empty field."""
    return F.split(_col(text), separator if separator.isalnum() else "\\" + separator, -1)


def split_fields(text: Column | str, separator: str) -> Column:
    """Split on ``separator`` keeping inner empty fields and dropping trailing ones.

    Trailing separators are removed first, then the text is cut at every
    separator. Empty text (or text made only of separators) gives an empty
    array. The separator must be a single character.
    """
    trimmed = drop_trailing(text, separator)
    return (
        F.when(trimmed.isNull(), F.lit(None))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(split_all(trimmed, separator))
    )


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, NULL when the array is shorter."""
    return F.get(_col(fields), index)


def int_strict(text: Column | str) -> Column:
    """A signed 32-bit decimal integer, or NULL.

    Only an optional ``+``/``-`` followed by ASCII digits whose value fits in
    32 bits is accepted (leading zeros allowed). Spaces, decimals, other
    digit scripts, empty text and overflow all give NULL.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def int_or_zero(text: Column | str) -> Column:
    """Like ``int_strict`` but empty text gives 0."""
    c = _col(text)
    return F.when(c == "", F.lit(0)).otherwise(int_strict(c))


def ascii_upper(text: Column | str) -> Column:
    """ASCII letters in upper case; all other characters stay."""
    return F.translate(_col(text), string.ascii_lowercase, string.ascii_uppercase)


def scheme(text: Column | str) -> Column:
    """The scheme that a spelling such as ``cir`` or ``CIR `` stands for; NULL stays NULL."""
    return ascii_upper(F.trim(_col(text)))
