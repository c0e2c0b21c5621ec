"""Text expressions: folding for case-insensitive keys, padding, widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Capitals whose full lower-case mapping differs from the simple one:
# U+0130 (dotted capital I, full mapping adds a combining dot) and U+03A3
# (capital sigma, full mapping gives a final sigma at the end of a word).
_SIMPLE_LOWER_FROM = "\u0130\u03a3"
_SIMPLE_LOWER_TO = "i\u03c3"


def simple_lower(text: Column) -> Column:
    """Lower case by Unicode simple (one code point to one) case mapping."""
    return F.lower(F.translate(text, _SIMPLE_LOWER_FROM, _SIMPLE_LOWER_TO))


def fold(text: Column) -> Column:
    """Trailing spaces (U+0020) removed, then lower-cased; leading spaces stay.

    This is how a case-insensitive, trailing-space-insensitive collation
    compares keys.
    """
    return simple_lower(F.rtrim(text))


def is_padded(text: Column) -> Column:
    """A non-null value that changes when leading/trailing U+0020 are removed."""
    return text.isNotNull() & (F.trim(text) != text)


def join_key_text(cols: list[str], sep: str = " | ") -> Column:
    """Key values as text joined by `sep`, for reports naming a composite key."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in cols])
