"""Text expressions for period-delimited records and plain-letter words.

All of these are JVM-side built-ins, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A kept word: one or more ASCII letters a-z, optionally followed by exactly one
# final line terminator (\r\n, \n, \r, U+0085, U+2028 or U+2029). This is what
# Java's `$` accepts at the end of input, spelled out so the rule does not
# depend on anchor semantics.
PLAIN_WORD_PATTERN = "^[a-z]+(?:\\r\\n|[\\n\\r\\u0085\\u2028\\u2029])?\\z"

# The record delimiter of text files: only a period ends a record.
RECORD_DELIMITER = "."


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_pieces(body: Column | str) -> Column:
    """The pieces of a file body between periods, the last one included even when empty."""
    return F.split(_as_col(body), "\\.", -1)


def records_of_pieces(pieces: Column | str) -> Column:
    """Records from :func:`period_pieces`: the last piece counts only when non-empty."""
    pieces = _as_col(pieces)
    return F.when(
        F.element_at(pieces, -1) == F.lit(""),
        F.slice(pieces, 1, F.size(pieces) - 1),
    ).otherwise(pieces)


def period_records(body: Column | str) -> Column:
    """Array of the records of a file body, split at every period.

    Newlines stay inside records. The piece after the last period counts only
    when non-empty, and an empty body has no records, which is how a text
    reader with a period as line separator treats a file.
    """
    return records_of_pieces(period_pieces(body))


def space_tokens(record: Column | str) -> Column:
    """Array of tokens split at every single space; empty tokens are kept."""
    return F.split(_as_col(record), " ", -1)


def normalise_token(token: Column | str) -> Column:
    """Trim surrounding spaces only (not tabs or newlines), then lower-case."""
    return F.lower(F.trim(_as_col(token)))


def is_plain_word(word: Column | str) -> Column:
    """True for a normalised token made only of ASCII letters (see PLAIN_WORD_PATTERN)."""
    w = _as_col(word)
    return w.isNotNull() & (w != F.lit("")) & w.rlike(PLAIN_WORD_PATTERN)
