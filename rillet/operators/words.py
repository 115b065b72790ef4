"""Word counting over period-delimited text.

A record is the text between periods; a token is the text between single
spaces; a kept word is a token that, trimmed of spaces and lower-cased, is made
only of ASCII letters with at most one final line terminator. Tokens are kept
or dropped whole, never cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import (is_plain_word, normalise_token, period_pieces, records_of_pieces,
                                   space_tokens)


def records_from_bodies(df: DataFrame, body_col: str = "body", keep: list[str] | None = None,
                        out_col: str = "value") -> DataFrame:
    """One row per period-delimited record of each file body, with ``keep`` columns."""
    keep = keep or []
    # Split once in its own projection; the record rule reads the pieces three times.
    pieces = df.select(*keep, period_pieces(body_col).alias("_pieces"))
    return pieces.select(*keep, F.explode(records_of_pieces("_pieces")).alias(out_col))


def tokens(records: DataFrame, record_col: str = "value", keep: list[str] | None = None,
           out_col: str = "words") -> DataFrame:
    """One row per space-separated token, empty tokens included, unchanged."""
    keep = keep or []
    return records.select(*keep, F.explode(space_tokens(record_col)).alias(out_col))


def clean_words(token_df: DataFrame, token_col: str = "words", keep: list[str] | None = None,
                out_col: str = "words") -> DataFrame:
    """Normalise tokens and keep only plain-letter words, one row per occurrence."""
    keep = keep or []
    normalised = token_df.select(*keep, normalise_token(token_col).alias(out_col))
    return normalised.where(is_plain_word(F.col(out_col)))


def kept_words(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Kept word occurrences of file bodies (records, then tokens, then clean)."""
    keep = keep or []
    recs = records_from_bodies(df, body_col, keep=keep, out_col="_record")
    toks = tokens(recs, "_record", keep=keep, out_col="_token")
    return clean_words(toks, "_token", keep=keep, out_col="words")


def count_words(words: DataFrame, word_col: str = "words") -> DataFrame:
    """Count per word: ``words string, count bigint``.

    The aggregation is partial on the map side, so very frequent words are
    combined before the shuffle.
    """
    return words.groupBy(F.col(word_col).alias("words")).agg(F.count(F.lit(1)).alias("count"))


def count_words_per_group(words: DataFrame, group_cols: list[str], word_col: str = "words") -> DataFrame:
    """Count per group and word, e.g. per file."""
    return words.groupBy(*group_cols, F.col(word_col).alias("words")).agg(
        F.count(F.lit(1)).alias("count"))


def total_words(counts: DataFrame) -> DataFrame:
    """One row: ``total``, the sum of the counts; null when there is no word."""
    return counts.agg(F.sum("count").cast("bigint").alias("total"))


def vocabulary_size(words: DataFrame, word_col: str = "words") -> DataFrame:
    """One row: ``distinct_words``, the number of distinct kept words (0 if none)."""
    distinct = words.select(word_col).distinct()
    return distinct.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_words"))


def approx_vocabulary_size(words: DataFrame, word_col: str = "words", rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_words_estimate`` from a HyperLogLog++ sketch.

    With ``rsd=0.01`` the standard error is about 1%, so the estimate stays
    well within 5% of the exact count. The sketch is merged across partitions,
    so memory does not grow with the vocabulary.
    """
    return words.agg(F.approx_count_distinct(word_col, rsd).cast("bigint").alias("distinct_words_estimate"))


def telling_words(counts: DataFrame, group_col: str, top: int = 10) -> DataFrame:
    """Per group the ``top`` words that best tell it from the others: words, count, score and position.

    ``counts`` has one row per group and word. A word scores its count times the logarithm of all groups over those that hold
    it, rounded to 6 decimals; equal scores are ordered by word. A word has one row per group, so even the most
    frequent one is a small part of the join.
    """
    groups = counts.select(group_col).distinct().agg(F.count(F.lit(1)).alias("_groups"))
    holding = counts.groupBy("words").agg(F.count(F.lit(1)).alias("_holding"))
    score = F.round(F.col("count") * F.ln(F.col("_groups") / F.col("_holding")), 6)
    scored = counts.join(holding, "words").join(F.broadcast(groups)).select(group_col, "words", "count", score.alias("score"))  # one row
    best = Window.partitionBy(group_col).orderBy(F.desc("score"), "words")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top).withColumn(
        "position", F.col("position").cast("bigint"))
