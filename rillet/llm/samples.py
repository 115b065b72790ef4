"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 5) -> DataFrame:
    """About ``most`` rows, all of them if there are no more, chosen by a hash of ``key``.

    The same rows are chosen in every run, wherever they are stored.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(hash_place(F.col(key), seed) < int(RANGE * most / total))


def hash_place(key: Column, seed: int) -> Column:
    """A hash of ``key`` between 0 and ``RANGE``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(RANGE))
