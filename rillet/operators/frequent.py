"""Frequent items with a bounded error, from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item_col: str, support: float, error: float,
                   out_item: str = "words", out_count: str = "estimated_count") -> DataFrame:
    """Items that make up at least ``support`` of all N non-null items, with estimated counts.

    Every item with a true count of at least ``support * N`` is reported, none below
    ``(support - error) * N`` is, and each estimate is within ``error * N`` of the true count.
    Memory per task is O(1/error).
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # A sketch of m counters overestimates by at most 3.5 * N / m and never underestimates.
    counters = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - error))
    items = df.select(F.col(item_col).cast("string").alias("item")).where("item IS NOT NULL")
    sketch = items.agg(F.expr(f"approx_top_k(item, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketch.select("total", F.explode("top").alias("top")).where(F.col("top.count") >= support * F.col("total"))
            .select(F.col("top.item").alias(out_item), F.col("top.count").cast("bigint").alias(out_count)))
