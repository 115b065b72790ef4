"""Connected components of a graph given by its links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import kept


def components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``root``, the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b``. Rounds of large-star and small-star steps move every
    link towards the smallest neighbour; their number grows with the logarithm of the graph. Each
    round is written to the shared folder, so a lost executor costs one round at most. A node with
    very many links takes part as a plain aggregate and join, which Spark combines and splits.
    """
    spark = links.sparkSession
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state, before = spark.read.parquet(kept(pairs, "links")), None
    while True:
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        # Large star: every larger neighbour of u is linked to the smallest node around u.
        large = both.where("v > u").join(least, F.col("u") == F.col("n")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = spark.read.parquet(kept(large.where("u != v").distinct(), "large-star"))
        # Small star: u and its smaller neighbours are linked to the smallest of them.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = (large.join(low.withColumnRenamed("u", "n"), F.col("u") == F.col("n"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", F.col("m").alias("v"))))
        state = spark.read.parquet(kept(moved.where("u != v").distinct(), "small-star"))
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
