"""Global positions over a total or partial order, computed without a single-task window.

A window with an ORDER BY and no PARTITION BY runs in one task. Here rows are first counted per
distinct order key. The keys are range-partitioned, so each partition holds a stretch of the order,
and every key's position is the count of rows in earlier partitions plus those before it in its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[tuple[str, bool]], out_col: str = "position") -> DataFrame:
    """Append ``out_col`` (bigint): 1 plus the number of rows strictly before a row in ``order``
    [(column, ascending), ...]. Nulls come first in ascending order and last in descending order.

    Rows with equal order keys share a position (SQL ``rank``). Under a total order, positions are 1..n.
    The counted keys are checkpointed to the session's ``spark.checkpoint.dir``.
    """
    keys = [name for name, _ in order]
    sort = [F.col(n).asc_nulls_first() if ascending else F.col(n).desc_nulls_last() for n, ascending in order]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = sizes.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition, whatever the size of the data.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("_part").agg(F.sum("_rows").alias("_rows"))
             .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier")))
    ahead = Window.partitionBy("_part").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("_earlier") + F.coalesce(F.col("_ahead"), F.lit(0)) + 1
    placed = (ranged.withColumn("_ahead", F.sum("_rows").over(ahead)).join(F.broadcast(parts), "_part")
              .withColumn(out_col, position.cast("bigint")))
    if set(keys) == set(df.columns):
        # The keys are the whole rows, so the input need not be read again.
        copies = F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("_copy")
        return placed.select(*df.columns, out_col, copies).drop("_copy")
    known = placed.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], out_col)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return df.join(known, same).select(*df.columns, out_col)
