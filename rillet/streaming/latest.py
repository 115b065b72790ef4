"""A log of what changed, so that totals further on are corrected instead of computed anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.sources import fs
from rillet.streaming.sinks import foreach_batch

CHANGE = "key string, sign int, major bigint, minor bigint, payload string, batch_id bigint"
VERSION = ["major", "minor", "payload"]


def latest_changes(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """How ``rows`` change the latest version of each key: key, sign, major, minor and payload.

    Rows have key, major, minor and payload; the latest has the greatest (``major``, ``minor``), two whole numbers. When a
    later one arrives, the old one comes out with sign -1 and the new one with sign 1. A row older than the latest
    changes nothing, so rows may arrive in any order. ``earlier`` has all changes so far. Null keys are left out.
    """
    rows = rows.where(F.col("key").isNotNull())
    newest = rows.groupBy("key").agg(F.max(F.struct(*VERSION)).alias("new"))
    # Only versions of keys that came again are shuffled, however long the log is.
    again = earlier.where("sign = 1").join(rows.select("key"), "key", "left_semi")
    held = again.groupBy("key").agg(F.max(F.struct(*VERSION)).alias("old"))
    changed = newest.join(held, "key", "left").where("old IS NULL OR new > old")
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
                     F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")))
    return (changed.select("key", F.explode(signed).alias("change")).where("change.version IS NOT NULL")
            .select("key", "change.sign", "change.version.*"))


def log_latest(rows: DataFrame, log: str, checkpoint: str, trigger: dict, query_name: str | None = None) -> StreamingQuery:
    """Write the :func:`latest_changes` of every micro-batch of a stream to a ``batch_id=N`` folder of their own under ``log``.

    A retried micro-batch compares with earlier ones only and replaces its own folder. Follow the log once this query has ended.
    """
    spark = rows.sparkSession
    start = f"{log}/batch_id=-1"
    if not fs.exists(spark, f"{start}/_SUCCESS"):  # so that the log can be read before anything has changed
        spark.createDataFrame([], CHANGE).drop("batch_id").write.mode("append").parquet(start)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = batch.sparkSession.read.schema(CHANGE).parquet(log).where(F.col("batch_id") < batch_id)
        latest_changes(batch, earlier).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return foreach_batch(rows, write, checkpoint, trigger, query_name)
