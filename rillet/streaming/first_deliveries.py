"""A landed-message table that takes each message once and forgets it when no redelivery can follow.

A message is a redelivery if an equal one (same key and payload) is at most ``within_hours`` older. Time is
cut into spans of that length. Of a message's deliveries in one span only the first can count, and it does unless the
last one of an earlier span is near enough. So a minimum and a maximum for each message and span are all that must be
remembered, they can be merged in any order, and a message sent millions of times costs no more than one sent twice.

A span is settled once every topic partition has been read ``disorder_hours`` past its end. Its first deliveries are
then appended for good and the span is forgotten, save the last settled one. Until then they are part
of the table too, but a delivery that is read later and is older may still replace them.

Layout: ``settled/batch_id=N``, and under ``open`` and ``progress`` two slots each that micro-batches overwrite in turn, so
disk use is bounded and a repeated micro-batch starts from the same state. The row in ``progress`` is written last and
makes a micro-batch count. The stream's checkpoint lies in ``checkpoint``, as the state belongs to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.identity import has_identity, identity_hash
from rillet.operators.messages import MESSAGE_COLUMNS
from rillet.schemas import LANDED_MESSAGE_SCHEMA
from rillet.sources import fs

HOUR = 3_600_000_000  # microseconds
SETTLED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LANDED_MESSAGE_SCHEMA)}, batch_id bigint"
OPEN = (f"h bigint, key string, value {LANDED_MESSAGE_SCHEMA['value'].dataType.simpleString()}, span bigint, "
        "first struct<timestamp:timestamp,topic:string>, last timestamp, settled boolean, counts boolean, settles boolean, slot int")
PROGRESS = "topic string, partition int, latest timestamp, batch_id bigint, slot int"


class FirstDeliveries:
    """First deliveries of a topic's messages at ``path``: key, value, topic and timestamp.

    ``partitions`` is the number of topic partitions read. Nothing settles before each has delivered, and one that falls silent
    keeps later spans open, so no message is lost however far one partition is read ahead of another. ``disorder_hours``
    is how far timestamps may fall back within a partition. A record older than that still lands, unless an equal one is remembered.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int, within_hours: int = 6, disorder_hours: int = 24):
        self.spark, self.partitions = spark, partitions
        self.path = path.rstrip("/")
        self.checkpoint = f"{self.path}/checkpoint"
        self.within, self.disorder = within_hours * HOUR, disorder_hours * HOUR

    def _table(self, name: str, schema: str) -> DataFrame:
        if not fs.exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _last(self, before: int | None = None) -> tuple[int, int]:
        """Number and slot of the last whole micro-batch, (-1, 1) if there is none."""
        done = self._table("progress", PROGRESS)
        if before is not None:
            done = done.where(F.col("batch_id") < before)
        last = done.agg(F.max(F.struct("batch_id", "slot")).alias("last")).first()["last"]
        return (last.batch_id, last.slot) if last else (-1, 1)

    def read(self) -> DataFrame:
        """The table after the last whole micro-batch."""
        batch_id, slot = self._last()
        settled = self._table("settled", SETTLED).where(F.col("batch_id") <= batch_id).select(*MESSAGE_COLUMNS)
        waiting = self._table("open", OPEN).where((F.col("slot") == slot) & F.col("counts") & ~F.col("settled") & ~F.col("settles"))
        return settled.unionByName(waiting.select("key", "value", "first.*"))

    def remembered(self) -> DataFrame:
        """What the next micro-batch is compared with: a row for each message and span."""
        return self._remembered(*self._last())

    def _remembered(self, batch_id: int, slot: int) -> DataFrame:
        rows = self._table("open", OPEN).where(F.col("slot") == slot)
        reached = self._reached(self._table("progress", PROGRESS).where(F.col("slot") == slot))
        if reached is not None:
            rows = rows.where(F.col("span") >= reached - 1)
        return rows.select("h", "key", "value", "span", "first", "last", (F.col("settled") | F.col("settles")).alias("settled"))

    def _reached(self, progress: DataFrame) -> int | None:
        """The first span that is not settled, None while a partition has yet to deliver."""
        row = progress.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.min("latest")).alias("latest")).first()
        return (row.latest - self.disorder) // self.within if row.n >= self.partitions else None

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of decoded messages that also have their partition. Safe to repeat."""
        last, held_slot = self._last(before=batch_id)
        slot = 1 - held_slot
        batch = batch.persist()
        try:
            seen = (self._table("progress", PROGRESS).where((F.col("slot") == held_slot) & (F.col("batch_id") == last))
                    .select("topic", "partition", "latest")
                    .unionByName(batch.select("topic", "partition", F.col("timestamp").alias("latest")))
                    .groupBy("topic", "partition").agg(F.max("latest").alias("latest"))).persist()
            reached = self._reached(seen)
            self._judge(batch, self._remembered(last, held_slot), reached).write.mode("overwrite").parquet(f"{self.path}/open/slot={slot}")
            settles = self._table("open", OPEN).where((F.col("slot") == slot) & F.col("settles") & F.col("counts"))
            alone = batch.where(~has_identity(F.col("key"), F.col("value")))
            (settles.select("key", "value", "first.*").select(*MESSAGE_COLUMNS).unionByName(alone.select(*MESSAGE_COLUMNS))
             .write.mode("overwrite").parquet(f"{self.path}/settled/batch_id={batch_id}"))
            (seen.coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(f"{self.path}/progress/slot={slot}"))
            seen.unpersist()
        finally:
            batch.unpersist()

    def _judge(self, batch: DataFrame, remembered: DataFrame, reached: int | None) -> DataFrame:
        """Each message and span with ``counts``, whether its first delivery is none of an earlier one, and ``settles``."""
        message = ["h", "key", "value"]
        new = batch.where(has_identity(F.col("key"), F.col("value"))).select(
            identity_hash(F.col("key"), F.col("value")).alias("h"), "key", "value",
            F.floor(F.unix_micros("timestamp") / self.within).alias("span"), F.struct("timestamp", "topic").alias("first"),
            F.col("timestamp").alias("last"), F.lit(False).alias("settled"))
        spans = remembered.unionByName(new).groupBy(*message, "span").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("settled").alias("settled"))
        earlier = F.unix_micros(F.lag("last").over(Window.partitionBy(*message).orderBy("span")))
        counts = F.coalesce(F.unix_micros("first.timestamp") - earlier > self.within, F.lit(True))
        settles = F.lit(False) if reached is None else ~F.col("settled") & (F.col("span") < reached)
        return spans.select("*", counts.alias("counts"), settles.alias("settles"))
