"""A landed-message table kept by day of creation, whose merges touch only the days they bring, with a change feed.

Messages of one identity have the same payload, so they were created on the same day. A merge
therefore reads and rewrites only the days of its batch, and Spark prunes the others at run time. What
a merge inserts or updates also goes to a feed, one folder for each batch, which other tables follow as a stream.

Layout: ``rows/day=...`` and ``feed/<batch key>``. A merge first rewrites the days and then
publishes its feed folder with a single rename. If it fails before that, repeating it takes out the rows it had
inserted and does it all again; if it had got that far, repeating it does nothing. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.messages import MESSAGE_COLUMNS, merge_changes
from rillet.schemas import LANDED_MESSAGE_SCHEMA
from rillet.session import new_work_path
from rillet.sources import fs

NO_DAY = "none"
FIRST_LOAD = "first-load"
STORED = T.StructType([*LANDED_MESSAGE_SCHEMA.fields, T.StructField("landed_by", T.StringType()), T.StructField("day", T.StringType())])
FEED = T.StructType([*LANDED_MESSAGE_SCHEMA.fields, T.StructField("change", T.StringType())])
# Milliseconds from 1970 to the start of the years 1 and 10000, UTC.
FIRST_MS, END_MS = -62_135_596_800_000, 253_402_300_800_000


def creation_day(created_ms: Column) -> Column:
    """The UTC date of a creation time as text, 'none' if it is missing or outside the years 1 to 9999."""
    sane = F.when((created_ms >= FIRST_MS) & (created_ms < END_MS), created_ms)
    days = F.floor(sane / 86_400_000).cast("int")
    return F.coalesce(F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"), F.lit(NO_DAY))


class DayTable:
    """A landed-message table at ``path`` (key, value, topic, timestamp), kept by day of creation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path, self.feed_path = f"{self.path}/rows", f"{self.path}/feed"

    def _stored(self) -> DataFrame:
        if not fs.exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(self.rows_path)

    def read(self) -> DataFrame:
        """The table's rows."""
        return self._stored().select(*MESSAGE_COLUMNS)

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, which also open the feed."""
        self.merge(rows, FIRST_LOAD, distinct=False)

    def touched(self, batch: DataFrame) -> DataFrame:
        """Stored rows of the days that ``batch`` brings; the files of other days are not read."""
        # Spark prunes partitions at run time only if the other side has a filter, here one that all days pass.
        days = batch.select(creation_day(F.col("value.CreatedTime")).alias("day")).distinct().where("day > ''")
        # One row for each day, so the days are few enough to send to every task whatever the batch.
        return self._stored().join(F.broadcast(days), "day", "left_semi")

    def merge(self, batch: DataFrame, batch_key: str, distinct: bool = True) -> None:
        """Merge decoded messages by key and whole payload; safe to repeat with the same ``batch_key``.

        With ``distinct`` off the batch is only added, repeats included.
        """
        published = f"{self.feed_path}/{batch_key}"
        if fs.exists(self.spark, published):
            return
        # Written first: the batch is decoded once, and the table can't be read while its days are replaced.
        held = self._held(batch.select(*MESSAGE_COLUMNS), "batch")
        stored = self.touched(held).where(~F.col("landed_by").eqNullSafe(batch_key)).drop("day")
        if distinct:
            merged = merge_changes(stored, held)
        else:
            merged = stored.withColumn("change", F.lit(None).cast("string")).unionByName(
                held.withColumns({"landed_by": F.lit(None).cast("string"), "change": F.lit("insert")}))
        landed_by = F.when(F.col("change") == "insert", F.lit(batch_key)).otherwise(F.col("landed_by"))
        merged = self._held(merged.withColumns({"landed_by": landed_by, "day": creation_day(F.col("value.CreatedTime"))}), "merged")
        (merged.drop("change").repartition("day", F.pmod(F.xxhash64("key", "value.InvoiceNumber"), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.rows_path))
        draft = new_work_path(self.spark, "feed")
        merged.where("change IS NOT NULL").select(*FEED.fieldNames()).write.parquet(draft)
        fs.publish(self.spark, draft, published)

    def _held(self, df: DataFrame, name: str) -> DataFrame:
        path = new_work_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def changes(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Inserted and updated rows as a stream: key, value, topic, timestamp and change ('insert' or 'update')."""
        reader = self.spark.readStream.schema(FEED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{self.feed_path}/*")
