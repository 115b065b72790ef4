"""Landed invoice lines through three named tables: raw (bronze), line items (silver), sales per item (gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.invoices import flatten_invoices, parse_json_lines
from rillet.schemas import INVOICE_SCHEMA
from rillet.session import new_work_path
from rillet.sources.tables import stream_table
from rillet.streaming.latest import CHANGE, log_latest
from rillet.streaming.sinks import append_stream, foreach_batch, overwrite_table
from rillet.streaming.triggers import trigger_for

LINE = ["landed_at", "feed_id"]


def item_sales(changes: DataFrame) -> DataFrame:
    """Per ItemCode: running invoices, line_items, quantity and total_value, from signed item lists of invoices.

    ``changes`` has sign and payload, the items as JSON. An item that no invoice holds any more has 0 invoices.
    """
    items = F.from_json("payload", "array<struct<ItemCode string, ItemQty bigint, TotalValue double>>")
    each = changes.select("sign", items.alias("items")).select("sign", "items.ItemCode", F.posexplode("items").alias("place", "item"))
    first = F.array_position("ItemCode", F.col("item.ItemCode")) == F.col("place") + 1
    sold = each.where("item.ItemCode IS NOT NULL").select(F.col("item.ItemCode").alias("code"), "sign", "item.ItemQty", "item.TotalValue", first.alias("first"))
    signed = lambda c: F.sum(F.col("sign") * F.col(c))
    # A sum over nothing is null, so the values summed are counted too.
    held = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))) > 0
    return sold.groupBy(F.col("code").alias("ItemCode")).agg(
        F.coalesce(F.sum(F.when(F.col("first"), F.col("sign"))), F.lit(0)).cast("bigint").alias("invoices"),
        F.sum("sign").cast("bigint").alias("line_items"), F.when(held("ItemQty"), signed("ItemQty")).alias("quantity"),
        F.when(held("TotalValue"), signed("TotalValue")).alias("total_value"))


def run_layers(lines: DataFrame, name: str, folder: str, fmt: str = "parquet") -> str:
    """Bring the tables ``name``_bronze, _silver and _gold up to date with a stream of landed lines.

    ``lines`` has feed_id, landed_at and line. Tables and one checkpoint for each layer lie under
    ``folder``. Every layer drains what is new and stops, so a later call resumes there, and one
    without new lines changes nothing. Returns the gold table's name.

    Gold has one row per ItemCode: invoices, line_items, quantity and total_value. An invoice number counts once, by the
    line that landed last; if that line has no items, the invoice adds nothing. A newer line takes back what
    the older one had added, so only the items of new lines are worked on. Sums of values are then exact to rounding.
    """
    spark = lines.sparkSession
    bronze, silver, gold = (f"{name}_{layer}" for layer in ("bronze", "silver", "gold"))

    def finish(query) -> None:
        query.awaitTermination()
        spark.catalog.refreshTable(bronze)

    def land(df: DataFrame, layer: str, table: str) -> None:
        finish(append_stream(df, f"{folder}/{layer}", f"{folder}/checkpoints/{layer}", trigger_for("drain"),
                             fmt=fmt, table=table))

    def amend(changed: DataFrame, batch_id: int) -> None:
        """Replace the changed items' rows. The totals are whole, so repeating a batch does no harm."""
        amended = changed.where("invoices > 0")
        if spark.catalog.tableExists(gold):
            amended = spark.table(gold).join(changed.select("ItemCode"), "ItemCode", "left_anti").unionByName(amended)
        draft = new_work_path(spark, "gold")  # a table can't be read while it is replaced
        amended.write.parquet(draft)
        overwrite_table(spark.read.parquet(draft), f"{folder}/gold", fmt, gold)

    def followed() -> DataFrame:
        return stream_table(spark, None, INVOICE_SCHEMA, table=bronze)

    land(parse_json_lines(lines, "line", keep=LINE), "bronze", bronze)
    land(flatten_invoices(followed()), "silver", silver)
    spark.catalog.refreshTable(silver)
    items = F.to_json(F.transform("InvoiceLineItems", lambda i: F.struct(*(i[c].alias(c) for c in ("ItemCode", "ItemQty", "TotalValue")))))
    versions = followed().select(F.col("InvoiceNumber").alias("key"), F.unix_micros("landed_at").alias("major"),
                                 F.col("feed_id").alias("minor"), F.coalesce(items, F.lit("")).alias("payload"))
    log = f"{folder}/sales_versions"
    finish(log_latest(versions, log, f"{folder}/checkpoints/sales_versions", trigger_for("drain")))
    sales = item_sales(stream_table(spark, log, T.StructType.fromDDL(CHANGE)))
    finish(foreach_batch(sales, amend, f"{folder}/checkpoints/item_sales", trigger_for("drain"), output_mode="update"))
    return gold
