"""Invoice ingestion: landed JSON-lines files to raw (bronze) and flat (silver) tables.

``invoice_feed`` holds one row per landed line (``feed_id``, ``file_name``,
``line_no``, ``landed_at``, ``line``); ``invoice_bronze`` holds invoices
landed unchanged, one column per invoice field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import added_fields
from rillet.operators import invoices as I
from rillet.operators.messages import encode_messages
from rillet.operators.nested import profile_fields
from rillet.schemas import INVOICE_FIELDS, INVOICE_SCHEMA
from rillet.session import new_work_path
from rillet.sources.files import stream_json_lines, stream_text_records
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.sinks import append_stream, foreach_batch
from rillet.streaming.triggers import trigger_for

DEFAULT_STORE = "S00000"


def _feed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "invoice_feed").select("line")
    return I.parse_json_lines(feed, "line")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_bronze").select(*INVOICE_FIELDS)


# Jobs on files and streams ---------------------------------------------------

def flatten_files_job(spark: SparkSession, landing: str, table_path: str | None, checkpoint: str,
                      mode: str = "continuous", interval: str = "20 seconds",
                      max_files_per_trigger: int | None = None,
                      query_name: str | None = "invoice_line_items", fmt: str = "parquet",
                      table: str | None = None) -> StreamingQuery:
    """Turn landing invoice files into line items appended to the line-item table.

    ``mode`` is 'continuous' (a micro-batch every ``interval``) or 'drain'
    (process what has landed, then stop); both share one checkpoint, so runs
    in either mode resume where the last one stopped. The line-item table is
    known by its path, by its catalog name ``table``, or by both.
    """
    invoices = stream_json_lines(spark, landing, INVOICE_SCHEMA, max_files_per_trigger)
    return append_stream(I.flatten_invoices(invoices), table_path, checkpoint,
                         trigger_for(mode, interval), query_name, fmt, table)


def bronze_job(spark: SparkSession, landing: str, bronze_path: str | None, checkpoint: str,
               retire: str = "off", archive_dir: str | None = None, mode: str = "continuous",
               interval: str = "20 seconds", max_files_per_trigger: int | None = None,
               query_name: str = "bronze_invoices", fmt: str = "parquet",
               table: str | None = None) -> StreamingQuery:
    """Land invoice files unchanged in the bronze table, optionally retiring read files."""
    invoices = stream_json_lines(spark, landing, INVOICE_SCHEMA, max_files_per_trigger,
                                 retire=retire, archive_dir=archive_dir)
    return append_stream(invoices, bronze_path, checkpoint, trigger_for(mode, interval), query_name, fmt, table)


def open_bronze_job(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str, schema: T.StructType = INVOICE_SCHEMA,
                    retire: str = "off", archive_dir: str | None = None, mode: str = "continuous",
                    interval: str = "20 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land invoice files in a bronze table that also keeps the fields which ``schema`` doesn't declare.

    To declare more, restart the job on its checkpoint with a wider schema (``added_fields.declare``) and read the table with it.
    """
    lines = stream_text_records(spark, landing, "\n", max_files_per_trigger, retire=retire, archive_dir=archive_dir)
    return append_stream(added_fields.parse_keeping_lines(lines, "value", schema), bronze_path, checkpoint,
                         trigger_for(mode, interval), "open_bronze_invoices")


def read_open_bronze(spark: SparkSession, bronze_path: str, schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """The table of :func:`open_bronze_job` with all fields of ``schema``, also in rows that landed before they were declared."""
    return added_fields.as_declared(spark.read.schema(added_fields.bronze_schema(schema)).parquet(bronze_path), schema)


def silver_job(spark: SparkSession, bronze_path: str | None, silver_path: str | None, checkpoint: str,
               mode: str = "continuous", interval: str = "20 seconds",
               max_files_per_trigger: int | None = None,
               query_name: str = "silver_invoices", fmt: str = "parquet",
               bronze_table: str | None = None, table: str | None = None) -> StreamingQuery:
    """Follow the bronze table as a stream and append its line items to the silver table.

    Runs next to :func:`bronze_job` on its own checkpoint; the bronze table is
    the only link between the two queries.
    """
    bronze = stream_table(spark, bronze_path, INVOICE_SCHEMA, fmt, max_files_per_trigger, bronze_table)
    return append_stream(I.flatten_invoices(bronze), silver_path, checkpoint,
                         trigger_for(mode, interval), query_name, fmt, table)


def split_lines(lines: DataFrame, bronze_path: str, quarantine_path: str, batch_id: int = 0) -> None:
    """Write good landed lines to the bronze table and bad ones to the quarantine table.

    ``lines`` has feed_id, file_name, line_no and line. The classification is computed once and
    reused for both tables. Each batch has a ``batch_id=N`` folder of its own in either table, so
    repeating a batch replaces its output and adds nothing.
    """
    checked = I.line_problems(lines.select("feed_id", "file_name", "line_no", "line")).persist()
    try:
        good = I.parse_json_lines(checked.where(F.col("reason").isNull()), "line")
        good.write.mode("overwrite").parquet(f"{bronze_path}/batch_id={batch_id}")
        (checked.where(F.col("reason").isNotNull())
         .select("feed_id", "file_name", "line_no", "reason", "line")
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
    finally:
        checked.unpersist()


def quarantine_stream_job(lines: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str,
                          mode: str = "continuous", interval: str = "20 seconds") -> StreamingQuery:
    """Streaming form of :func:`split_lines`, one split per micro-batch."""
    def split(batch: DataFrame, batch_id: int) -> None:
        split_lines(batch, bronze_path, quarantine_path, batch_id)

    return foreach_batch(lines, split, checkpoint, trigger_for(mode, interval), "invoice_quarantine")


# Jobs over the invoice tables ------------------------------------------------

def invoice_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landed line parsed with the declared invoice schema."""
    return _feed_invoices(spark, tables_dir)


def invoice_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze invoices flattened to one row per line item."""
    return I.flatten_invoices(_bronze(spark, tables_dir))


def line_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of line items in the landed lines."""
    feed = read_table(spark, tables_dir, "invoice_feed").select("line")
    items = I.parse_json_lines(feed, "line").select("InvoiceLineItems")
    return I.line_item_total(items)


def invoice_store_filter(spark: SparkSession, tables_dir: str, store: str = DEFAULT_STORE) -> DataFrame:
    """Landed invoices of one store."""
    return I.invoices_where(_feed_invoices(spark, tables_dir), I.store_condition(store))


def invoice_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split landed lines into a bronze and a quarantine table; returns the quarantined ones."""
    base = new_work_path(spark, "invoice_feed_quarantine")
    split_lines(read_table(spark, tables_dir, "invoice_feed"), f"{base}/bronze", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").drop("batch_id")


def store_invoice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: landed lines and distinct invoices."""
    return I.store_invoice_counts(_feed_invoices(spark, tables_dir).select("StoreID", "InvoiceNumber"))


def line_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: line items, quantity and value from the bronze table."""
    return I.line_items_per_store(_bronze(spark, tables_dir).select("StoreID", "InvoiceLineItems"))


def store_distinct_cards_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: estimated distinct customer cards."""
    return I.approx_distinct_cards(_bronze(spark, tables_dir).select("StoreID", "CustomerCardNo"))


def bronze_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical bronze rows landed more than once."""
    return I.duplicate_groups(_bronze(spark, tables_dir))


def invoice_reissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers landed with more than one distinct content."""
    return I.reissued_invoices(_bronze(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str, key_col: str = "StoreID") -> DataFrame:
    """Bronze invoices encoded as key/value messages keyed by ``key_col``."""
    return encode_messages(_bronze(spark, tables_dir), key_col)


def invoice_file_encode(spark: SparkSession, tables_dir: str, key_col: str = "StoreID") -> DataFrame:
    """Landed invoice lines encoded as key/value messages keyed by store."""
    return encode_messages(_feed_invoices(spark, tables_dir), key_col)


def nested_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice field at any depth: how often it could be filled, how often it is, and its distinct values."""
    return profile_fields(_bronze(spark, tables_dir))


def invoice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each invoice landed through either channel, with the time it held."""
    lines = None
    for place, (table, line_id) in enumerate((("invoice_feed", "feed_id"), ("fallback_feed", "line_id"))):
        order = F.struct("landed_at", F.lit(place).alias("channel"), F.col(line_id).alias("line_id"))
        landed = read_table(spark, tables_dir, table).select("line", order.alias("_order"))
        lines = landed if lines is None else lines.unionByName(landed)
    return I.invoice_versions(I.parse_json_lines(lines, "line", keep=["_order"]), "_order", "landed_at")
