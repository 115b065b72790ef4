"""Message topics: snapshots, decoding, landing by append or idempotent upsert, replay,
publishing and per-batch SQL.

``topic_messages`` holds records as a topic reader returns them (key and value
bytes, topic, partition, offset, timestamp, timestampType); ``landed_messages``
is the landed-message table (key, value struct, topic, timestamp). Streaming
jobs take any streaming frame with the topic reader's columns, such as
:func:`rillet.sources.kafka.stream_topic`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import invoices as I
from rillet.operators import messages as M
from rillet.schemas import INVOICE_SCHEMA
from rillet.session import ensure_checkpoint_dir, new_work_path
from rillet.sources import fs
from rillet.sources.files import stream_json_lines
from rillet.sources.tables import read_table
from rillet.streaming.day_table import DayTable
from rillet.streaming.first_deliveries import FirstDeliveries
from rillet.streaming.sinks import append_stream, complete_stream, foreach_batch, sql_per_batch
from rillet.streaming.triggers import trigger_for
from rillet.streaming.upsert import MessageTable, batch_key_for

INVOICE_TOPIC = "invoices"
DEFAULT_STORE = "S00000"
STARTS = "topic string, partition int, start_offset bigint"
# Start time of the "start from latest" example: 2026-03-16 00:00:00 UTC.
LATEST_START_TIME = "2026-03-16 00:00:00+00:00"


def store_sql(view: str) -> str:
    """SQL keeping the messages of store ``:store`` of a micro-batch offered as ``view``."""
    return f"SELECT * FROM {view} WHERE key = :store"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def _decoded_invoices(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return M.decode_messages(M.subscribe(_records(spark, tables_dir), INVOICE_TOPIC), keep=keep)


# Streaming jobs --------------------------------------------------------------

def append_job(records: DataFrame, table_path: str | None, checkpoint: str, topics=(INVOICE_TOPIC,),
               mode: str = "continuous", interval: str = "10 seconds",
               query_name: str | None = "topic_append", fmt: str = "parquet",
               table: str | None = None) -> StreamingQuery:
    """Decode the topic stream and append every record once to the landed-message table.

    The stream's starting offsets apply only when ``checkpoint`` is new; a
    restart resumes from the saved offsets.
    """
    decoded = M.decode_messages(M.subscribe(records, list(topics)))
    return append_stream(decoded, table_path, checkpoint, trigger_for(mode, interval), query_name, fmt, table)


def append_after_job(records: DataFrame, starts: DataFrame, table_path: str, checkpoint: str,
                     topics=(INVOICE_TOPIC,), **options) -> StreamingQuery:
    """Like :func:`append_job`, but skips what was in the topic before each partition's start offset.

    ``starts`` has topic, partition and start_offset, such as ``start_offsets_at`` finds. It applies only
    when ``checkpoint`` is new: the offsets are kept beside it, and a restart uses those.
    """
    spark = records.sparkSession
    held = f"{checkpoint.rstrip('/')}-start-offsets"
    if not fs.exists(spark, f"{held}/_SUCCESS"):
        starts.write.mode("append").parquet(held)
    after = M.records_after(M.subscribe(records, list(topics)), spark.read.schema(STARTS).parquet(held))
    return append_job(after, table_path, checkpoint, topics, **options)


def upsert_job(records: DataFrame, table: MessageTable, checkpoint: str, topics=(INVOICE_TOPIC,),
               mode: str = "continuous", interval: str = "10 seconds",
               query_name: str | None = "topic_upsert") -> StreamingQuery:
    """Decode the topic stream and merge each micro-batch into the landed-message table.

    Redelivered records add no rows; a retried micro-batch changes nothing
    further. The table is created by the first batch when absent.
    """
    decoded = M.decode_messages(M.subscribe(records, list(topics)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_key_for(checkpoint, batch_id))

    return foreach_batch(decoded, merge, checkpoint, trigger_for(mode, interval), query_name)


def day_upsert_job(records: DataFrame, table: DayTable, checkpoint: str, topics=(INVOICE_TOPIC,),
                   mode: str = "continuous", interval: str = "10 seconds",
                   query_name: str | None = "topic_day_upsert") -> StreamingQuery:
    """Like :func:`upsert_job`, into a table kept by day, which also tells other tables what changed."""
    decoded = M.decode_messages(M.subscribe(records, list(topics)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_key_for(checkpoint, batch_id))

    return foreach_batch(decoded, merge, checkpoint, trigger_for(mode, interval), query_name)


def first_deliveries_job(records: DataFrame, table: FirstDeliveries, topics=(INVOICE_TOPIC,), mode: str = "continuous",
                         interval: str = "10 seconds", query_name: str | None = "topic_first_deliveries") -> StreamingQuery:
    """Decode the topic stream and land each message once, without the redeliveries of the next hours.

    Resumes from the table's own checkpoint, with all that is still remembered.
    """
    decoded = M.decode_messages(M.subscribe(records, list(topics)), keep=["partition"])
    return foreach_batch(decoded, table.merge, table.checkpoint, trigger_for(mode, interval), query_name)


def changed_silver_job(table: DayTable, silver_path: str, checkpoint: str, mode: str = "continuous",
                       interval: str = "10 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the line items of newly inserted messages to the silver table.

    Updates change only a message's topic and time, so a redelivery adds no line items.
    """
    inserted = table.changes(max_files_per_trigger).where("change = 'insert'").select("value.*")
    return append_stream(I.flatten_invoices(inserted), silver_path, checkpoint, trigger_for(mode, interval), "silver_from_changes")


def replay_checkpoint(checkpoint: str) -> str:
    """A fresh progress folder for a replay, never the normal checkpoint."""
    return f"{checkpoint.rstrip('/')}-replay-{uuid.uuid4().hex[:12]}"


def replay_job(records_from_earliest: DataFrame, table: MessageTable, checkpoint: str,
               topics=(INVOICE_TOPIC,), mode: str = "drain", interval: str = "10 seconds",
               query_name: str | None = "topic_replay") -> StreamingQuery:
    """Re-ingest a topic from its earliest offset on fresh progress, upserting into ``table``.

    Opt-in: the normal job resumes from ``checkpoint``; this one writes its
    progress next to it and leaves it untouched. Redelivered records match
    their landed rows, so only records without identity add rows.
    """
    return upsert_job(records_from_earliest, table, replay_checkpoint(checkpoint), topics,
                      mode, interval, query_name)


def replay_gaps(records: DataFrame, table: DayTable, topics=(INVOICE_TOPIC,)) -> DataFrame:
    """Land the records of a bounded topic read that never landed, and nothing else.

    Returns the runs of missing records found before: topic, partition, first_offset, last_offset and records. No
    stream is started, so the normal ingestion and its checkpoint go on as they are.
    """
    spark = records.sparkSession
    decoded = M.decode_messages(M.subscribe(records, list(topics)), keep=["partition", "offset"])
    held = new_work_path(spark, "topic-gaps")
    M.missing_records(decoded, table.read()).write.parquet(f"{held}/records")
    marked = spark.read.parquet(f"{held}/records")
    M.missing_runs(marked).write.parquet(f"{held}/runs")
    table.merge(marked.where("missing"), held.rsplit("/", 1)[-1])
    return spark.read.parquet(f"{held}/runs")


def sql_job(records: DataFrame, sql: str, view_name: str, out_path: str, checkpoint: str,
            topics=(INVOICE_TOPIC,), mode: str = "continuous", interval: str = "10 seconds",
            args: dict | None = None, query_name: str | None = "topic_sql") -> StreamingQuery:
    """Run a caller's SQL, with its named parameters, over every decoded micro-batch and append each result."""
    decoded = M.decode_messages(M.subscribe(records, list(topics)))
    return sql_per_batch(decoded, sql, view_name, out_path, checkpoint, trigger_for(mode, interval),
                         query_name=query_name, args=args)


def running_key_count_job(records: DataFrame, table_path: str, checkpoint: str,
                          topics=(INVOICE_TOPIC,), mode: str = "back_to_back",
                          interval: str = "10 seconds", query_name: str | None = "key_counts",
                          state_partitions: int | None = None) -> StreamingQuery:
    """Running count of records per key (null keys are one group), rewritten each micro-batch.

    A new checkpoint spreads the counts over ``state_partitions`` (the session's shuffle partitions if unset). Each
    micro-batch saves all of them, so a few are enough for small micro-batches and keys that fit in memory.
    """
    keys = M.subscribe(records, list(topics)).select(M.utf8_text(F.col("key")).alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    start = lambda: complete_stream(counts, table_path, checkpoint, trigger_for(mode, interval), query_name=query_name)
    if state_partitions is None:
        return start()
    # A query keeps the settings that its session had when it started.
    conf = records.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def invoice_messages_stream(spark: SparkSession, landing: str, condition: Column | str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoices from landing files that meet ``condition``, encoded as key/value messages keyed by store."""
    invoices = stream_json_lines(spark, landing, INVOICE_SCHEMA, max_files_per_trigger)
    return M.encode_messages(I.invoices_where(invoices, condition), "StoreID")


# Jobs over the topic and landed tables ---------------------------------------

def topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything in topic 'invoices', undecoded."""
    return M.subscribe(_records(spark, tables_dir), INVOICE_TOPIC)


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded: key, the invoice fields, topic, timestamp."""
    return M.payload_columns(M.decode_messages(_records(spark, tables_dir)))


def message_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages with their position, newest first."""
    ensure_checkpoint_dir(spark)
    landed = read_table(spark, tables_dir, "landed_messages").select(*M.MESSAGE_COLUMNS)
    return M.payload_columns(M.newest_first(landed))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, record count and latest timestamp."""
    return M.offset_ranges(_records(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))


def message_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload is missing, empty, malformed or mistyped."""
    return M.decode_problems(_records(spark, tables_dir).select("topic", "partition", "offset", "value"))


def merge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-message table after merging the decoded topic into it as one batch."""
    target = read_table(spark, tables_dir, "landed_messages")
    return M.payload_columns(M.merge_messages(target, _decoded_invoices(spark, tables_dir)))


def message_dedup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded topic with redelivered twins reduced to the newest of each."""
    return M.payload_columns(M.latest_per_identity(_decoded_invoices(spark, tables_dir)))


def invoice_upsert_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each invoice number."""
    records = M.with_payload(M.subscribe(_records(spark, tables_dir), INVOICE_TOPIC))
    latest = M.latest_per_invoice_number(M.decode_messages(records, keep=["partition", "offset"]))
    fields = INVOICE_SCHEMA.fieldNames()
    return latest.select("invoice_number", "key", *[F.col("value")[f].alias(f) for f in fields], "timestamp")


def topic_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded invoice messages flattened into line items."""
    records = M.with_payload(M.subscribe(_records(spark, tables_dir), INVOICE_TOPIC))
    return I.flatten_invoices(M.decode_messages(records).select("value.*"))


def topic_from_latest(spark: SparkSession, tables_dir: str, start_time: str = LATEST_START_TIME) -> DataFrame:
    """Records that a reader starting at the latest offsets at ``start_time`` receives, decoded."""
    records = M.subscribe(_records(spark, tables_dir), INVOICE_TOPIC)
    after = M.records_after(records, M.start_offsets_at(records, start_time))
    return M.payload_columns(M.decode_messages(after))
