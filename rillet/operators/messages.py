"""Message operators: decode and encode topic records, order, deduplicate and merge them.

A decoded message is ``key string, value <invoice struct>, topic string,
timestamp timestamp``. Its identity is its key plus its whole payload
(see :mod:`rillet.functions.identity`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.identity import has_identity, identity_hash
from rillet.functions.json_checks import keep_flagged, parse_object, with_json_problem
from rillet.operators.ranking import global_position
from rillet.schemas import INVOICE_SCHEMA

MESSAGE_COLUMNS = ["key", "value", "topic", "timestamp"]


def utf8_text(c: Column) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def subscribe(records: DataFrame, topics: list[str] | str) -> DataFrame:
    """Records of the given topics only, as a topic subscription delivers them."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(topics))


def decode_messages(records: DataFrame, schema: T.StructType = INVOICE_SCHEMA,
                    keep: list[str] | None = None) -> DataFrame:
    """key as UTF-8 text and value parsed against ``schema``; topic and timestamp kept.

    A null or empty value gives a null payload, malformed JSON a payload of
    nulls. Partition and offset are dropped unless named in ``keep``.
    """
    keep = keep or []
    return records.select(
        utf8_text(F.col("key")).alias("key"),
        parse_object(utf8_text(F.col("value")), schema).alias("value"),
        "topic", "timestamp", *keep)


def payload_columns(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Show the payload struct as its fields, in declared order, between key and topic."""
    fields = messages.schema[value_col].dataType.fieldNames()
    others = [c for c in messages.columns if c != value_col]
    before = others[: others.index("topic")] if "topic" in others else others
    after = others[len(before):]
    return messages.select(*before, *[F.col(value_col)[f].alias(f) for f in fields], *after)


def encode_messages(df: DataFrame, key_col: str) -> DataFrame:
    """``key`` (the key column as text) and ``value`` (the whole row as JSON, nulls omitted)."""
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def newest_first(messages: DataFrame, out_col: str = "position") -> DataFrame:
    """Add ``position``: 1 plus the number of rows with a strictly later timestamp."""
    return global_position(messages, [("timestamp", False)], out_col=out_col)


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic and partition: first and last offset, record count, latest timestamp."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).cast("bigint").alias("records"), F.max("timestamp").alias("last_timestamp"))


def decode_problems(records: DataFrame, schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """Records whose payload is 'null', 'empty', 'malformed' or 'type_mismatch'."""
    texts = records.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("_text"))
    checked = with_json_problem(texts, "_text", schema).drop("_text")
    return keep_flagged(checked, "problem")


def start_offsets_at(records: DataFrame, start_time) -> DataFrame:
    """Per topic partition, the last offset at or before ``start_time`` (the position a
    reader starting 'latest' at that time would resume after). One row per partition
    that has such a record."""
    return (records.where(F.col("timestamp") <= F.lit(start_time).cast("timestamp"))
            .groupBy("topic", "partition").agg(F.max("offset").alias("start_offset")))


def records_after(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records with an offset above their partition's start offset; partitions without a
    start offset keep every record.

    ``starts`` has one row per topic partition, a count that does not grow
    with the data, so it is broadcast.
    """
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return (joined.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset")))
            .drop("start_offset"))


def latest_per_identity(messages: DataFrame) -> DataFrame:
    """Keep, per identity (non-null key and payload), only its latest-timestamp row.

    Rows without an identity pass unchanged and are not deduplicated: each
    forms a group of its own. One aggregation does both, so the input is
    read and decoded once; it is partial on the map side, so redelivered
    twins collapse before the shuffle even when one identity is very frequent.
    """
    ident = F.coalesce(has_identity(F.col("key"), F.col("value")), F.lit(False))
    solo = F.when(~ident, F.monotonically_increasing_id())
    # The identity hash leads the grouping keys, so sorting on them compares
    # a long before it ever compares payloads.
    latest = (messages.select(*MESSAGE_COLUMNS)
              .groupBy(identity_hash(F.col("key"), F.col("value")).alias("_h"), "key", "value", solo.alias("_solo"))
              .agg(F.max(F.struct("timestamp", "topic")).alias("_last")))
    return latest.select("key", "value", F.col("_last.topic").alias("topic"),
                         F.col("_last.timestamp").alias("timestamp"))


def merge_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The merged table of :func:`merge_messages`, with ``change``: 'insert', 'update' or null for a row left as it was.

    Further columns of the target are kept, null in inserted rows.
    """
    extra = [c for c in target.columns if c not in MESSAGE_COLUMNS]
    # Rows without an identity never match; a hash of the delivery spreads them over partitions.
    spread = F.coalesce(identity_hash(F.col("key"), F.col("value")), F.xxhash64("key", "topic", "timestamp"))
    t = target.select(F.struct(*MESSAGE_COLUMNS, *extra).alias("t"), spread.alias("_h"), "key", "value")
    b = latest_per_identity(batch).select(F.struct(*MESSAGE_COLUMNS).alias("b"), spread.alias("_h"), "key", "value")
    # One outer join gives updates and inserts alike, as null keys and payloads equal nothing.
    both = t.join(b, ["_h", "key", "value"], "full").select("t", "b")
    old, new = F.col("t").isNotNull(), F.col("b").isNotNull()
    pick = lambda first, c: F.when(old if first == "t" else new, F.col(f"{first}.{c}")).otherwise(
        F.col(f"{'b' if first == 't' else 't'}.{c}")).alias(c)
    change = F.when(~old, "insert").when(new, "update")
    return both.select(pick("t", "key"), pick("t", "value"), pick("b", "topic"), pick("b", "timestamp"),
                       *[F.col(f"t.{c}").alias(c) for c in extra], change.alias("change"))


def merge_messages(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of decoded messages into a target table on key plus whole payload.

    Target rows whose identity appears in the batch, duplicates included,
    take the batch row's topic and timestamp and stay; batch rows whose
    identity is not in the target are inserted; rows with a null key or null
    payload never match and are always inserted. Nothing is deleted. The batch
    is first reduced to its latest row per identity. Either side is read and shuffled once.
    """
    return merge_changes(target.select(*MESSAGE_COLUMNS), batch).select(*MESSAGE_COLUMNS)


def missing_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Decoded records with ``missing``: whether no landed row has the same key and payload.

    Here nulls equal nulls, and a null payload differs from a payload of nulls. Topic and time don't matter.
    """
    identity = F.xxhash64(F.col("key").isNull(), "key", F.col("value").isNull(), "value").alias("_h")
    known = landed.select(identity, F.struct("key", "value").alias("_id")).distinct().withColumn("_landed", F.lit(True))
    # Whole structs are equal if their null fields are, so one comparison covers null keys and payloads.
    found = records.select("*", identity, F.struct("key", "value").alias("_id")).join(known, ["_h", "_id"], "left")
    return found.withColumn("missing", F.col("_landed").isNull()).drop("_h", "_id", "_landed")


def missing_runs(marked: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Unbroken runs of missing records: topic, partition, first_offset, last_offset and records.

    ``marked`` has topic, partition, offset and ``missing``. Only a landed record ends a run, so a run is known by the number
    of landed records before it. They are counted in blocks of ``block`` offsets and then across blocks, which spreads a
    topic partition of any length over many tasks.
    """
    where = ["topic", "partition"]
    blocks = marked.select(*where, "offset", "missing", F.floor(F.col("offset") / block).alias("_block"))
    landed = F.sum(F.when(F.col("missing"), 0).otherwise(1))
    earlier = Window.partitionBy(*where).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy(*where, "_block").agg(landed.alias("_n"))
    totals = totals.select(*where, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    inside = blocks.withColumn("_inside", landed.over(Window.partitionBy(*where, "_block").orderBy("offset")))
    numbered = inside.join(totals, [*where, "_block"]).where("missing")
    return numbered.groupBy(*where, (F.col("_earlier") + F.col("_inside")).alias("_run")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).cast("bigint").alias("records")).drop("_run")


def with_payload(records: DataFrame) -> DataFrame:
    """Records whose value decodes to a non-null payload: neither null nor empty.

    Tested on the raw bytes, so the filter never parses the JSON.
    """
    return records.where(F.octet_length("value") > 0)


def latest_per_invoice_number(messages: DataFrame) -> DataFrame:
    """Latest delivered version of each invoice number, ordered by timestamp, then
    partition, then offset (the greatest wins).

    Needs ``partition`` and ``offset`` columns besides the decoded message
    columns. Null payloads and null invoice numbers are ignored.
    """
    # Records without a number are dropped after grouping: a filter before it would parse payloads twice.
    latest = (messages.groupBy(F.col("value.InvoiceNumber").alias("invoice_number"))
              .agg(F.max(F.struct("timestamp", "partition", "offset", "key", "value")).alias("_last"))
              .where(F.col("invoice_number").isNotNull()))
    return latest.select("invoice_number", F.col("_last.key").alias("key"),
                         F.col("_last.value").alias("value"), F.col("_last.timestamp").alias("timestamp"))
