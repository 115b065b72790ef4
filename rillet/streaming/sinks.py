"""Table sinks for batch and streaming results.

* :func:`overwrite_table` replaces a table with a batch result.
* :func:`append_stream` appends each micro-batch; the file sink's commit log
  makes restarts exactly-once.
* :func:`complete_stream` rewrites the whole aggregate every micro-batch.
* :func:`update_stream` writes only the rows that a micro-batch changed.
* :func:`sql_per_batch` runs a caller's SQL over every micro-batch.
* :func:`publish_stream` publishes key/value rows to a Kafka topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.kafka import SaslCredentials, sink_options


def overwrite_table(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                    table: str | None = None) -> None:
    """Replace a table (by path or catalog name) with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if table:
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
    else:
        writer.save(path)


def _stream_writer(df: DataFrame, checkpoint: str, trigger: dict, query_name: str | None,
                   output_mode: str):
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:  # without one, micro-batches follow each other
        w = w.trigger(**trigger)
    return w.queryName(query_name) if query_name else w


def append_stream(df: DataFrame, path: str | None, checkpoint: str, trigger: dict,
                  query_name: str | None = None, fmt: str = "parquet",
                  table: str | None = None) -> StreamingQuery:
    """Append every micro-batch to a table, creating it if absent. Returns the query handle."""
    w = _stream_writer(df, checkpoint, trigger, query_name, "append").format(fmt)
    if table:
        if path:
            w = w.option("path", path)
        return w.toTable(table)
    return w.start(path)


def complete_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict,
                    query_name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Replace the table with the complete aggregate on every micro-batch.

    Uses ``foreachBatch`` so it works for formats whose streaming sink has no
    complete mode; a retried micro-batch writes the same table again.
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(path)

    return _stream_writer(df, checkpoint, trigger, query_name, "complete").foreachBatch(replace).start()


def update_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict,
                  query_name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Write the aggregate's changed rows of every micro-batch to a ``batch_id=N`` folder of their own.

    A retried micro-batch replaces its own folder. :func:`rillet.sources.tables.latest_rows` reads the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{path}/batch_id={batch_id}")

    return _stream_writer(df, checkpoint, trigger, query_name, "update").foreachBatch(write).start()


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict, query_name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Apply batch logic ``fn(df, batch_id)`` to every micro-batch."""
    return _stream_writer(df, checkpoint, trigger, query_name, output_mode).foreachBatch(fn).start()


def sql_per_batch(df: DataFrame, sql: str, view_name: str, out_path: str, checkpoint: str,
                  trigger: dict, query_name: str | None = None, fmt: str = "parquet",
                  args: dict | None = None) -> StreamingQuery:
    """Run ``sql`` over every micro-batch, offered under ``view_name`` in the batch's own session.

    ``args`` fills named parameters such as ``:store``.

    Each batch's result lands in its own ``batch_id=N`` folder under
    ``out_path``, written in overwrite mode, so a retried batch replaces its
    own output and never duplicates it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view_name)
        result = batch.sparkSession.sql(sql, args=args or {})
        result.write.format(fmt).mode("overwrite").save(f"{out_path}/batch_id={batch_id}")

    return foreach_batch(df, run, checkpoint, trigger, query_name)


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   credentials: SaslCredentials | None = None, trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` rows to a Kafka topic, at least once.

    The checkpoint must lie outside any folder the stream reads from.
    """
    w = _stream_writer(df.select("key", "value"), checkpoint, trigger or {}, query_name, "append")
    return w.format("kafka").options(**sink_options(servers, topic, credentials)).start()
