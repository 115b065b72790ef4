"""Named tables kept as Parquet (or another format) under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``name.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of a table; column pruning and filters reach the scan."""
    return spark.read.format(fmt).load(table_path(tables_dir, name))


def latest_rows(spark: SparkSession, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """The current rows of a table that :func:`rillet.streaming.sinks.update_stream` wrote: the last of each key."""
    rows = spark.read.format(fmt).load(path)
    others = [c for c in rows.columns if c not in (*keys, "batch_id")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("last"))
    return last.select(*keys, *[F.col(f"last.{c}").alias(c) for c in others])


def stream_table(spark: SparkSession, path: str | None, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, table: str | None = None) -> DataFrame:
    """Rows appended to a table directory, or to the catalog table ``table``, as a stream.

    When the directory is the output of a streaming file sink, only files
    that sink committed are read.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table:  # the catalog knows its format and schema
        return reader.table(table)
    return reader.format(fmt).schema(schema).load(path)


def has_format(spark: SparkSession, fmt: str) -> bool:
    """True when a data source named ``fmt`` can be loaded by this session."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False
