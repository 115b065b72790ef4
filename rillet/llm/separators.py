"""Count the tokens of each document in flat token files that have no index.

A flat file is one array of token ids in which a separator id closes each document. Blocks
of every file are searched in parallel. A prefix scan over one small row per block then
joins the documents that run from one block into the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.words import kept

BLOCK_BYTES = 16 << 20
TASK_BYTES = 32 << 20


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a location such as file:/..., hdfs://... or s3://..."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


def document_token_counts(spark: SparkSession, folder: str, separator: int, id_bytes: int = 2,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the ``*.bin`` files: path, document (0-based), start, n_tokens, closed.

    ``start`` is the file's token where the document begins; the separator is not counted.
    Two separators in a row enclose an empty document. Ids after the last separator form a
    document that is not ``closed``. An empty file has no documents, and bytes at the end that
    do not fill an id are ignored.
    """
    if block_bytes % id_bytes:
        raise ValueError("a block must hold whole ids")
    kind = {2: "<u2", 4: "<u4"}[id_bytes]

    def search(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                fs, inner = open_folder(r["path"])
                with fs.open_input_file(inner) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, r["length"] - r["at"]), r["at"]), kind)
                first = r["at"] // id_bytes
                ends = np.flatnonzero(ids == separator) + first + 1
                last = first + len(ids) == r["length"] // id_bytes
                rest = bool(last and len(ids) and ids[-1] != separator)
                rows.append((r["path"], r["at"], np.append(ends, first + len(ids)) if rest else ends, rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.list_(pa.int64()), pa.bool_()))],
                names=["path", "at", "ends", "rest"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select("path", (F.col("length") - F.col("length") % id_bytes).alias("length"))
             .where(F.col("length") > 0))
    blocks = files.select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint"))).alias("at"))
    # A row is small but stands for a whole block, so the number of tasks follows the bytes to read.
    size = files.agg(F.sum("length")).first()[0] or 0
    found = (blocks.repartition(1 + size // TASK_BYTES, "path", "at")
             .mapInArrow(search, "path string, at bigint, ends array<bigint>, rest boolean"))
    found = spark.read.parquet(kept(found, "separators"))
    # Only each block's count and last separator pass through the files' prefix sums, not the positions.
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    sums = blocks.select("path", "at", F.coalesce(F.max("last").over(before), F.lit(0)).alias("begun"),
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    stitched = found.join(sums, ["path", "at"])
    starts = F.concat(F.array("begun"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    each = (stitched.where(F.size("ends") > 0)
            .select("path", "earlier", (F.size("ends") - 1).alias("final"), "rest",
                    F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "doc")))
    closed = ~(F.col("rest") & (F.col("i") == F.col("final")))
    return each.select("path", (F.col("earlier") + F.col("i")).alias("document"), F.col("doc.start").alias("start"),
                       (F.col("doc.end") - F.col("doc.start") - closed.cast("int")).alias("n_tokens"),
                       closed.alias("closed"))
