"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. ``run`` writes
every stage's result and reads it back for the next one, so a failure repeats one stage.

Ids may be missing or repeated. Stages that leave out documents therefore give each row a key of
its own, find the rows to keep by it, and drop it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import decontamination, packing, queries, simhash, suffix_dedup, toxicity
from rillet.llm.words import kept
from rillet.sources.tables import read_table

ROW_KEY = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a distinct number in each row. They are written once, so that every read sees the same numbers."""
    return docs.sparkSession.read.parquet(kept(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.7 or more."""
    model = queries.toxicity_model(spark, tables_dir)
    rows = with_row_keys(docs)
    toxic = toxicity.toxicity(rows, model, id_col=ROW_KEY).where(F.col("score") >= queries.TOXIC_SCORE)
    return rows.join(toxic.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: of the smallest id, or any where none has an id."""
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(rows, shingle_words=4, radius=4, id_col=ROW_KEY).select(
        F.col("doc_id").alias(ROW_KEY), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)).alias("first")
    first = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(smallest)
    return rows.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 400 bytes and more that repeat. Documents that were nothing else are left out."""
    done = suffix_dedup.cut_repeats(docs, extra=tuple(c for c in docs.columns if c not in ("text", "n_chars")))
    # A cut may leave part of a character, which goes too.
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    text = text.otherwise(F.col("kept").cast("string"))
    left = done.where("n_removed = 0 OR n_removed < n_bytes").select("extra", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return left.select(*[(new[c] if c in new else F.col("extra")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    rows = with_row_keys(docs)
    leaks = decontamination.benchmark_matches(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"),
                                              read_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents."""
    return packing.pack_documents(docs, queries.word_tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(kept(stage(spark, docs, tables_dir), name.replace(" ", "-")))
    return docs
