"""The operators over the tables of a folder, each with its production parameters.

Every function takes (spark, tables_dir) and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (bit_planes, decontamination, interpolation, language, packing, simhash, suffix_dedup, toxicity,
                        warc)
from rillet.sources.tables import read_table

TOXIC_SCORE = 0.7


def word_tokenizer_json(folder: str | None = None) -> str:
    """Content of the word-level tokenizer's file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _fold(parts: int):
    """A fixed split of documents into ``parts`` folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes when passages of 400 bytes that repeat are cut, and a digest of the rest."""
    done = suffix_dedup.cut_repeats(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles chain within 4 bits."""
    done = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return done.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.detect_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """Learned from labelled documents of two folds of three."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train(docs.join(labels, "doc_id").where(_fold(3) != 1))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; ``held_out`` marks those whose labels were not learned from."""
    scored = toxicity.toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and place."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and list the records as read back."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    read = warc.read_records(warc.write_archives(warc.record_types(pages)), with_payload=False)
    return read.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                       "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of each usable vector, after 3 rounds over 16 centroids."""
    done = bit_planes.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, scale=64)
    digits = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return done.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(digits, 256).alias("centroid_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model learned from four fifths of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    return interpolation.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
