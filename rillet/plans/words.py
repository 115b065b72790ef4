"""Word counts over period-delimited text files.

``text_drops`` holds one row per text file (``file_id``, ``file_name``,
``landed_at``, ``body``); each body is read exactly as a text reader with a
period as record separator reads the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import words as W
from rillet.operators.frequent import frequent_items
from rillet.operators.ranking import global_position
from rillet.session import ensure_checkpoint_dir, new_work_path
from rillet.sources.files import read_text_records, stream_text_records
from rillet.sources.tables import read_table
from rillet.streaming.sinks import complete_stream, overwrite_table, update_stream
from rillet.streaming.triggers import trigger_for


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_drops").select("file_id", "body")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.kept_words(_bodies(spark, tables_dir), keep=["file_id"])


# Jobs on files ---------------------------------------------------------------

def count_words_in_records(records: DataFrame, record_col: str = "value") -> DataFrame:
    """Word counts of text records (batch or stream)."""
    toks = W.tokens(records, record_col, out_col="_token")
    return W.count_words(W.clean_words(toks, "_token", out_col="words"))


def word_count_files_job(spark: SparkSession, source: str, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Count every kept word of the text files under ``source`` and replace the table."""
    counts = count_words_in_records(read_text_records(spark, source))
    overwrite_table(counts, table_path, fmt)
    return spark.read.format(fmt).load(table_path)


def running_word_count_job(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           mode: str = "back_to_back", interval: str = "20 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a running count per word over files as they land.

    Each micro-batch replaces the table with the complete counts. Counts never
    expire: the state holds one row per distinct word, so for very large
    vocabularies start the session with the RocksDB state store.
    """
    records = stream_text_records(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = count_words_in_records(records)
    return complete_stream(counts, table_path, checkpoint, trigger_for(mode, interval),
                           query_name="word_count")


def changed_word_count_job(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           mode: str = "back_to_back", interval: str = "20 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Like :func:`running_word_count_job`, but writes only the words that a micro-batch brought.

    ``latest_rows(spark, table_path, ["words"])`` gives the current counts.
    """
    records = stream_text_records(spark, source, max_files_per_trigger=max_files_per_trigger)
    return update_stream(count_words_in_records(records), table_path, checkpoint, trigger_for(mode, interval), "changed_word_count")


# Jobs over the text_drops table ----------------------------------------------

def text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every file: file_id, value (the text between periods)."""
    return W.records_from_bodies(_bodies(spark, tables_dir), keep=["file_id"])


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of every record: file_id, words."""
    return W.tokens(text_records(spark, tables_dir), keep=["file_id"])


def clean_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept word occurrences: file_id, words."""
    return _kept(spark, tables_dir)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per kept word: words, count."""
    return W.count_words(_kept(spark, tables_dir).select("words"))


def word_count_batch(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Count every kept word and replace the word-count table; returns the table."""
    table_path = table_path or new_work_path(spark, "word_count")
    overwrite_table(word_counts(spark, tables_dir), table_path)
    return spark.read.parquet(table_path)


def word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with position: count descending, then words ascending."""
    ensure_checkpoint_dir(spark)
    return global_position(word_counts(spark, tables_dir), [("count", False), ("words", True)])


def word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total kept words (null if none)."""
    return W.total_words(word_counts(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct kept words."""
    return W.vocabulary_size(_kept(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per file and kept word: file_id, words, count."""
    return W.count_words_per_group(_kept(spark, tables_dir), ["file_id"])


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best tell each text file from the others."""
    return W.telling_words(word_count_per_file(spark, tables_dir), "file_id")


def word_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct kept words."""
    return W.approx_vocabulary_size(_kept(spark, tables_dir))


def word_top_k_approx(spark: SparkSession, tables_dir: str, support: float = 0.001,
                      error: float = 0.0001) -> DataFrame:
    """Frequent words (count at least support*N) with estimates within error*N."""
    return frequent_items(_kept(spark, tables_dir), "words", support, error)


def word_counts_sorted(counts: DataFrame) -> DataFrame:
    """Word counts for display: most frequent first, ties by word (sorting on read)."""
    return counts.orderBy(F.desc("count"), F.asc("words"))
