"""rillet: batch and streaming ingestion on Spark.

The operators take and return DataFrames and work unchanged on batch and
streaming inputs. Jobs in :mod:`rillet.plans` compose them into the word-count,
invoice and message-topic ingestion flows.
"""

__version__ = "0.1.0"
