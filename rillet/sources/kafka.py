"""Kafka topics: option maps, readers and the publishing writer.

These are thin calls to Spark's Kafka connector, which must be on the
classpath (``spark-sql-kafka-0-10``). Every later stage accepts any frame with
the connector's columns, so jobs can also run over a table of records.

Credentials are supplied by the caller and are only placed in the option map
handed to the connector; they are never printed or stored by this module.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.tables import has_format


@dataclass(frozen=True)
class SaslCredentials:
    """SASL/PLAIN credentials for a TLS listener."""

    username: str = field(repr=False)
    password: str = field(repr=False)
    mechanism: str = "PLAIN"
    protocol: str = "SASL_SSL"

    def __repr__(self) -> str:
        return f"SaslCredentials(mechanism={self.mechanism!r}, protocol={self.protocol!r})"

    def options(self) -> dict[str, str]:
        module = "org.apache.kafka.common.security.plain.PlainLoginModule"
        user, secret = (x.replace("\\", "\\\\").replace("'", "\\'") for x in (self.username, self.password))
        return {
            "kafka.security.protocol": self.protocol,
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": f"{module} required username='{user}' password='{secret}';",
        }


def source_options(servers: str, topics: list[str] | str, credentials: SaslCredentials | None = None,
                   starting_offsets: str = "earliest", ending_offsets: str | None = None,
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for reading topics. ``starting_offsets`` ('earliest', 'latest' or a JSON
    map of partition offsets) applies only when a streaming checkpoint is new."""
    topics = [topics] if isinstance(topics, str) else list(topics)
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets}
    if ending_offsets:
        opts["endingOffsets"] = ending_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if credentials:
        opts.update(credentials.options())
    return opts


def sink_options(servers: str, topic: str, credentials: SaslCredentials | None = None) -> dict[str, str]:
    """Options for publishing ``key``/``value`` rows to ``topic`` (at least once)."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if credentials:
        opts.update(credentials.options())
    return opts


def _require_connector(spark: SparkSession) -> None:
    if not has_format(spark, "kafka"):
        raise RuntimeError("the Kafka connector (spark-sql-kafka-0-10) is not on the classpath")


def read_topic(spark: SparkSession, servers: str, topics: list[str] | str,
               credentials: SaslCredentials | None = None) -> DataFrame:
    """Bounded read of everything currently in the topics, earliest to latest, undecoded."""
    _require_connector(spark)
    opts = source_options(servers, topics, credentials, "earliest", "latest")
    return spark.read.format("kafka").options(**opts).load()


def stream_topic(spark: SparkSession, servers: str, topics: list[str] | str,
                 credentials: SaslCredentials | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = 100) -> DataFrame:
    """Streaming read of the topics, at most ``max_offsets_per_trigger`` records per micro-batch."""
    _require_connector(spark)
    opts = source_options(servers, topics, credentials, starting_offsets,
                          max_offsets_per_trigger=max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def starting_offsets_json(starts: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from a small table of (topic, partition, start_offset),
    resuming after each start offset. One row per partition, so collecting it is bounded."""
    import json

    by_topic: dict[str, dict[str, int]] = {}
    for r in starts.collect():
        by_topic.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"]) + 1
    return json.dumps(by_topic, sort_keys=True)
