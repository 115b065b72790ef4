"""Session setup and the shared working folder.

Jobs that write intermediate tables or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``, which is shared by all
executors. It is read from the session; only a local session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rillet", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and Arrow transfer switched on.

    ``rocksdb_state`` keeps streaming aggregation state in RocksDB, for state
    that outgrows executor memory (e.g. a running count over a large
    vocabulary). Like ``shuffle_partitions``, it must be chosen before a
    streaming query first runs, since the checkpoint records both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, set on the session if unset.

    A local session without the setting gets a new temporary folder; any
    other session must name one, since executors cannot share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="rillet-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output or checkpoint."""
    return f"{shared_root(spark)}/rillet/{name}-{uuid.uuid4().hex[:12]}"
