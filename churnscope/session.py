"""Session defaults and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000  # a few hundred megabytes when sorted several times in one stage

# Settings the library's plans are designed for. Adaptive execution coalesces
# small shuffle partitions, turns joins with a small side into broadcast joins
# at run time (after measuring that side), and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce to the advisory size rather than keeping every core busy, so
    # shuffle files stay large on a big cluster.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Streaming state grows with the keys kept (no watermark drops late rows), so
# keep it in RocksDB on local disk with changelog checkpoints, not on the heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "churnscope", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, **STREAMING_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the plans rely on (UTC time, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="churnscope-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/churnscope/{name}/{uuid.uuid4().hex}"


def written_once(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from the shared checkpoint folder, for tables that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` rows fill, and no fewer than can run at once."""
    return max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def gathered(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task, and more tasks the more ``rows`` there are, so that none outgrows its memory."""
    return df.repartition(tasks_for(df, rows), *keys)


def ranged(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Like ``gathered``, with neighbouring ``keys`` in one task, for tables that are written by their first key."""
    return df.repartitionByRange(tasks_for(df, rows), *keys)
