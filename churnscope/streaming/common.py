"""Stream sources, the per-batch changelog sink and reading its latest state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnscope.ml.store import path_exists
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA

BATCH_COL = "batch_id"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: str | None = None) -> DataFrame:
    """The activity log as a stream of the Parquet files matching ``source`` (a path or glob).

    A micro-batch takes all new files unless one of the limits is given.
    """
    reader = spark.readStream.schema(ACTIVITY_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``root/batch_id=<id>``.

    Overwriting the batch's own folder makes a replay of the same batch id,
    after a failure or restart, replace rather than add rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COL}={batch_id}")

    return write


def start(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink with its own checkpoint."""
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


SNAPSHOT_COL = "upto"


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}_snapshots"


def _changes(spark: SparkSession, root: str, schema: T.StructType) -> tuple[DataFrame | None, int]:
    """The newest snapshot's rows with all later changelog rows, and the batch that the snapshot covers (-1 without one)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    parts, upto, snapshots = [], -1, _snapshots(root)
    if path_exists(spark, snapshots):
        snaps = spark.read.schema(T.StructType(full.fields + [T.StructField(SNAPSHOT_COL, T.LongType())])).parquet(snapshots)
        newest = snaps.agg(F.max(SNAPSHOT_COL)).first()[0]
        if newest is not None:
            upto = int(newest)
            parts.append(snaps.where(F.col(SNAPSHOT_COL) == F.lit(upto)).drop(SNAPSHOT_COL))
    if path_exists(spark, root):
        parts.append(spark.read.schema(full).parquet(root).where(F.col(BATCH_COL) > F.lit(upto)))
    return (reduce(DataFrame.unionByName, parts) if parts else None), upto


def _latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the newest batch for every key."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(F.lit(1).alias("_"), *values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest changelog row of every key (NULL keys included), as of the last batch.

    ``schema`` is the changelog's row schema without the batch column. If the
    changelog was compacted, reading starts from the newest snapshot and only
    the batches after it. An empty changelog gives an empty table.
    """
    log, _ = _changes(spark, root, schema)
    return spark.createDataFrame([], schema) if log is None else _latest(log, keys, [c for c in schema.fieldNames() if c not in keys])


def compact_changelog(
    spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType, min_batches: int = 1
) -> int | None:
    """Fold the batches since the last snapshot into a new one; returns the batch that the newest snapshot covers.

    Nothing is written unless ``min_batches`` have come since. Reads and later
    compactions start from the newest snapshot, so their cost follows the number of
    keys and not that of batches; older batch folders and snapshots are not read
    again and may be removed. An interrupted compaction leaves earlier snapshots valid.
    """
    log, upto = _changes(spark, root, schema)
    if log is None:
        return None
    last = log.agg(F.max(BATCH_COL)).first()[0]
    if last is None or last - upto < min_batches:
        return None if upto < 0 else upto
    latest = _latest(log, keys, [c for c in schema.fieldNames() if c not in keys])
    latest.withColumn(BATCH_COL, F.lit(last)).write.mode("overwrite").parquet(f"{_snapshots(root)}/{SNAPSHOT_COL}={last}")
    return int(last)
