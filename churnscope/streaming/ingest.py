"""Streaming ingest: valid rows to a date-partitioned table, rejected rows to quarantine.

Both outputs are Spark file sinks, which record committed files in a
metadata log next to the data: a restart from the checkpoint neither loses
nor repeats a file, and readers of the folder see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnscope.functions.encoders import utc_day
from churnscope.operators.cleaning import clean_events, rejected_events
from churnscope.plans.jobs import INGESTED_SCHEMA, QUARANTINE_SCHEMA
from churnscope.streaming.common import log_stream


def start_ingest(
    spark: SparkSession,
    source: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two ingest queries (valid rows and quarantine) over the files at ``source``."""
    stream = log_stream(spark, source, max_files_per_trigger, max_bytes_per_trigger)
    valid = clean_events(stream).withColumn("event_date", utc_day(F.col("ts_ms")))
    queries = []
    for name, df, path, parts in (
        ("valid", valid, valid_path, ["event_date"]),
        ("quarantine", rejected_events(stream), quarantine_path, []),
    ):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        )
        if parts:
            writer = writer.partitionBy(*parts)
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def read_ingested(spark: SparkSession, valid_path: str) -> DataFrame:
    """The committed valid rows of a streaming ingest."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(valid_path).select(*INGESTED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The committed rejected rows of a streaming ingest, with reasons."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
