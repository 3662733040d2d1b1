"""Merge deliveries of the log into a table in which every user action stands once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.encoders import utc_day
from churnscope.ml.store import path_exists
from churnscope.operators.cleaning import clean_events, rejected_events
from churnscope.plans.jobs import INGESTED_SCHEMA
from churnscope.plans.tables import ACTIVITY_LOG, ACTIVITY_UPDATE, activity_log
from churnscope.session import ranged, work_folder


def stored_log(spark: SparkSession, path: str) -> DataFrame:
    """The merged log at ``path``; empty before the first merge."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select(*INGESTED_SCHEMA.fieldNames())


def row_prints(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of the log's columns as ``print_1`` and ``print_2``: equal for equal rows, and for no others in practice.

    Hashes skip NULLs, so the places of NULLs are hashed too.
    """
    nulls = [F.isnull(c) for c in df.columns]
    return [F.xxhash64(*nulls, *df.columns).alias("print_1"), F.xxhash64(*reversed(df.columns), *nulls).alias("print_2")]


def merge_delivery(spark: SparkSession, delivery: DataFrame, path: str) -> None:
    """Add the valid rows of ``delivery`` that the log at ``path`` lacks, comparing all columns, NULL equal to NULL.

    Only the days that the delivery holds are read, and only days that gain rows get new files. As
    rows are told apart by what they hold, merging again, also after a stop halfway, adds
    only what is still missing. Of stored rows only hashes are shuffled, and delivered rows
    are dealt out by day, which brings copies together and gives each day few files, a busy day several.
    """
    dated = clean_events(delivery).withColumn("event_date", utc_day(F.col("ts_ms"))).select(*INGESTED_SCHEMA.fieldNames())
    counts = dated.groupBy("event_date").count().collect()  # one row per calendar day
    missing = dated.select("*", *row_prints(dated))
    if path_exists(spark, path):
        stored = stored_log(spark, path).where(F.col("event_date").isin([r.event_date for r in counts]))
        missing = missing.join(stored.select(*row_prints(stored)), ["print_1", "print_2"], "left_anti")
    dealt = ranged(missing, sum(r["count"] for r in counts), "event_date", "print_1")
    dealt.distinct().drop("print_1", "print_2").write.mode("append").partitionBy("event_date").parquet(path)


def log_merge_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge both deliveries of a folder into the log below ``root``, with invalid rows and their reasons in ``quarantine``."""
    out = root.rstrip("/") if root else work_folder(spark, "log_merge_job")
    for name in (ACTIVITY_LOG, ACTIVITY_UPDATE):
        delivery = activity_log(spark, tables_dir, name)
        rejected_events(delivery).write.mode("overwrite").parquet(f"{out}/quarantine/delivery={name}")
        merge_delivery(spark, delivery, f"{out}/events")
    return stored_log(spark, f"{out}/events")


LOG_MERGE_SQL = """
SELECT *, CAST(make_timestamp(CAST(ts_ms AS BIGINT) * 1000) AS DATE) AS event_date
FROM (SELECT * FROM activity_log UNION SELECT * FROM activity_update)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
"""
