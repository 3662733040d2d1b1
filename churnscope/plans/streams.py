"""Streaming runs over a folder of tables, to completion.

Each function streams the folder's log files (``activity_log`` and, where a
later delivery matters, ``activity_update``) through its streaming queries
with an available-now trigger, then returns the final result. State,
checkpoints and outputs live below ``root`` when given, else below a new
folder in the session's shared checkpoint root. Calling a function again
with the same ``root`` restarts from the checkpoints and processes only new
files. All files found go into one micro-batch; ``max_files_per_trigger`` or
``max_bytes_per_trigger`` cut a large backlog into several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnscope.ml import store
from churnscope.plans.jobs import train_scoring_model
from churnscope.plans.tables import feature_export
from churnscope.session import work_folder
from churnscope.sources.schemas import FEATURE_TABLE_SCHEMA
from churnscope.streaming import aggregates, alerts, downgrades, inactivity, ingest, scoring
from churnscope.operators.cleaning import clean_events
from churnscope.streaming.common import compact_changelog, log_stream, read_latest, run_to_end

BATCHES_PER_SNAPSHOT = 50


def log_source(tables_dir: str, with_update: bool = False) -> str:
    """The file pattern of a folder's log tables."""
    names = "activity_log,activity_update" if with_update else "activity_log"
    return f"{tables_dir.rstrip('/')}/{{{names}}}.parquet"


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else work_folder(spark, name)


def _compacted(spark: SparkSession, log: str, keys: list[str], schema: StructType) -> DataFrame:
    """The latest rows of a changelog, folded into a snapshot after every so many batches."""
    compact_changelog(spark, log, keys, schema, BATCHES_PER_SNAPSHOT)
    return read_latest(spark, log, keys, schema)


def streaming_log_ingest(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """Ingest both log deliveries as a stream into a date-partitioned table and a quarantine."""
    out = _root(spark, root, "streaming_log_ingest")
    run_to_end(
        ingest.start_ingest(
            spark, log_source(tables_dir, True), f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint",
            **limits,
        )
    )
    return ingest.read_ingested(spark, f"{out}/events")


def _run_report(spark: SparkSession, report, source: str, out: str, **limits) -> DataFrame:
    stream = log_stream(spark, source, **limits)
    run_to_end(report.start(spark, stream, out))
    return report.result(spark, stream, out)


def streaming_feature_matrix(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """The feature matrix maintained from the streamed log."""
    out = _root(spark, root, "streaming_feature_matrix")
    run_to_end([aggregates.start_feature_matrix(spark, log_stream(spark, log_source(tables_dir), **limits), out)])
    compact_changelog(spark, f"{out}/log", ["user_id"], FEATURE_TABLE_SCHEMA, BATCHES_PER_SNAPSHOT)
    return aggregates.read_feature_matrix(spark, out)


def streaming_page_churn_share(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """The page share report maintained from the streamed log."""
    out = _root(spark, root, "streaming_page_churn_share")
    return _run_report(spark, aggregates.page_churn_share_report(), log_source(tables_dir), out, **limits)


def streaming_daily_page_counts(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """Events and distinct users per UTC day and page from the streamed log."""
    out = _root(spark, root, "streaming_daily_page_counts")
    stream = aggregates.daily_page_counts_stream(clean_events(log_stream(spark, log_source(tables_dir), **limits)))
    run_to_end([aggregates.start_changelog(stream, "daily_page_counts", out)])
    return _compacted(spark, f"{out}/log", ["day", "page"], aggregates.DAILY_PAGE_COUNTS_SCHEMA)


def streaming_session_summary(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """Per-session summaries from the streamed log; late rows extend their session."""
    out = _root(spark, root, "streaming_session_summary")
    stream = aggregates.session_summary_stream(clean_events(log_stream(spark, log_source(tables_dir), **limits)))
    run_to_end([aggregates.start_changelog(stream, "session_summary", out)])
    return _compacted(spark, f"{out}/log", ["user_id", "session_id"], aggregates.SESSION_SUMMARY_SCHEMA)


def streaming_churn_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """One alert per churned user over both streamed log deliveries."""
    out = _root(spark, root, "streaming_churn_alerts")
    run_to_end([alerts.start_alerts(spark, log_stream(spark, log_source(tables_dir, True), **limits), out)])
    return alerts.read_alerts(spark, out)


def streaming_churn_scoring(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """Scores of every user, kept current with a saved model as the log streams in."""
    out = _root(spark, root, "streaming_churn_scoring")
    model_path = f"{out}/model"
    if not store.model_is_saved(spark, model_path):
        store.save_model(train_scoring_model(feature_export(spark, tables_dir)), model_path)
    run_to_end([scoring.start_scoring(spark, log_stream(spark, log_source(tables_dir), **limits), model_path, out)])
    return scoring.read_scores(spark, out)


def streaming_inactivity_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, silence_days: int = 14, **limits) -> DataFrame:
    """One alert per silent period of a user over both streamed log deliveries."""
    out = _root(spark, root, "streaming_inactivity_alerts")
    run_to_end([inactivity.start_inactivity_alerts(spark, log_stream(spark, log_source(tables_dir, True), **limits), out, silence_days)])
    return inactivity.read_inactivity_alerts(spark, out, BATCHES_PER_SNAPSHOT)


def streaming_downgrade_then_cancel(spark: SparkSession, tables_dir: str, root: str | None = None, **limits) -> DataFrame:
    """Each downgrade that a cancellation follows within 30 days, over both streamed log deliveries."""
    out = _root(spark, root, "streaming_downgrade_then_cancel")
    run_to_end([downgrades.start_downgrades_with_cancellation(spark, log_stream(spark, log_source(tables_dir, True), **limits), out)])
    return downgrades.read_downgrades_with_cancellation(spark, out)


# Cleaned rows of both deliveries.
_BOTH_LOGS_SQL = """
WITH clean AS (SELECT * FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_update)
               WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> '')
"""

INACTIVITY_ALERTS_SQL = (
    _BOTH_LOGS_SQL
    + """
, t AS (SELECT DISTINCT user_id, ts_ms FROM clean),
g AS (SELECT user_id, ts_ms, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS next_ms FROM t),
c AS (SELECT user_id, min(ts_ms) AS cancel_ms FROM clean WHERE page = 'Cancellation Confirmation' AND level IN ('free', 'paid') GROUP BY ALL)
SELECT user_id, ts_ms AS silent_since_ms, ts_ms + 1209600000 AS alert_ms, next_ms AS returned_ms
FROM g LEFT JOIN c USING (user_id)
WHERE coalesce(next_ms, (SELECT max(ts_ms) FROM t)) - ts_ms >= 1209600000 AND (cancel_ms IS NULL OR ts_ms < cancel_ms)
"""
)

DOWNGRADE_THEN_CANCEL_SQL = (
    _BOTH_LOGS_SQL
    + """
, k AS (SELECT DISTINCT user_id, page, ts_ms FROM clean WHERE page IN ('Submit Downgrade', 'Cancellation Confirmation') AND level IN ('free', 'paid'))
SELECT d.user_id, d.ts_ms AS downgrade_ms, min(c.ts_ms) AS cancel_ms
FROM k d JOIN k c ON d.user_id = c.user_id AND c.ts_ms BETWEEN d.ts_ms AND d.ts_ms + 2592000000
WHERE d.page = 'Submit Downgrade' AND c.page = 'Cancellation Confirmation' GROUP BY ALL
"""
)
