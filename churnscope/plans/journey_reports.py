"""Reports on the pages that lead users out, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import journeys
from churnscope.plans.log_reports import CLEANED_EVENTS_SQL
from churnscope.plans.tables import cleaned_log


def pages_before_leaving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often churned users follow each common sequence of pages in their last session, against retained users."""
    return journeys.pages_before_leaving(cleaned_log(spark, tables_dir))


# Lists every sequence of every last session by joining its visits with themselves.
PAGES_BEFORE_LEAVING_SQL = (
    CLEANED_EVENTS_SQL
    + """
, x AS (SELECT user_id, min(ts_ms) AS t FROM clean WHERE page = 'Cancellation Confirmation' AND level IN ('free', 'paid') GROUP BY ALL),
v AS (SELECT user_id, session_id, ts_ms, page, t IS NOT NULL AS churned FROM clean LEFT JOIN x USING (user_id)
      WHERE page NOT IN ('Cancel', 'Cancellation Confirmation') AND (t IS NULL OR ts_ms < t)),
l AS (SELECT user_id, arg_max(session_id, (ts_ms, session_id)) AS session_id FROM v GROUP BY ALL),
s AS (SELECT DISTINCT user_id, churned, ts_ms, page FROM v JOIN l USING (user_id, session_id)),
q AS (SELECT DISTINCT user_id, churned, [page] AS pages FROM s
      UNION ALL SELECT DISTINCT a.user_id, a.churned, [a.page, b.page] FROM s a JOIN s b ON a.user_id = b.user_id AND a.ts_ms < b.ts_ms
      UNION ALL SELECT DISTINCT a.user_id, a.churned, [a.page, b.page, c.page]
                FROM s a JOIN s b ON a.user_id = b.user_id AND a.ts_ms < b.ts_ms JOIN s c ON a.user_id = c.user_id AND b.ts_ms < c.ts_ms),
n AS (SELECT count(DISTINCT user_id) FILTER (churned) AS churned, nullif(count(DISTINCT user_id) FILTER (NOT churned), 0) AS retained FROM s)
SELECT pages, count(*) FILTER (q.churned) / any_value(n.churned) AS churned_share, count(*) FILTER (NOT q.churned) / any_value(n.retained) AS retained_share
FROM q, n GROUP BY pages HAVING churned_share >= 0.1
"""
)


def page_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of cancellations that would remain if every session ended on reaching a page."""
    return journeys.page_removal_effect(cleaned_log(spark, tables_dir))
