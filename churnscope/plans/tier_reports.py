"""Reports on free and paid periods over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import tiers
from churnscope.plans.log_reports import CLEANED_EVENTS_SQL
from churnscope.plans.tables import cleaned_log


def tier_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's history of free and paid periods, with what they did in each."""
    return tiers.tier_spells(cleaned_log(spark, tables_dir)).drop("known_ms")


TIER_SPELLS_SQL = (
    CLEANED_EVENTS_SQL
    + """
, t AS (SELECT user_id, ts_ms, max(level) FILTER (level IN ('free', 'paid')) AS known, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays
        FROM clean GROUP BY ALL),
f AS (SELECT *, coalesce(last_value(known IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts_ms),
                         first_value(known IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts_ms ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS level FROM t),
c AS (SELECT *, CAST(level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts_ms) AS INTEGER) AS starts FROM f WHERE level IS NOT NULL),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms) AS spell FROM c),
s AS (SELECT user_id, CAST(spell AS INTEGER) AS spell, level, min(ts_ms) AS start_ms, CAST(sum(events) AS BIGINT) AS events, CAST(sum(plays) AS BIGINT) AS plays FROM n GROUP BY ALL)
SELECT user_id, spell, level, start_ms, lead(start_ms) OVER (PARTITION BY user_id ORDER BY spell) AS end_ms, events, plays FROM s
"""
)


def churn_rate_after_downgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of downgraded users who cancel within 30 days, against users who stayed on the paid tier."""
    return tiers.churn_after_downgrade(cleaned_log(spark, tables_dir))


# Pairs every downgraded user with everyone to compare: plain, but quadratic in the users.
CHURN_RATE_AFTER_DOWNGRADE_SQL = (
    CLEANED_EVENTS_SQL
    + """
, u AS (SELECT user_id, min(registration_ms) AS r, min(ts_ms) FILTER (page = 'Cancellation Confirmation' AND level IN ('free', 'paid')) AS c,
               min(ts_ms) FILTER (page = 'Submit Downgrade' AND level IN ('free', 'paid')) AS d
        FROM clean GROUP BY user_id HAVING min(registration_ms) IS NOT NULL),
e AS (SELECT max(ts_ms) - 2592000000 AS observed FROM clean),
t AS (SELECT user_id, ts_ms, max(level) AS level FROM clean WHERE level IN ('free', 'paid') GROUP BY ALL),
p AS (SELECT user_id, ts_ms AS a, coalesce(lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms), 9000000000000000) AS b, level FROM t),
x AS (SELECT user_id, d - r AS age, coalesce(c <= d + 2592000000, false) AS cancels FROM u, e WHERE d <= observed AND (c IS NULL OR c > d)),
m AS (SELECT x.user_id AS who, x.cancels, u.user_id AS other, coalesce(c <= r + age + 2592000000, false) AS other_cancels
      FROM x, e, u JOIN p USING (user_id)
      WHERE level = 'paid' AND a <= r + age AND r + age < b AND (d IS NULL OR d > r + age) AND (c IS NULL OR c > r + age) AND r + age <= observed),
g AS (SELECT who, any_value(cancels) AS cancels, avg(CAST(other_cancels AS INTEGER)) AS share FROM m GROUP BY who)
SELECT 'downgraded' AS "group", count(*) AS users, avg(CAST(cancels AS INTEGER)) AS cancel_share FROM g
UNION ALL SELECT 'stayed_paid', (SELECT count(DISTINCT other) FROM m), avg(share) FROM g
"""
)
