"""Reports over the activity log of a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over a view named
``activity_log`` (or ``feature_export``); the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import approximate, cleaning, cube, deliveries, features, labeling, profiles, reports
from churnscope.plans.tables import ACTIVITY_UPDATE, activity_log, cleaned_log, feature_export
from churnscope.session import work_folder
from churnscope.sources.schemas import MATRIX_COLUMNS
from churnscope.sources.writers import read_csv, write_csv

# Cleaned events, the churned users and the labelled events, as SQL views.
CLEANED_EVENTS_SQL = """
WITH clean AS (
  SELECT * FROM activity_log
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
),
churners AS (
  SELECT DISTINCT user_id FROM clean
  WHERE page = 'Cancellation Confirmation' AND level IN ('free', 'paid')
),
labelled AS (
  SELECT c.*, CAST(CASE WHEN ch.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS churn
  FROM clean c LEFT JOIN churners ch ON c.user_id = ch.user_id
),
user_churn AS (
  SELECT DISTINCT user_id, churn FROM labelled
)
"""

_PAGE_COUNTS_SQL = ",\n    ".join(
    f"CAST(count(*) FILTER (WHERE page = '{p}') AS BIGINT) AS {c}"
    for p, c in zip(features.FEATURE_PAGES, features.check_page_columns(features.FEATURE_PAGES))
)

USER_FEATURE_MATRIX_SQL = (
    CLEANED_EVENTS_SQL
    + f"""
SELECT user_id,
    CAST(max(churn) AS INTEGER) AS churn,
    CAST(min(CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE 2 END) AS INTEGER) AS gender_code,
    CAST(max(CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END) AS INTEGER) AS max_level,
    avg(length) AS avg_length, max(length) AS max_length, min(length) AS min_length,
    CAST(nullif(count(DISTINCT song), 0) AS BIGINT) AS songs_count,
    CAST(count(DISTINCT session_id) AS BIGINT) AS session_count,
    {_PAGE_COUNTS_SQL}
FROM labelled GROUP BY user_id ORDER BY user_id
"""
)


def labelled_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events with each user's churn flag and a readable UTC event time."""
    labelled = labeling.label_events(cleaned_log(spark, tables_dir))
    return labelled.select(
        "user_id", "session_id", "ts_ms", "page", "level", "gender", "song", "length", "churn", "date_time"
    )


LABELLED_EVENT_LOG_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, session_id, ts_ms, page, level, gender, song, length, churn,
       strftime(make_timestamp(CAST((ts_ms // 1000) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS date_time
FROM labelled
"""
)


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows that cleaning drops, with the first reason that rejects each."""
    return cleaning.rejected_events(activity_log(spark, tables_dir))


REJECTED_EVENTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN user_id = '' THEN 'empty_user'
                 WHEN session_id IS NULL THEN 'null_session' END AS reason
  FROM activity_log
) WHERE reason IS NOT NULL
"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row: raw rows, rows per rejection reason, clean rows and users."""
    return cleaning.cleaning_audit(activity_log(spark, tables_dir))


CLEANING_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows,
  CAST(count(*) FILTER (WHERE user_id = '') AS BIGINT) AS empty_user_rows,
  CAST(count(*) FILTER (WHERE user_id <> '' AND session_id IS NULL) AS BIGINT) AS null_session_rows,
  CAST(count(*) FILTER (WHERE user_id <> '' AND session_id IS NOT NULL) AS BIGINT) AS clean_rows,
  CAST(count(DISTINCT CASE WHEN user_id <> '' AND session_id IS NOT NULL THEN user_id END) AS BIGINT) AS users
FROM activity_log
"""


def churned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who confirmed a cancellation on a known tier, first time and count."""
    return labeling.churned_users(cleaned_log(spark, tables_dir))


CHURNED_USERS_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, min(ts_ms) AS first_cancel_ms, CAST(count(*) AS BIGINT) AS cancellations
FROM clean WHERE page = 'Cancellation Confirmation' AND level IN ('free', 'paid')
GROUP BY user_id
"""
)


def churned_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, churned users and churn rate of the cleaned log."""
    return labeling.churned_user_count(cleaned_log(spark, tables_dir))


CHURNED_USER_COUNT_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS users, CAST(coalesce(sum(churn), 0) AS BIGINT) AS churned,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(churn) / count(*) END AS churn_rate
FROM user_churn
"""
)


def repeated_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return cleaning.repeated_event_rows(activity_log(spark, tables_dir))


REPEATED_EVENT_ROWS_SQL = """
SELECT user_id, session_id, item_in_session, ts_ms, page, auth, method, status, level, gender,
       song, artist, length, registration_ms, location, user_agent, CAST(count(*) AS BIGINT) AS copies
FROM activity_log
GROUP BY ALL HAVING count(*) >= 2
"""


def user_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, longest and shortest track length per user."""
    return features.user_length_stats(cleaned_log(spark, tables_dir))


USER_LENGTH_STATS_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT user_id, avg(length) AS avg_length, max(length) AS max_length, min(length) AS min_length "
    "FROM clean GROUP BY user_id"
)


def user_song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct songs per user who played any."""
    return features.user_song_count(cleaned_log(spark, tables_dir))


USER_SONG_COUNT_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT user_id, CAST(count(DISTINCT song) AS BIGINT) AS songs_count FROM clean "
    "WHERE song IS NOT NULL GROUP BY user_id"
)


def user_session_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per user."""
    return features.user_session_count(cleaned_log(spark, tables_dir))


USER_SESSION_COUNT_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT user_id, CAST(count(DISTINCT session_id) AS BIGINT) AS session_count FROM clean GROUP BY user_id"
)


def user_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user and page, long form."""
    return features.user_page_counts(cleaned_log(spark, tables_dir))


USER_PAGE_COUNTS_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT user_id, page, CAST(count(*) AS BIGINT) AS page_count FROM clean GROUP BY user_id, page"
)


def page_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages with their feature column names, label flags and event counts."""
    return features.page_vocabulary(cleaned_log(spark, tables_dir))


PAGE_VOCABULARY_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT page,
  'page_' || lower(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(page, '([a-z])([A-Z])', '\\1_\\2', 'g'),
      '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'),
      '[ \\t\\n\\r\\f\\x0B]+', '_', 'g'), '[^A-Za-z0-9_]', '_', 'g')) AS column_name,
  page IN ('Cancel', 'Cancellation Confirmation') AS is_label_page,
  CAST(count(*) AS BIGINT) AS events
FROM clean WHERE page IS NOT NULL GROUP BY page ORDER BY page
"""
)


def user_page_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with one count column per feature page."""
    return features.user_page_pivot(cleaned_log(spark, tables_dir))


USER_PAGE_PIVOT_SQL = CLEANED_EVENTS_SQL + f"SELECT user_id,\n    {_PAGE_COUNTS_SQL}\nFROM clean GROUP BY user_id"


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn label, gender code and highest tier code per user."""
    return features.user_profile(cleaned_log(spark, tables_dir))


USER_PROFILE_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, CAST(max(churn) AS INTEGER) AS churn,
  CAST(min(CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE 2 END) AS INTEGER) AS gender_code,
  CAST(max(CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END) AS INTEGER) AS max_level
FROM labelled GROUP BY user_id
"""
)


def user_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user training matrix, sorted by user id."""
    return features.user_feature_matrix(cleaned_log(spark, tables_dir))


def cohort_filter(spark: SparkSession, tables_dir: str, cohort: int = 0) -> DataFrame:
    """The feature matrix rows of one churn cohort (retained by default)."""
    return features.cohort_filter(features.user_feature_matrix(cleaned_log(spark, tables_dir), sort=False), cohort)


COHORT_FILTER_SQL = f"SELECT * FROM ({USER_FEATURE_MATRIX_SQL}) WHERE churn = 0"


def matrix_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` matrix rows in user order."""
    return features.matrix_preview(cleaned_log(spark, tables_dir), n)


MATRIX_PREVIEW_SQL = f"SELECT * FROM ({USER_FEATURE_MATRIX_SQL}) ORDER BY user_id LIMIT 5"


def tier_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (churn, user, tier)."""
    return reports.tier_membership(cleaned_log(spark, tables_dir))


TIER_MEMBERSHIP_SQL = CLEANED_EVENTS_SQL + "SELECT DISTINCT churn, user_id, level FROM labelled"


def users_by_cohort_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per cohort and tier."""
    return reports.users_by_cohort_tier(cleaned_log(spark, tables_dir))


USERS_BY_COHORT_TIER_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT churn, level, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM labelled GROUP BY churn, level"
)


def events_by_cohort_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per cohort and page."""
    return reports.events_by_cohort_page(cleaned_log(spark, tables_dir))


EVENTS_BY_COHORT_PAGE_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT churn, page, CAST(count(*) AS BIGINT) AS count_s FROM labelled GROUP BY churn, page"
)


def events_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per page."""
    return reports.events_by_page(cleaned_log(spark, tables_dir))


EVENTS_BY_PAGE_SQL = CLEANED_EVENTS_SQL + "SELECT page, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY page"


def page_churn_share(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The page share report, written as CSV with a header and returned as read back."""
    report = reports.page_churn_share(cleaned_log(spark, tables_dir))
    path = out_path or f"{work_folder(spark, 'page_churn_share')}/report"
    write_csv(report, path)
    return read_csv(spark, path, report.schema).orderBy("page", "churn")


PAGE_CHURN_SHARE_SQL = (
    CLEANED_EVENTS_SQL
    + """
, pc AS (SELECT page, churn, count(*) AS count_s FROM labelled GROUP BY page, churn),
  p AS (SELECT page, count(*) AS count FROM labelled GROUP BY page)
SELECT pc.page, pc.churn, CAST(pc.count_s AS BIGINT) AS count_s, CAST(p.count AS BIGINT) AS count,
       pc.count_s / p.count AS prop
FROM pc LEFT JOIN p ON pc.page = p.page
ORDER BY pc.page NULLS FIRST, pc.churn
"""
)


def songs_by_cohort(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """(churn, distinct songs) per user with songs, written as CSV and returned as read back."""
    report = reports.songs_by_cohort(cleaned_log(spark, tables_dir))
    path = out_path or f"{work_folder(spark, 'songs_by_cohort')}/report"
    write_csv(report, path)
    return read_csv(spark, path, report.schema)


SONGS_BY_COHORT_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT churn, CAST(count(DISTINCT song) AS BIGINT) AS songs FROM labelled
WHERE song IS NOT NULL GROUP BY user_id, churn
"""
)


def songs_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of distinct songs per user for each cohort."""
    return reports.songs_histogram(reports.songs_by_cohort(cleaned_log(spark, tables_dir)))


SONGS_HISTOGRAM_SQL = (
    CLEANED_EVENTS_SQL
    + """
, s AS (SELECT churn, count(DISTINCT song) AS songs FROM labelled WHERE song IS NOT NULL GROUP BY user_id, churn),
  st AS (SELECT churn, CAST(min(songs) AS DOUBLE) AS lo, CAST(max(songs) AS DOUBLE) AS hi FROM s GROUP BY churn),
  b AS (SELECT st.*, range AS bin FROM st, range(10)),
  binned AS (
    SELECT s.churn, CASE WHEN st.hi = st.lo THEN 5
                         ELSE least(9, CAST(floor((songs - st.lo) / ((st.hi - st.lo) / 10.0)) AS INTEGER)) END AS bin
    FROM s JOIN st ON s.churn = st.churn)
SELECT b.churn, CAST(b.bin AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo - 0.5 + bin / 10.0 ELSE lo + bin * ((hi - lo) / 10.0) END AS bin_lo,
  CASE WHEN hi = lo THEN lo - 0.5 + (bin + 1) / 10.0 ELSE lo + (bin + 1) * ((hi - lo) / 10.0) END AS bin_hi,
  CAST((SELECT count(*) FROM binned WHERE binned.churn = b.churn AND binned.bin = b.bin) AS BIGINT) AS users
FROM b
"""
)


def page_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained and churned events per page, side by side."""
    return reports.page_series(cleaned_log(spark, tables_dir))


PAGE_SERIES_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT page, CAST(count(*) FILTER (WHERE churn = 0) AS BIGINT) AS retained, CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned
FROM labelled WHERE page IS NOT NULL GROUP BY page
"""
)


def tier_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained and churned users per tier, side by side."""
    return reports.tier_series(cleaned_log(spark, tables_dir))


TIER_SERIES_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT level, CAST(count(DISTINCT CASE WHEN churn = 0 THEN user_id END) AS BIGINT) AS retained,
       CAST(count(DISTINCT CASE WHEN churn = 1 THEN user_id END) AS BIGINT) AS churned
FROM labelled WHERE level IS NOT NULL GROUP BY level
"""
)


def churn_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per highest tier code held."""
    return reports.churn_rate_by_tier(cleaned_log(spark, tables_dir))


CHURN_RATE_BY_TIER_SQL = (
    CLEANED_EVENTS_SQL
    + """
, u AS (SELECT user_id, max(churn) AS churn,
               max(CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END) AS max_level
        FROM labelled GROUP BY user_id)
SELECT CAST(max_level AS INTEGER) AS max_level, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(churn) AS BIGINT) AS churned, sum(churn) / count(*) AS churn_rate
FROM u GROUP BY max_level
"""
)


def cohort_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and feature: users, non-NULL rows, mean, min and max."""
    matrix = features.user_feature_matrix(cleaned_log(spark, tables_dir), sort=False)
    return profiles.cohort_feature_summary(matrix)


def page_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user and share of cohort events for every cohort and page."""
    return reports.page_rate_by_cohort(cleaned_log(spark, tables_dir))


PAGE_RATE_BY_COHORT_SQL = (
    CLEANED_EVENTS_SQL
    + """
, co AS (SELECT churn, count(DISTINCT user_id) AS cohort_users, count(*) AS cohort_events FROM labelled GROUP BY churn),
  pg AS (SELECT DISTINCT page FROM labelled WHERE page IS NOT NULL),
  pairs AS (SELECT co.*, pg.page FROM co, pg),
  ev AS (SELECT churn, page, count(*) AS events FROM labelled WHERE page IS NOT NULL GROUP BY churn, page)
SELECT pairs.churn, pairs.page, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
  CAST(cohort_users AS BIGINT) AS cohort_users,
  coalesce(ev.events, 0) / cohort_users AS events_per_user,
  coalesce(ev.events, 0) / cohort_events AS share_of_cohort
FROM pairs LEFT JOIN ev ON pairs.churn = ev.churn AND pairs.page = ev.page
"""
)


def daily_activity_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users, events and plays per UTC day and cohort."""
    return reports.daily_activity_by_cohort(cleaned_log(spark, tables_dir))


DAILY_ACTIVITY_BY_COHORT_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT CAST(make_timestamp(CAST(ts_ms AS BIGINT) * 1000) AS DATE) AS day, churn,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM labelled GROUP BY ALL
"""
)


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event, active days and span per user."""
    return reports.user_activity_span(cleaned_log(spark, tables_dir))


USER_ACTIVITY_SPAN_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, CAST(max(churn) AS INTEGER) AS churn, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
  CAST(count(DISTINCT ts_ms // 86400000) AS BIGINT) AS active_days,
  (max(ts_ms) - min(ts_ms)) / 86400000.0 AS span_days
FROM labelled GROUP BY user_id
"""
)


def tier_change_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who held both tiers, with per-tier events and tier changes."""
    return reports.tier_change_users(cleaned_log(spark, tables_dir))


TIER_CHANGE_USERS_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, CAST(max(churn) AS INTEGER) AS churn,
  CAST(count(*) FILTER (WHERE level = 'free') AS BIGINT) AS free_events, CAST(count(*) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_events,
  CAST(count(*) FILTER (WHERE page = 'Submit Upgrade') AS BIGINT) AS upgrades,
  CAST(count(*) FILTER (WHERE page = 'Submit Downgrade') AS BIGINT) AS downgrades
FROM labelled GROUP BY user_id HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0
"""
)


def downgraded_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who submitted a downgrade on a known tier."""
    return reports.downgraded_users(cleaned_log(spark, tables_dir))


DOWNGRADED_USERS_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, CAST(max(churn) AS INTEGER) AS churn,
  CAST(count(*) FILTER (WHERE page = 'Submit Downgrade' AND level IN ('free', 'paid')) AS BIGINT) AS downgrades,
  min(CASE WHEN page = 'Submit Downgrade' AND level IN ('free', 'paid') THEN ts_ms END) AS first_downgrade_ms
FROM labelled GROUP BY user_id HAVING count(*) FILTER (WHERE page = 'Submit Downgrade' AND level IN ('free', 'paid')) > 0
"""
)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user session."""
    return reports.session_summary(cleaned_log(spark, tables_dir))


SESSION_SUMMARY_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, session_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, CAST(count(*) AS BIGINT) AS actions,
  CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays, CAST(count(DISTINCT song) AS BIGINT) AS songs,
  coalesce(sum(length), 0.0) AS play_seconds
FROM clean GROUP BY user_id, session_id
"""
)


def matrix_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of the labelled feature hand-off."""
    return profiles.matrix_column_profile(feature_export(spark, tables_dir))


def approx_user_song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct songs per user (HyperLogLog++)."""
    return approximate.approx_user_song_count(cleaned_log(spark, tables_dir))


def approx_songs_quantiles_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of distinct songs per user, per cohort."""
    return approximate.approx_quantiles_by_cohort(reports.songs_by_cohort(cleaned_log(spark, tables_dir)))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users and exact events per UTC day."""
    return approximate.approx_daily_active_users(cleaned_log(spark, tables_dir))


def user_subset_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """All raw rows of a repeatable sample of users."""
    return approximate.user_subset_sample(activity_log(spark, tables_dir), fraction, seed)


def approx_page_churn_share(spark: SparkSession, tables_dir: str, fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Page shares of each cohort estimated from a sample of events."""
    return approximate.approx_page_churn_share(cleaned_log(spark, tables_dir), fraction, seed)


def forecast_feature_matrix(spark: SparkSession, tables_dir: str, cutoff_ms: int = 1775001600000) -> DataFrame:
    """Features before a cut-off, labelled by cancellations after it."""
    return features.forecast_feature_matrix(cleaned_log(spark, tables_dir), cutoff_ms)


def churn_label_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose label changes, or who are new, after merging the later delivery."""
    return deliveries.churn_label_changes(cleaned_log(spark, tables_dir), cleaned_log(spark, tables_dir, ACTIVITY_UPDATE))


CHURN_LABEL_CHANGES_SQL = """
WITH c AS (
  SELECT user_id, page, level, false AS new FROM activity_log
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
  UNION ALL
  SELECT user_id, page, level, true AS new FROM activity_update
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
), u AS (
  SELECT user_id,
    max(CASE WHEN NOT new THEN CAST(coalesce(page = 'Cancellation Confirmation' AND level IN ('free', 'paid'), false) AS INTEGER) END) AS churn_before,
    max(CAST(coalesce(page = 'Cancellation Confirmation' AND level IN ('free', 'paid'), false) AS INTEGER)) AS churn_after,
    CAST(count(*) FILTER (WHERE new) AS BIGINT) AS rows_added
  FROM c GROUP BY user_id
)
SELECT user_id, CAST(churn_before AS INTEGER) AS churn_before, CAST(churn_after AS INTEGER) AS churn_after, rows_added
FROM u WHERE churn_before IS NULL OR churn_before <> churn_after
"""


# Cleaned rows with their UTC event date, as a date-partitioned ingest stores them.
LOG_INGEST_SQL = """
SELECT *, CAST(make_timestamp(CAST(ts_ms AS BIGINT) * 1000) AS DATE) AS event_date
FROM activity_log WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
"""

# The same over both deliveries of the log.
STREAMING_LOG_INGEST_SQL = """
SELECT *, CAST(make_timestamp(CAST(ts_ms AS BIGINT) * 1000) AS DATE) AS event_date
FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_update)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
"""

# The feature matrix over the log and its later delivery together, every row kept.
MERGED_FEATURE_MATRIX_SQL = USER_FEATURE_MATRIX_SQL.replace(
    "SELECT * FROM activity_log", "SELECT * FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_update)"
)

# The labelled feature table exactly as stored.
FEATURE_EXPORT_SQL = "SELECT * FROM feature_export"

# Each churned user of both deliveries with the earliest qualifying cancellation.
CHURN_ALERTS_SQL = """
SELECT user_id, min(ts_ms) AS cancel_ms,
       strftime(make_timestamp(CAST((min(ts_ms) // 1000) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS cancel_time
FROM (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_update)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
  AND page = 'Cancellation Confirmation' AND level IN ('free', 'paid')
GROUP BY user_id
"""

# Events and distinct users per UTC day and page.
DAILY_PAGE_COUNTS_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT CAST(make_timestamp(CAST(ts_ms AS BIGINT) * 1000) AS DATE) AS day, page,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM clean GROUP BY ALL
"""
)


def join_feature_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix assembled from its blocks by left joins on user id."""
    clean = cleaned_log(spark, tables_dir)
    blocks = [features.user_page_pivot(clean), features.user_length_stats(clean)]
    return features.feature_matrix_from_blocks(clean, blocks=blocks)


def user_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sign-up to the last event, with first and last event times, per user."""
    return reports.user_tenure(cleaned_log(spark, tables_dir))


USER_TENURE_SQL = (
    CLEANED_EVENTS_SQL
    + """
SELECT user_id, CAST(max(churn) AS INTEGER) AS churn, min(registration_ms) AS registration_ms,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       (max(ts_ms) - min(registration_ms)) / 86400000.0 AS tenure_days
FROM labelled GROUP BY user_id
"""
)


def churn_rate_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per client platform read from the user agent."""
    return reports.churn_rate_by_platform(cleaned_log(spark, tables_dir))


CHURN_RATE_BY_PLATFORM_SQL = (
    CLEANED_EVENTS_SQL
    + """
, up AS (SELECT DISTINCT user_id, churn,
                nullif(trim(regexp_extract(user_agent, '\\(([^;)]*)', 1)), '') AS platform FROM labelled)
SELECT platform, CAST(count(*) AS BIGINT) AS users, CAST(sum(churn) AS BIGINT) AS churned,
       sum(churn) / count(*) AS churn_rate
FROM up GROUP BY platform
"""
)

_PROFILED_COLUMNS = MATRIX_COLUMNS[1:]

# Per-column profile of the feature table; the key column reports duplicates in ``negative``.
MATRIX_COLUMN_PROFILE_SQL = (
    "SELECT 'user_id' AS \"column\", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls,"
    " CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean,"
    " CAST(count(*) - count(DISTINCT user_id) AS BIGINT) AS negative FROM feature_export\n"
    + "\n".join(
        f"UNION ALL SELECT '{c}', CAST(count(*) AS BIGINT), CAST(count(*) - count({c}) AS BIGINT),"
        f" min(CAST({c} AS DOUBLE)), max(CAST({c} AS DOUBLE)), avg(CAST({c} AS DOUBLE)),"
        f" CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) FROM feature_export"
        for c in _PROFILED_COLUMNS
    )
)

# Per cohort and feature of the matrix: users, non-NULL rows, mean, min and max.
COHORT_FEATURE_SUMMARY_SQL = (
    "\nUNION ALL ".join(
        f"SELECT churn, '{c}' AS feature, CAST(count(*) AS BIGINT) AS users, CAST(count({c}) AS BIGINT) AS non_null,"
        f" avg(CAST({c} AS DOUBLE)) AS mean, min(CAST({c} AS DOUBLE)) AS min_value,"
        f" max(CAST({c} AS DOUBLE)) AS max_value FROM ({USER_FEATURE_MATRIX_SQL.replace('ORDER BY user_id', '')}) m"
        " GROUP BY churn"
        for c in _PROFILED_COLUMNS[1:]
    )
)


def churn_cube(spark: SparkSession, tables_dir: str, least_users: int = 5) -> DataFrame:
    """Churn by tier, platform and location with all subtotals; groups under ``least_users`` stay hidden."""
    return cube.churn_cube(cleaned_log(spark, tables_dir), least_users)
