"""Reports on how users stay and leave, and jobs that predict it, over a folder of tables."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DOWNGRADE_PAGE, ChurnRule
from churnscope.ml import prepare, store, tuning
from churnscope.operators import features, lifecycle
from churnscope.operators.ranking import numbered_rows
from churnscope.plans.log_reports import CLEANED_EVENTS_SQL
from churnscope.plans.tables import cleaned_log, feature_export
from churnscope.session import work_folder, written_once
from churnscope.sources.schemas import FEATURE_COLUMNS

MOST_PAGES = 500  # pages that can be features of a model
APRIL_FIRST_MS = 1_775_001_600_000  # 2026-04-01 00:00 UTC


def user_tenure_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sign-up to the last event of each user."""
    return lifecycle.tenure_features(cleaned_log(spark, tables_dir))


USER_TENURE_FEATURES_SQL = (
    CLEANED_EVENTS_SQL
    + "SELECT user_id, (max(ts_ms) - min(registration_ms)) / 86400000.0 AS tenure_days FROM clean GROUP BY user_id"
)


def session_gap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest pause between the sessions of each user."""
    return lifecycle.session_gap_features(cleaned_log(spark, tables_dir))


SESSION_GAP_FEATURES_SQL = (
    CLEANED_EVENTS_SQL
    + """
, s AS (SELECT user_id, session_id, min(ts_ms) AS a, max(ts_ms) AS b FROM clean GROUP BY ALL),
g AS (SELECT user_id, greatest(a - max(b) OVER (PARTITION BY user_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gap,
             row_number() OVER (PARTITION BY user_id ORDER BY a, b) AS n FROM s)
SELECT user_id, avg(gap) FILTER (n > 1) / 86400000.0 AS mean_gap_days, max(gap) FILTER (n > 1) / 86400000.0 AS longest_gap_days
FROM g GROUP BY user_id
"""
)


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the users of each sign-up week who are active in each later week."""
    return lifecycle.weekly_cohort_retention(cleaned_log(spark, tables_dir))


WEEKLY_COHORT_RETENTION_SQL = (
    CLEANED_EVENTS_SQL
    + """
, e AS (SELECT user_id, CAST(date_trunc('week', make_timestamp(CAST(ts_ms AS BIGINT) * 1000)) AS DATE) AS activity_week FROM clean),
u AS (SELECT user_id, CAST(date_trunc('week', make_timestamp(CAST(min(registration_ms) AS BIGINT) * 1000)) AS DATE) AS cohort_week
      FROM clean GROUP BY user_id HAVING min(registration_ms) IS NOT NULL),
k AS (SELECT cohort_week, count(*) AS cohort_users FROM u GROUP BY ALL),
a AS (SELECT cohort_week, activity_week, count(DISTINCT user_id) AS n FROM u JOIN e USING (user_id) GROUP BY ALL)
SELECT cohort_week, activity_week, CAST((activity_week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS retention
FROM k JOIN (SELECT DISTINCT activity_week FROM e) w ON activity_week > cohort_week LEFT JOIN a USING (cohort_week, activity_week)
"""
)


def churn_reason_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each churned user's last session before cancelling."""
    return lifecycle.churn_reason_pages(cleaned_log(spark, tables_dir)).select("user_id", "page", "session_id", "visits", "last_visit_ms")


CHURN_REASON_PAGES_SQL = (
    CLEANED_EVENTS_SQL
    + """
, x AS (SELECT user_id, min(ts_ms) AS t FROM clean WHERE page = 'Cancellation Confirmation' AND level IN ('free', 'paid') GROUP BY ALL),
v AS (SELECT c.* FROM clean c JOIN x USING (user_id) WHERE ts_ms < t AND page NOT IN ('Cancel', 'Cancellation Confirmation')),
l AS (SELECT user_id, arg_max(session_id, (ts_ms, session_id)) AS session_id FROM v GROUP BY ALL)
SELECT user_id, page, session_id, count(*) AS visits, max(ts_ms) AS last_visit_ms FROM v JOIN l USING (user_id, session_id) GROUP BY ALL
"""
)


def churn_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users who stay, by days since sign-up."""
    return lifecycle.churn_survival_curve(cleaned_log(spark, tables_dir))


CHURN_SURVIVAL_CURVE_SQL = (
    CLEANED_EVENTS_SQL
    + """
, u AS (SELECT user_id, min(registration_ms) AS r, min(ts_ms) AS a, max(ts_ms) AS b,
               min(ts_ms) FILTER (page = 'Cancellation Confirmation' AND level IN ('free', 'paid')) AS x
        FROM clean GROUP BY user_id HAVING min(registration_ms) IS NOT NULL),
s AS (SELECT CAST(floor((a - r) / 86400000.0) AS BIGINT) AS entry, CAST(floor((coalesce(x, b) - r) / 86400000.0) AS BIGINT) AS out_day, x FROM u),
d AS (SELECT out_day AS day, count(*) AS cancelled FROM s WHERE x IS NOT NULL GROUP BY ALL),
k AS (SELECT day, cancelled, (SELECT count(*) FROM s WHERE entry <= day AND day <= out_day) AS at_risk FROM d)
SELECT day, cancelled, at_risk, product(1 - cancelled / at_risk) OVER (ORDER BY day) AS survival FROM k
"""
)


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the current log has moved from the users that models were trained on."""
    current = features.user_feature_matrix(cleaned_log(spark, tables_dir), sort=False)
    return lifecycle.feature_drift(feature_export(spark, tables_dir), current, FEATURE_COLUMNS)


def churn_forecast_job(
    spark: SparkSession, tables_dir: str, cutoff_ms: int = APRIL_FIRST_MS, horizon_days: int = 28, model_path: str | None = None
) -> DataFrame:
    """Rank the users active before the cut-off by their risk of cancelling after it.

    The model learns from rows before the cut-off only: features up to ``horizon_days``
    before it, labelled by the cancellations since. It is saved with its feature list.
    Without a cancellation to learn from, or with nothing else, all risks are 0.
    """
    clean = cleaned_log(spark, tables_dir)
    # Fitting and ranking read the matrices several times.
    past = written_once(features.forecast_feature_matrix(clean.where(F.col("ts_ms") < cutoff_ms), cutoff_ms - horizon_days * lifecycle.DAY_MS))
    table = written_once(features.forecast_feature_matrix(clean, cutoff_ms))
    if past.select("churn").distinct().count() < 2:
        scored = table.select("user_id", "churn", F.lit(0.0).alias("probability"))
    else:
        path = model_path or f"{work_folder(spark, 'churn_forecast_job')}/model"
        pipeline, _ = tuning.pipeline_for(tuning.RANDOM_FOREST)
        store.save_model(pipeline.fit(prepare.with_label(past)), path)
        scored = tuning.churn_probability(store.score_with(store.load_model(path), table)).select("user_id", "churn", "probability")
    return ranked_by_risk(scored)


def ranked_by_risk(scored: DataFrame) -> DataFrame:
    """The users with their rank from 1 by falling ``probability``, then user_id; no task takes all of them."""
    return numbered_rows(scored, F.desc("probability"), "user_id", name="rank").withColumn("rank", (F.col("rank") + 1).cast("int"))


def downgrade_study_job(
    spark: SparkSession, tables_dir: str, label_page: str = DOWNGRADE_PAGE, hidden_pages: tuple[str, ...] = ("Downgrade", DOWNGRADE_PAGE), out_dir: str | None = None
) -> DataFrame:
    """Learn who visits ``label_page``, with one feature per page that the log holds.

    A log of more than ``MOST_PAGES`` pages is an error. Pages are compared exactly and ordered by their UTF-8 bytes; ``hidden_pages``
    would give the label away. The model is saved together with its page list.
    """
    clean = cleaned_log(spark, tables_dir)
    found = clean.where(F.col("page").isNotNull() & ~F.col("page").isin(*hidden_pages)).select("page").distinct().limit(MOST_PAGES + 1)
    pages = sorted((r.page for r in found.collect()), key=lambda page: page.encode())
    if len(pages) > MOST_PAGES:
        raise ValueError(f"the log has more than {MOST_PAGES} different pages, too many for a feature each")
    numbers = ("gender_code", "max_level", "avg_length", "max_length", "min_length", "songs_count", "session_count")
    matrix = features.user_feature_matrix(clean, ChurnRule(cancel_page=label_page), sort=False).select("user_id", F.col("churn").cast("double").alias("label"), *numbers)
    visits = clean.where("page is not null").groupBy("user_id", "page").count().groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("page", "count"))).alias("visits"))
    counts = [F.coalesce(F.try_element_at("visits", F.lit(page)), F.lit(0)).cast("double") for page in pages]
    table = matrix.join(visits, "user_id", "left").select(
        "user_id", "label", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers], *counts).alias("features")
    )
    split = prepare.split_users(table).drop("fold").withColumn("vector", array_to_vector("features")).persist()
    model = RandomForestClassifier(featuresCol="vector", labelCol="label", seed=tuning.MODEL_SEED, numTrees=50).fit(split.where("split = 'train'"))
    out = out_dir.rstrip("/") if out_dir else work_folder(spark, "downgrade_study_job")
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame(list(enumerate(pages)), "position int, page string").coalesce(1).write.mode("overwrite").parquet(f"{out}/pages")
    split.unpersist()
    return tuning.churn_probability(model.transform(split)).select("user_id", "label", "features", "split", "probability")
