"""Batch jobs: ETL, ingest, incremental merge, training, the churn study and scoring.

Jobs read with declared schemas and write with overwrite semantics: a rerun
after a failure gives the same outputs and never duplicates rows. An earlier
output is removed before the new one is written. Outputs go below ``out_dir`` when
given, else below a new folder in the session's shared checkpoint root.
Intermediate results that are reused are either persisted (and released) or
written and read back, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import DEFAULT_RULE, FEATURE_PAGES, ChurnRule
from churnscope.functions.encoders import utc_day
from churnscope.ml import metrics, prepare, store, tuning
from churnscope.operators import cleaning, features, reports
from churnscope.plans.tables import ACTIVITY_UPDATE, activity_log, feature_export
from churnscope.session import work_folder
from churnscope.sources.readers import read_activity_log, table_path
from churnscope.sources.schemas import ACTIVITY_LOG_SCHEMA, FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA
from churnscope.sources.writers import read_csv, write_csv, write_partitioned

PARALLELISM = 8
USERS_PER_TASK = 50_000  # in a pass of a fit, which takes longer to start than to go over a few thousand users
BROADCAST_PAIRS = 500_000  # (user, song) pairs: a few tens of megabytes

TIER_SCHEMA = T.StructType(
    [T.StructField("churn", T.IntegerType()), T.StructField("user_id", T.StringType()), T.StructField("level", T.StringType())]
)
PAGE_SHARE_SCHEMA = T.StructType(
    [
        T.StructField("page", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("count_s", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("prop", T.DoubleType()),
    ]
)
SONGS_SCHEMA = T.StructType([T.StructField("churn", T.IntegerType()), T.StructField("songs", T.LongType())])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_folder(spark, name)


def run_etl(
    spark: SparkSession,
    log_path: str,
    tier_path: str,
    page_path: str,
    songs_path: str,
    matrix_path: str,
    fmt: str = "parquet",
    rule: ChurnRule = DEFAULT_RULE,
    pages: Sequence[str] = FEATURE_PAGES,
) -> DataFrame:
    """Raw log -> tier membership, page share, song count reports and the feature matrix.

    The log is cleaned once and labelled once: the matrix is a single aggregate that also finds
    the churn label of each user, and all reports take the label from the written matrix. The two
    cohort reports share one roll-up by user, page and tier. All four outputs are CSV with a
    header, replaced on rerun. ``rule`` says which events label a user, ``pages`` which pages are
    counted as features. Returns the matrix as written, sorted by user id.
    """
    clean = cleaning.clean_events(read_activity_log(spark, log_path, fmt))
    built = features.user_feature_matrix(clean, rule, pages)
    write_csv(built, matrix_path)
    matrix = read_csv(spark, matrix_path, built.schema)
    songs = matrix.where(F.col("songs_count").isNotNull()).select("churn", F.col("songs_count").alias("songs"))
    write_csv(songs, songs_path)

    rollup = clean.groupBy("user_id", "page", "level").agg(F.count(F.lit(1)).alias("n")).join(matrix.select("user_id", "churn"), "user_id").persist()
    try:
        write_csv(rollup.select("churn", "user_id", "level").distinct(), tier_path)
        write_csv(reports.page_share_from_user_pages(rollup), page_path)
    finally:
        rollup.unpersist()
    return matrix.orderBy("user_id")


def etl_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ETL job over a folder's activity log, writing four CSV outputs."""
    out = _out(spark, out_dir, "etl_job")
    return run_etl(
        spark,
        table_path(tables_dir, "activity_log"),
        f"{out}/tier_membership",
        f"{out}/page_churn_share",
        f"{out}/songs_by_cohort",
        f"{out}/user_feature_matrix",
    )


INGESTED_SCHEMA = T.StructType(ACTIVITY_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(ACTIVITY_LOG_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def ingest_log(spark: SparkSession, log: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Store the valid rows partitioned by UTC event date and quarantine the rest with reasons.

    Both outputs are replaced as a whole, so rerunning the same input replaces
    rather than appends, and a restart after a stop neither loses nor
    duplicates rows. Returns the stored valid rows.
    """
    valid = cleaning.clean_events(log).withColumn("event_date", utc_day(F.col("ts_ms")))
    write_partitioned(valid, valid_path, "event_date")
    cleaning.rejected_events(log).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(INGESTED_SCHEMA).parquet(valid_path).select(*INGESTED_SCHEMA.fieldNames())


def log_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest a folder's activity log into a date-partitioned table and a quarantine table."""
    out = _out(spark, out_dir, "log_ingest_job")
    return ingest_log(spark, activity_log(spark, tables_dir), f"{out}/events", f"{out}/quarantine")


def matrix_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table as CSV with a header and read it back under its declared schema."""
    out = _out(spark, out_dir, "matrix_csv_round_trip")
    write_csv(feature_export(spark, tables_dir), f"{out}/feature_table")
    return read_csv(spark, f"{out}/feature_table", FEATURE_TABLE_SCHEMA)


# --- incremental merge of later deliveries -------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [T.StructField("delivery", T.StringType()), T.StructField("path", T.StringType()), T.StructField("version", T.IntegerType())]
)


class MatrixStore:
    """A stored feature matrix that later deliveries of the log are merged into.

    The store keeps mergeable state next to the matrix, so a delivery costs
    work in proportion to the delivery and the number of users, not to the
    history:

    - ``users/v=<n>``: per-user partials (label, codes, length sum and count,
      extremes, page counts, distinct song and session counts), all merged by
      max, min or sum;
    - ``songs/part=<n>`` and ``sessions/part=<n>``: the (user, song) and
      (user, session) pairs first seen in delivery ``n``, append-only, so a
      pair already stored is not counted again;
    - ``matrix/v=<n>``: the matrix of version ``n``, derived from the partials;
    - ``ledger/``: one row per merged delivery and the version it produced.

    A version counts only once its ledger row exists; a merge interrupted
    before that is redone and overwrites its half-written folders, so every
    delivery is merged exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def ledger(self) -> list[tuple[str, str, int]]:
        if not store.path_exists(self.spark, f"{self.root}/ledger"):
            return []
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger").collect()
        return sorted(((r.delivery, r.path, r.version) for r in rows), key=lambda r: r[2])

    def _commit(self, delivery: str, path: str, version: int) -> None:
        row = self.spark.createDataFrame([(delivery, path, version)], LEDGER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def version_path(self, version: int) -> str:
        return f"{self.root}/matrix/v={version}"

    def current(self) -> DataFrame:
        entries = self.ledger()
        if not entries:
            raise ValueError("the store holds no matrix yet")
        return self.spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(self.version_path(entries[-1][2]))

    def _pairs(self, name: str, before: int) -> DataFrame:
        cols = ("user_id", "song") if name == "songs" else ("user_id", "session_id")
        schema = T.StructType(
            [T.StructField("user_id", T.StringType()),
             T.StructField(cols[1], T.StringType() if cols[1] == "song" else T.LongType()),
             T.StructField("part", T.IntegerType())]
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("part") < before).drop("part")

    def _new_pairs(self, name: str, version: int, delivered: DataFrame) -> DataFrame:
        """The distinct delivered pairs that no earlier delivery has stored.

        Stored pairs are first reduced to those delivered again, which are no more
        than were delivered. Up to ``BROADCAST_PAIRS`` of these go to every task, and
        the history is read but not shuffled; beyond that, both sides are.
        """
        staged = f"{self.root}/delivered/{name}/v={version}"
        delivered.distinct().write.mode("overwrite").parquet(staged)
        pairs = self.spark.read.schema(delivered.schema).parquet(staged)
        small = pairs.count() <= BROADCAST_PAIRS
        known = self._pairs(name, version).join(F.broadcast(pairs) if small else pairs, pairs.columns, "left_semi")
        return pairs.join(F.broadcast(known) if small else known, pairs.columns, "left_anti")

    def _write_version(self, version: int, partials: DataFrame, songs: DataFrame, sessions: DataFrame) -> None:
        songs.write.mode("overwrite").parquet(f"{self.root}/songs/part={version}")
        sessions.write.mode("overwrite").parquet(f"{self.root}/sessions/part={version}")
        partials.write.mode("overwrite").parquet(f"{self.root}/users/v={version}")
        users = self.spark.read.parquet(f"{self.root}/users/v={version}")
        features.matrix_from_partials(users).write.mode("overwrite").parquet(self.version_path(version))

    def initialise(self, base_path: str, name: str = "base") -> None:
        """Build version 0 from the base log, unless the store already has it.

        A store that was built from another log is an error.
        """
        if entries := self.ledger():
            if entries[0][1] != base_path:
                raise ValueError(f"the store was built from {entries[0][1]}, not from {base_path}")
            return
        clean = cleaning.clean_events(read_activity_log(self.spark, base_path))
        songs = clean.where(F.col("song").isNotNull()).select("user_id", "song").distinct()
        sessions = clean.select("user_id", "session_id").distinct()
        self._write_version(0, features.user_partials(clean), songs, sessions)
        self._commit(name, base_path, 0)

    def merge(self, delivery: str, path: str) -> bool:
        """Merge the delivery at ``path`` once; returns False if it was merged before.

        New pairs are the delivery's distinct (user, song) and (user, session)
        pairs not stored yet (see :meth:`_new_pairs`). The delivery's partials and the
        new pair counts are unioned with the stored partials and re-aggregated
        per user, so users absent from the delivery keep their rows.
        """
        entries = self.ledger()
        if any(e[0] == delivery for e in entries):
            return False
        version = entries[-1][2] + 1
        new_rows = cleaning.clean_events(read_activity_log(self.spark, path))
        songs = self._new_pairs("songs", version, new_rows.where(F.col("song").isNotNull()).select("user_id", "song"))
        sessions = self._new_pairs("sessions", version, new_rows.select("user_id", "session_id"))
        # Pairs are written first and read back, so the counts below use exactly the stored pairs.
        songs.write.mode("overwrite").parquet(f"{self.root}/songs/part={version}")
        sessions.write.mode("overwrite").parquet(f"{self.root}/sessions/part={version}")
        stored_songs = self.spark.read.parquet(f"{self.root}/songs/part={version}")
        stored_sessions = self.spark.read.parquet(f"{self.root}/sessions/part={version}")
        previous = self.spark.read.parquet(f"{self.root}/users/v={entries[-1][2]}")
        merged = features.merge_partials(
            previous,
            features.user_partials(new_rows, with_distinct=False),
            stored_songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs_count")),
            stored_sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("session_count")),
        )
        merged.write.mode("overwrite").parquet(f"{self.root}/users/v={version}")
        users = self.spark.read.parquet(f"{self.root}/users/v={version}")
        features.matrix_from_partials(users).write.mode("overwrite").parquet(self.version_path(version))
        self._commit(delivery, path, version)
        return True


def incremental_update_job(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    delivery_path: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a later delivery into the stored matrix of the activity log.

    Each delivery is merged once. It is known by ``delivery``, by default its path;
    without ``delivery_path``, it is the folder's own later delivery.
    """
    path = delivery_path or table_path(tables_dir, ACTIVITY_UPDATE)
    matrix_store = MatrixStore(spark, _out(spark, store_dir, "incremental_update_job"))
    matrix_store.initialise(table_path(tables_dir, "activity_log"))
    matrix_store.merge(delivery or path, path)
    return matrix_store.current().orderBy("user_id")


# --- model jobs ------------------------------------------------------------------------------

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("weighted_f1", T.DoubleType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


def run_training(
    spark: SparkSession, table: DataFrame, model_dir: str, preset: str = "quick", columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Train or load one model per family below ``model_dir`` and report test weighted F1.

    ``columns`` are the features of ``table`` to learn from.
    """
    rows = []
    for family in tuning.FAMILIES:
        prepared = tuning.prepare_training(table, family.folds)
        train = prepared.where(F.col("split") == "train")
        test = prepared.where(F.col("split") == "test")

        def fit(family=family, train=train):
            return tuning.tune(train, family, preset, columns, PARALLELISM).model

        model, loaded = store.train_or_load(spark, f"{model_dir.rstrip('/')}/{family.name}", fit)
        score = metrics.evaluate_f1(store.score_with(model, test)).first()["weighted_f1"]
        rows.append((family.name, float(score), loaded))
    return spark.createDataFrame(rows, TRAINING_SCHEMA)


def training_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train or load the three families on the labelled feature table; test F1 per family."""
    return run_training(spark, feature_export(spark, tables_dir), _out(spark, model_dir, "training_job"))


STUDY_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("cv_f1", T.DoubleType()),
        T.StructField("test_f1", T.DoubleType()),
        T.StructField("best_params", T.StringType()),
    ]
)


def churn_study_job(spark: SparkSession, tables_dir: str, preset: str = "full") -> DataFrame:
    """Raw log -> feature matrix -> three families tuned on their full grids, ranked by test F1.

    The fits go over the matrix in thousands of short jobs, so it has only as many partitions as its users fill.
    """
    matrix = features.user_feature_matrix(cleaning.clean_events(activity_log(spark, tables_dir)), sort=False).persist()
    table = matrix.coalesce(matrix.count() // USERS_PER_TASK + 1)
    rows = []
    for family in tuning.FAMILIES:
        tuned, _, test = tuning.fit_family(table, family, preset, parallelism=PARALLELISM)
        test_f1 = metrics.evaluate_f1(tuning.predict(tuned.model, test)).first()["weighted_f1"]
        rows.append((family.name, tuned.cv_f1, float(test_f1), tuned.best_params))
    matrix.unpersist()
    order = Window.orderBy(F.col("test_f1").desc(), F.col("family"))
    return spark.createDataFrame(rows, STUDY_SCHEMA).withColumn("rank", F.row_number().over(order).cast("int"))


SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def train_scoring_model(table: DataFrame):
    """A logistic churn model with default settings, fitted on a labelled feature table."""
    pipeline, _ = tuning.pipeline_for(tuning.LOGISTIC_REGRESSION)
    return pipeline.fit(prepare.with_label(table))


def score_users(model, matrix: DataFrame) -> DataFrame:
    """(user_id, churn, probability of churn, prediction) for every matrix row."""
    scored = tuning.churn_probability(store.score_with(model, matrix))
    return scored.select("user_id", "churn", "probability", "prediction")


def batch_scoring_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save a model on the feature table, load it, score every user of the log."""
    out = _out(spark, out_dir, "batch_scoring_job")
    model_path = f"{out}/model"
    store.save_model(train_scoring_model(feature_export(spark, tables_dir)), model_path)
    model = store.load_model(model_path)
    matrix = features.user_feature_matrix(cleaning.clean_events(activity_log(spark, tables_dir)), sort=False)
    score_users(model, matrix).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{out}/scores")


__all__ = [
    "run_etl",
    "etl_job",
    "ingest_log",
    "log_ingest_job",
    "matrix_csv_round_trip",
    "MatrixStore",
    "incremental_update_job",
    "run_training",
    "training_job",
    "churn_study_job",
    "batch_scoring_job",
]
