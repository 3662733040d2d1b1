"""Labels, feature vectors and repeatable splits of a per-user feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.hashing import split_hash
from churnscope.sources.schemas import FEATURE_COLUMNS

SPLIT_SEED = 6
FEATURE_PREFIX = "f__"


def with_label(table: DataFrame, label_col: str = "churn") -> DataFrame:
    """Add ``label``: the churn value as a double (1.0 churned), no re-indexing."""
    return table.withColumn("label", F.col(label_col).cast("double"))


def index_label(table: DataFrame, label_col: str = "churn") -> DataFrame:
    """Frequency indexing of the label: the most frequent value gets 0.0.

    Ties go to the smaller value as text. The table of distinct values is as
    small as the label's vocabulary, so the window over it is one tiny task.
    """
    counts = table.groupBy(label_col).agg(F.count(F.lit(1)).alias("users"))
    order = Window.orderBy(F.col("users").desc(), F.col(label_col).cast("string"))
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def fill_features(columns: Sequence[str] = FEATURE_COLUMNS) -> SQLTransformer:
    """Pipeline stage: each feature as a double with NULL as 0, under a prefixed name."""
    exprs = ", ".join(f"CAST(coalesce(`{c}`, 0) AS DOUBLE) AS `{FEATURE_PREFIX}{c}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def assembler(columns: Sequence[str] = FEATURE_COLUMNS, output_col: str = "features") -> VectorAssembler:
    """Pipeline stage: the filled features packed into one vector, in the given order."""
    return VectorAssembler(inputCols=[FEATURE_PREFIX + c for c in columns], outputCol=output_col)


def feature_stages(columns: Sequence[str] = FEATURE_COLUMNS) -> list[Transformer]:
    """The two stages that turn named feature columns into a vector."""
    return [fill_features(columns), assembler(columns)]


def assemble_features(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(user_id, label, features) with the features as an array of doubles.

    Columns are picked by name, so the input's column order does not matter.
    """
    vector = F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("double") for c in columns])
    return with_label(table).select("user_id", "label", vector.alias("features"))


def align_features(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add any missing feature column as 0 so a saved model can score the table."""
    present = set(table.columns)
    for c in columns:
        if c not in present:
            table = table.withColumn(c, F.lit(0).cast("long"))
    return table


def split_users(
    table: DataFrame,
    seed: int = SPLIT_SEED,
    train_percent: int = 70,
    folds: int = 3,
    validation_percent: int = 0,
    key: str = "user_id",
) -> DataFrame:
    """Add ``split`` ('train', 'validation' or 'test') and ``fold`` (train rows only).

    With h the first 8 hex digits of md5('<seed>:' || key): train when
    h % 100 < train_percent, validation when below train_percent +
    validation_percent, else test; the fold is floor(h / 100) % folds. The
    assignment depends only on seed and key, never on order or partitioning.
    """
    h = split_hash(F.col(key), seed)
    bucket = h % 100
    split = F.when(bucket < train_percent, F.lit("train"))
    if validation_percent:
        split = split.when(bucket < train_percent + validation_percent, F.lit("validation"))
    split = split.otherwise(F.lit("test"))
    fold = F.when(bucket < train_percent, (F.floor(h / 100) % folds).cast("int"))
    return table.withColumn("split", split).withColumn("fold", fold)


def train_test_split(table: DataFrame, seed: int = SPLIT_SEED, folds: int = 3) -> DataFrame:
    """(user_id, split, fold) for every user: 70% train in ``folds`` folds, 30% test."""
    return split_users(table, seed, 70, folds).select("user_id", "split", "fold")
