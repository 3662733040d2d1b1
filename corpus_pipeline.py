"""Turn raw documents into packed training sequences.

Documents without one clear language go, one document of each near-duplicate group
stays, documents that hold benchmark passages go, live secrets are masked, and what
is left is tokenised and packed. ``STAGES`` lists the steps; ``run`` applies them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import read_table
from churnscope.llm.decontamination import drop_contaminated
from churnscope.llm.language_id import keep_known_languages
from churnscope.llm.near_duplicates import keep_one_of_each
from churnscope.llm.packing import default_ranks_path, pack_documents
from churnscope.llm.secret_scan import redact_secrets
from churnscope.session import work_folder


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language covers half of the words."""
    return keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which 5% or more are passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask live secrets in the texts and count their characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return pack_documents(docs, default_ranks_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before has written."""
    rows, folder = read_table(spark, tables_dir, "documents"), work_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, rows, tables_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
