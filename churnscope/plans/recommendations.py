"""Song recommendations over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.ml.recommend import plays_of, recommend_songs
from churnscope.plans.tables import ACTIVITY_UPDATE, activity_log


def song_recommendation_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` songs for every user who plays any, and whether the later delivery shows a play of them."""
    chosen = recommend_songs(plays_of(activity_log(spark, tables_dir)), n)
    later = plays_of(activity_log(spark, tables_dir, ACTIVITY_UPDATE)).select("user_id", "song", F.lit(True).alias("heard"))
    return chosen.join(later, ["user_id", "song"], "left").select(
        "user_id", "rank", "song", F.coalesce("heard", F.lit(False)).alias("heard_later")
    )
