"""Recommend songs that a user has not played, from who played what.

Play counts are factorised by alternating least squares. Users and songs then meet
in blocks, so that no task holds all of either, and only the best of each block go on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.ranking import numbered_rows
from churnscope.session import checkpoint_root

RECOMMENDED = "user_id string, rank int, song string"


def plays_of(events: DataFrame) -> DataFrame:
    """(user_id, song, plays): how often each known user played each song."""
    played = events.where("user_id != '' and session_id is not null and song is not null")
    return played.groupBy("user_id", "song").agg(F.count("*").alias("plays"))


def numbered(table: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct values of ``key`` with their place in sorted order, from 0, as an int column ``name``."""
    return numbered_rows(table.select(key).distinct(), key, name=name).withColumn(name, F.col(name).cast("int"))


def best_of_block(songs: pd.DataFrame, users: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` songs of highest score for each user that are not in the user's column ``played``."""
    songs = songs.sort_values("song_no")
    numbers = songs["song_no"].to_numpy()
    scores = np.stack(users["factors"].to_numpy()) @ np.stack(songs["factors"].to_numpy()).T
    found = []
    for user, played, score in zip(users["user_no"], users["played"], scores, strict=True):
        if played is not None:
            score[np.searchsorted(numbers, played)] = -np.inf
        least = np.partition(score, -n)[-n] if len(score) > n else -np.inf
        near = np.flatnonzero((score >= least) & (score > -np.inf))
        best = near[np.argsort(-score[near], kind="stable")][:n]
        found.append(pd.DataFrame({"user_no": user, "song_no": numbers[best], "score": score[best]}))
    return pd.concat(found)


def recommend_songs(plays: DataFrame, n: int = 10, rank: int = 16, alpha: float = 10.0, seed: int = 1, block_rows: int = 4096) -> DataFrame:
    """(user_id, rank, song): for each user the ``n`` unplayed songs of highest predicted interest.

    ``plays`` has one row per user and song. A user who has played all but a few songs
    gets those few. Ties go to the song that sorts first. Without plays the result is empty.
    """
    spark = plays.sparkSession
    checkpoint_root(spark)
    if plays.isEmpty():
        return spark.createDataFrame([], RECOMMENDED)
    users, songs = numbered(plays, "user_id", "user_no"), numbered(plays, "song", "song_no")
    known = plays.join(users, "user_id").join(songs, "song").select("user_no", "song_no", F.col("plays").cast("float").alias("plays")).checkpoint()
    model = ALS(
        userCol="user_no", itemCol="song_no", ratingCol="plays", implicitPrefs=True, rank=rank, alpha=alpha, regParam=0.1, maxIter=10, seed=seed
    ).fit(known)
    user_blocks, song_blocks = (-(-table.count() // block_rows) for table in (users, songs))

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    song_block = F.col("song_no") % song_blocks
    played = known.groupBy("user_no", song_block.alias("song_block")).agg(F.collect_list("song_no").alias("played"))  # at most a block of songs
    asking = model.userFactors.select(F.col("id").alias("user_no"), F.col("features").alias("factors"), every(song_blocks).alias("song_block"))
    asking = asking.join(played, ["user_no", "song_block"], "left").withColumn("user_block", F.col("user_no") % user_blocks)
    offered = model.itemFactors.select(F.col("id").alias("song_no"), F.col("features").alias("factors"), every(user_blocks).alias("user_block"))
    offered = offered.withColumn("song_block", song_block)

    def choose(block_songs: pd.DataFrame, block_users: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(block_songs, block_users, n)

    unit = ["user_block", "song_block"]
    found = offered.groupBy(*unit).cogroup(asking.groupBy(*unit)).applyInPandas(choose, "user_no int, song_no int, score float")
    order = Window.partitionBy("user_no").orderBy(F.desc("score"), "song_no")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(users, "user_no").join(songs, "song_no").select("user_id", "rank", "song")
