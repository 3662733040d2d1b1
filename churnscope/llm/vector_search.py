"""Find nearest neighbours by cosine with randomly rotated one-bit codes.

Vectors are dealt to the nearest of a few centroids. What separates a vector from its
centroid is rotated at random and kept as one bit per dimension, with the length and
a correction factor. Counting bits shared with a query gives an estimate of the inner
product and a bound on its error; only vectors whose bound reaches the best ones found
are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import read_table

ERROR_FACTOR = 2.5  # standard errors that the bound allows
QUERY_BITS = 4
FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all zero."""
    value = F.col(vector)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return value.isNotNull() & sound & F.exists(value, lambda x: x != 0)


def fit_centroids(vectors: DataFrame, clusters: int, sample_rows: int) -> np.ndarray:
    """Centroids of unit vectors, from at most ``sample_rows`` rows taken by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    points = unit(np.stack(rows.to_numpy()).astype(float))
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(3).permutation(len(centroids))[:clusters]]
    for _ in range(8):
        nearest = (points @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(np.abs(sums).sum(1, keepdims=True) > 0, unit(sums), centroids)
    return centroids


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, however large or small their components; zeros stay."""
    largest = np.abs(vectors).max(-1, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, centroid: np.ndarray, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of one block for each query."""
    ids, vectors = rows["vec_id"].to_numpy(), unit(np.stack(rows["vector"].to_numpy()).astype(float))
    size = vectors.shape[1]
    apart = vectors - centroid
    length = np.linalg.norm(apart, axis=1)
    turned = apart @ rotation / np.maximum(length, 1e-12)[:, None]
    codes = np.packbits(np.pad(turned > 0, ((0, 0), (0, -size % 64))), axis=1).view(np.uint64)
    ones = np.bitwise_count(codes).sum(1)
    correction = np.maximum(np.abs(turned).sum(1) / np.sqrt(size), 1e-6)  # inner product of a vector with its code
    error = ERROR_FACTOR * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(max(size - 1, 1))
    found = []
    for query_id, vector in zip(queries["query_id"], unit(np.stack(queries["query"].to_numpy()).astype(float)), strict=True):
        gap = vector - centroid
        far = np.linalg.norm(gap)
        query = gap @ rotation / max(far, 1e-12)
        least, step = query.min(), max(np.ptp(query), 1e-12) / (2**QUERY_BITS - 1)
        levels = np.rint((query - least) / step).astype(np.uint8)
        planes = [np.packbits(np.pad(levels >> b & 1, (0, -size % 64))).view(np.uint64) for b in range(QUERY_BITS)]
        shared = sum(np.bitwise_count(codes & plane).sum(1).astype(float) * 2**b for b, plane in enumerate(planes))
        inner = (2 * (least * ones + step * shared) - (least * size + step * levels.sum())) / np.sqrt(size) / correction
        estimate, slack = 1 - (length**2 + far**2 - 2 * length * far * inner) / 2, length * far * (error + step)
        other = ids != query_id
        lower, upper = np.where(other, estimate - slack, -np.inf), np.where(other, estimate + slack, -np.inf)
        near = np.flatnonzero(other & (upper >= (np.partition(lower, -k)[-k] if len(ids) > k else -np.inf)))
        score = (vectors[near] * vector).sum(1)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, clusters: int = 16, probes: int | None = None, sample_rows: int = 10_000, block_rows: int = 20_000
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows found nearest, ties to the smaller id.

    Both tables have vec_id and vector. A row is no neighbour of a query with its id. Every
    other row is a candidate, so a vec_id that comes several times can be found as often.
    Vectors that are null, empty, zero or hold null or non-finite components take no part. Vectors
    are only compared with others of their length. Every row is indexed. A query looks at
    the codes of all clusters, or of the ``probes`` nearest ones, which saves work where
    vectors do form clusters. Large clusters are cut into blocks.
    """
    vectors = vectors.select("vec_id", "vector").where(usable("vector"))
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).where(usable("query"))
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for row in vectors.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():  # embeddings have one length, or few
        alike = vectors.where(F.size("vector") == row["size"]), queries.where(F.size("query") == row["size"])
        found = found.union(search_one_length(*alike, row["size"], k, clusters, probes, sample_rows, block_rows))
    return found


def search_one_length(
    vectors: DataFrame, queries: DataFrame, size: int, k: int, clusters: int, probes: int | None, sample_rows: int, block_rows: int
) -> DataFrame:
    """What ``nearest_neighbours`` returns, for usable vectors with ``size`` components each."""
    centroids = fit_centroids(vectors, clusters, sample_rows)
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, rotation))

    def nearest_clusters(count: int):
        @F.pandas_udf("array<int>")
        def assign(vector: pd.Series) -> pd.Series:
            if vector.empty:
                return pd.Series([], dtype=object)
            close = unit(np.stack(vector.to_numpy()).astype(float)) @ shared.value[0].T
            return pd.Series(list(np.argsort(-close, axis=1, kind="stable")[:, :count].astype(np.int32)))

        return assign

    dealt = vectors.withColumn("cluster", F.explode(nearest_clusters(1)("vector")))
    asked = queries.withColumn("cluster", F.explode(nearest_clusters(probes or clusters)("query")))
    # One row per cluster: into how many blocks its rows and its queries are cut.
    blocks = F.broadcast(
        dealt.groupBy("cluster").agg(F.ceil(F.count("*") / block_rows).alias("row_blocks")).join(
            asked.groupBy("cluster").agg(F.ceil(F.count("*") / block_rows).alias("query_blocks")), "cluster"
        )
    )

    def cut(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        return df.join(blocks, "cluster").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s"))).withColumn(other, every).drop("row_blocks", "query_blocks")

    def search(key: tuple, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(rows, asking, shared.value[0][key[0]], shared.value[1], k)

    unit_of_work = ["cluster", "row_block", "query_block"]
    left, right = cut(dealt, "vec_id", "row_block", "query_block"), cut(asked, "query_id", "query_block", "row_block")
    found = left.groupBy(*unit_of_work).cogroup(right.groupBy(*unit_of_work)).applyInPandas(search, FOUND)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
