"""Join documents whose word shingles overlap, with MinHash and banding.

Each document gets a MinHash signature, laid out as several trees: runs of signature
values of which near copies share a prefix. All trees use one length of prefix, the
longest by which pairs at the threshold are met with the target recall. Documents that share such a prefix and whose signatures agree form
candidate groups, and every pair in a group is compared by its exact shingle sets.

Exact copies are joined first and take part as one. Large groups are cut into
blocks that are compared two by two, so no task holds a whole group, and tasks
return stars and counts, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, read_table, rows_per_group, text_slices, unsigned_hash
from churnscope.llm.components import connected_components
from churnscope.llm.hashing import NORMAL, WordHashes, hash_words, mix

TREES, DEPTH = 16, 8
BLOCK = 500
SEEDS = np.random.default_rng(11).integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def prefix_length(threshold: float, recall: float) -> int:
    """Shorten the prefix from the full depth until one tree in ``TREES`` meets a pair at the threshold with ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def shingle_hashes(hashed: WordHashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words and the edges between texts; a shorter text is one run, an empty one none."""
    counts = np.diff(hashed.edges)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(edges[-1]) + np.repeat(hashed.edges[:-1] - edges[:-1], runs)
    end, total = np.repeat(hashed.edges[1:], runs), np.zeros(edges[-1], np.uint64)
    padded = np.concatenate([hashed.words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = (total + np.where(at + k < end, padded[at + k], 0).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total), edges


def sketch_documents(docs: DataFrame, shingle: int, prefix: int) -> DataFrame:
    """Per document: a key of its word sequence, its prefix in each tree and a byte of each signature value."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            texts = [b" ".join(text.encode("utf-8", "replace").translate(NORMAL).split()) for text in part["text"]]
            shingles, edges = shingle_hashes(hash_words(texts), shingle)
            full = np.flatnonzero(np.diff(edges))
            part = part.iloc[full]
            if part.empty:
                continue
            short, starts = (shingles >> np.uint64(32)).astype(np.uint32), edges[full]
            signature = np.stack([np.minimum.reduceat(short * seed, starts) for seed in SEEDS], axis=1)
            trees = signature.reshape(len(full), TREES, DEPTH)[:, :, :prefix].astype(np.uint64)
            keys = np.broadcast_to(np.arange(TREES, dtype=np.uint64), trees.shape[:2])
            for k in range(prefix):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + trees[:, :, k] + np.uint64(1))
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "copy_key": [hashlib.md5(texts[d]).digest() for d in full],
                "prefixes": list(keys.view(np.int64)), "sketch": [row.tobytes() for row in (mix(signature.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)],
            })

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, copy_key binary, prefixes array<long>, sketch binary")


def compare_groups(rows: DataFrame, group: str, alike: Callable[[pd.DataFrame], np.ndarray], task_rows: int) -> DataFrame:
    """Compare all rows of each group and return (id, root, n_links): a star per linked set, and links weighted by copies.

    ``rows`` has id, copies, group and its size n, and what ``alike`` needs to tell
    which rows of a frame are linked. Groups over ``BLOCK`` rows are cut into blocks
    by a hash of the id; every two blocks meet in one unit of work.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    cut = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(5)), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    units = cut.select("*", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("unit"), (F.col("block") != F.col("other")).alias("crossed"))
    tasks = rows_per_group(units.select("unit"), task_rows)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        frame = frame.sort_values(["unit", "id"], ignore_index=True)
        edges = [*np.flatnonzero(np.diff(frame["unit"], prepend=frame["unit"].iloc[0] - 1)), len(frame)]
        ids, copies, block, crossed = (frame[c].to_numpy() for c in ("id", "copies", "block", "crossed"))
        for a, b in zip(edges, edges[1:]):
            if b - a < 2:
                continue
            linked = alike(frame.iloc[a:b])
            if crossed[a]:
                linked &= block[a:b, None] != block[None, a:b]
            np.fill_diagonal(linked, False)
            root, before = np.arange(b - a), None
            while before is None or (root != before).any():
                before, root = root, np.minimum(root, np.where(linked, root, b - a).min(1))
            has = linked.any(1)
            found.append(pd.DataFrame({"id": ids[a:b][has], "root": ids[a:b][root[has]], "n_links": (linked @ copies[a:b])[has]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "root": [], "n_links": []})

    keyed = units.withColumn("task", F.pmod(F.xxhash64("unit", F.lit(3)), F.lit(tasks)))
    return keyed.groupBy("task").applyInPandas(compare, "id long, root long, n_links long")


def signatures_agree(threshold: float) -> Callable[[pd.DataFrame], np.ndarray]:
    """Rows whose signatures agree as pairs at the threshold do, within 3.5 standard errors."""
    size = TREES * DEPTH
    least = size * threshold - 3.5 * np.sqrt(size * threshold * (1 - threshold))

    def alike(frame: pd.DataFrame) -> np.ndarray:
        sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), size)
        return np.stack([(sketches == row).sum(1) >= least for row in sketches])

    return alike


def shingles_overlap(threshold: float) -> Callable[[pd.DataFrame], np.ndarray]:
    """Rows whose shingle sets have a Jaccard similarity of ``threshold`` or more."""

    def alike(frame: pd.DataFrame) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        held, linked = np.zeros(len(names), np.int32), np.zeros((len(sets), len(sets)), bool)
        for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
            own = numbers[start : start + size]
            held[own] = 1
            shared = np.add.reduceat(held[numbers], starts)
            held[own] = 0
            linked[i] = shared >= threshold * (sizes + size - shared) - 1e-9
        return linked

    return alike


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The distinct shingle hashes of each document; other columns are kept."""

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            shingles, edges = shingle_hashes(hash_words([text.encode("utf-8", "replace").translate(NORMAL) for text in part["text"]]), shingle)
            yield part.drop(columns="text").assign(shingles=[np.unique(shingles[a:b]).tobytes() for a, b in zip(edges, edges[1:])])

    kept = docs.drop("text").schema
    return docs.mapInPandas(collect, kept.add("shingles", "binary"))


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row per doc_id and text, with a column ``row_id``: the doc_id, or a hash for further texts of the same doc_id.

    Only rows whose doc_id repeats are shuffled with their texts.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    distinct = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    further = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) > 1
    distinct = distinct.withColumn("row_id", F.when(further, unsigned_hash("doc_id", "text")).otherwise(F.col("doc_id")))
    return docs.join(repeated, "doc_id", "left_anti").withColumn("row_id", F.col("doc_id")).unionByName(distinct)


def join_near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, recall: float = 0.995) -> DataFrame:
    """(doc_id, class_id, n_links) of every document.

    A class is a connected set of similar documents, named by its least doc_id;
    ``n_links`` counts the other documents at or over the threshold, exact copies
    included. Words are lower-cased runs of letters, digits and characters beyond
    ASCII; a text of fewer words than a shingle is one shingle. A null text or one
    without words is alone in its class. Rows that repeat a doc_id count as one document
    and all get its class; of several texts under one doc_id, the first in order stands for it.
    """
    every, docs = docs.select("doc_id"), one_row_each(docs).where("row_id = doc_id").select("doc_id", "text")
    return every.join(compare_documents(docs, threshold, shingle, recall), "doc_id")


def compare_documents(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, recall: float = 0.995) -> DataFrame:
    """What ``join_near_duplicates`` returns, for documents with unique ids."""
    sketches = checkpointed(sketch_documents(docs, shingle, prefix_length(threshold, recall)))
    one = checkpointed(sketches.groupBy("copy_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"), F.first("sketch").alias("sketch")
    ))
    leaves = one.select("id", F.explode("prefixes").alias("prefix"))
    # Trees often hold the same group of documents: one of the equal prefixes is enough.
    members = leaves.groupBy("prefix").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.sum(F.xxhash64("id") % (1 << 40)).alias("sum")).where("n > 1")
    shared = members.groupBy("n", "first", "sum").agg(F.min("prefix").alias("prefix")).select("prefix", "n")
    near = leaves.join(shared, "prefix").join(one.select("id", "copies", "sketch"), "id")
    stars = compare_groups(near, "prefix", signatures_agree(threshold), 50_000).select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = connected_components(stars)
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("n")), "component").join(one.select("id", "copies"), "id")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(sized, "id")
    links = checkpointed(compare_groups(shingle_sets(texts, shingle), "component", shingles_overlap(threshold), 4_000))
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    joined = one.select("id", "copies", "copy_key").join(classes, "id", "left").join(counts, "id", "left")
    found = sketches.select("doc_id", "copy_key").join(joined, "copy_key").select(
        "doc_id", F.coalesce("component", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and the number of documents it resembles."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that resemble one with a smaller id, and one of each repeated row."""
    rows = one_row_each(docs)
    spare = compare_documents(rows.select(F.col("row_id").alias("doc_id"), "text")).where("doc_id != class_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(spare, "row_id", "left_anti").select(docs.columns)
