"""Pack tokenised documents into sequences of a fixed length with minimum bin slack.

Documents longer than a sequence are cut into full pieces, the first one taking
the remainder. What is left to decide depends only on how many pieces there are
of each length, a table no longer than a sequence has tokens, so the search runs
on that table: for each sequence, the longest piece left is joined by the set of
lengths that a bitset subset-sum finds to fill the rest best, and that combination
is taken out as often as the counts allow. Spark then hands every piece its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, read_table, text_slices, unsigned_hash

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text before merging, without backtracking.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
SEPARATOR_ID = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, separator: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece: its document, number, start, length and checksum of its ids.

    A null or empty text is the separator alone. Whole texts are encoded; the
    strings of special tokens in a text give their ids.
    """
    with open(ranks_path, "rb") as file:  # a vocabulary of a few megabytes
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        for part in text_slices(frames):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), separator).astype("<u4")
                first = len(ids) if len(ids) <= capacity else len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def fullest(counts: Counter, room: int) -> list[int]:
    """Lengths out of ``counts`` whose sum comes closest to ``room`` without passing it.

    Bit i of ``reach`` says that some choice sums to i. Longer pieces come first,
    which leaves the short ones to close later gaps.
    """
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        most, taken = min(counts[length], room // length), 1
        while most:
            taken = min(taken, most)
            steps.append((reach, length, taken))
            reach |= (reach << (length * taken)) & mask
            most, taken = most - taken, taken * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            chosen += [length] * taken
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first_rank, end_rank, per_sequence, first_sequence, offset) that place every rank of every length."""
    left, used, plan, sequence = Counter(counts), Counter(), [], 0
    while left := +left:
        longest = max(left)
        left[longest] -= 1
        chosen = Counter([longest, *fullest(left, capacity - longest)])
        left[longest] += 1
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            plan.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
    return plan


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, rows_per_rank_group: int = 200_000) -> DataFrame:
    """Place every piece of every document: its columns plus sequence_id and offset.

    An empty table gives an empty result. Documents that repeat an id are packed
    each for itself; columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, ranks_path, capacity))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, place long",
    )
    # Ranks within a length: a third of all pieces may share one, so each length is
    # ranked in groups, whose starts are summed from their sizes.
    groups = max(1, -(-max(counts.values(), default=0) // rows_per_rank_group), spark.sparkContext.defaultParallelism * 4)
    grouped = pieces.withColumn("rank_group", F.pmod(unsigned_hash("doc_id", "piece"), F.lit(groups)))
    key = ["length", "rank_group"]
    starts = grouped.groupBy(*key).count().withColumn(
        "group_start", F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("count")
    order = Window.partitionBy(*key).orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = grouped.withColumn("n", F.row_number().over(order) - 1).join(starts, key).withColumn("rank", F.col("group_start") + F.col("n"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")  # plan: bounded by the capacity
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("place") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_ranks_path())


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
