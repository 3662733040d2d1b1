"""Remove long word passages that occur more than once in a corpus, by recompression.

Every text is rewritten in rounds: runs of one word become one symbol, then pairs of
neighbouring symbols do, where a hash of the left one says "first" and that of the
right one "second". Names are hashes of what they stand for, so equal passages get
equal symbols everywhere but at their edges, without a dictionary to share. A symbol
that occurs once in the corpus shows that no passage around it repeats; Spark finds
those by shuffling symbol names only. Windows that no such symbol rules out are then
compared by a hash of all their words, which decides.

Both exchanges send, per slice of documents, the sorted distinct hashes of each hash
range, and get back one bit for each: a passage that a third of all texts share is
sent once or twice per slice.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import read_table, rows_per_group
from churnscope.llm.hashing import WordHashes, hash_words, mix, run_hashes

ROUNDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
BLOBS = "slice long, part long, data binary"


def interior_symbols(hashed: WordHashes, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after all rounds, and the words from ``low`` to ``high`` that settle each.

    A passage that holds all words from low to high has this symbol at this place
    wherever it occurs. At the edge of a text that range reaches beyond the text.
    """
    text_of, n = hashed.text_of, len(hashed.words)
    first = np.flatnonzero(np.concatenate([[True], (hashed.words[1:] != hashed.words[:-1]) | (text_of[1:] != text_of[:-1])]))
    ends = np.append(first[1:], n)
    names, text = hashed.words[first], text_of[first]
    names = np.where(ends - first > 1, mix(names + ODD * (ends - first).astype(np.uint64)), names)
    low, high = first - 1, ends + 1
    for k in range(rounds):
        left = mix(names + np.uint64(k + 1)) & np.uint64(1) == 1
        head = np.append(left[:-1] & ~left[1:] & (text[:-1] == text[1:]), False)
        tail = np.concatenate([[False], head[:-1]])
        after, before = np.append(high[1:], n + 1), np.concatenate([[-1], low[:-1]])
        joined = mix(names * ODD + np.append(names[1:], names[:1]))
        names, low, high, text = (
            x[~tail] for x in (np.where(head, joined, names), np.where(left, low, np.minimum(low, before)), np.where(left, np.maximum(high, after), high), text)
        )
    return names, low, high


def to_parts(slice_id: int, hashes: np.ndarray, bits: int) -> pd.DataFrame:
    """One row per range of hashes: the distinct ones in order, those that occur again in this slice twice."""
    found, counts = np.unique(hashes, return_counts=True)
    sent = np.repeat(found, np.minimum(counts, 2))
    parts = (sent >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(parts, prepend=-1)), len(sent)]
    return pd.DataFrame({"slice": slice_id, "part": parts[cuts[:-1]], "data": [sent[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]}, columns=["slice", "part", "data"])


def mark_repeated(frame: pd.DataFrame) -> pd.DataFrame:
    """For all slices' hashes of one range, a bit for each that says whether it was sent more than once."""
    if frame["part"].iloc[0] < 0:  # what a slice sends to itself
        return frame
    sent = [np.frombuffer(data, np.uint64) for data in frame["data"]]
    _, number, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    edges = np.cumsum([0, *map(len, sent)])
    repeated = counts[number] > 1
    return frame.assign(data=[np.packbits(repeated[a:b]).tobytes() for a, b in zip(edges, edges[1:])])


def is_repeated(hashes: np.ndarray, answers: pd.DataFrame, bits: int) -> np.ndarray:
    """Read the answers to what ``to_parts`` sent: whether each hash occurs more than once in the corpus."""
    found, number, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = np.minimum(counts, 2)
    parts = np.repeat(found >> np.uint64(64 - bits), twice)
    sizes = np.unique(parts, return_counts=True)[1]
    answers = answers[answers["part"] >= 0].sort_values("part")
    marks = [np.unpackbits(np.frombuffer(data, np.uint8), count=size) for data, size in zip(answers["data"], sizes, strict=True)]
    return np.concatenate([*marks, np.zeros(0, np.uint8)]).astype(bool)[np.cumsum(twice) - twice][number]


def remove_repeated_passages(docs: DataFrame, window: int = 35, slice_rows: int = 1000) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words in a window that occurs anywhere else.

    Words are what stands between ASCII white space. All occurrences go, also within
    one text, and overlapping ones count. A null text has no words. ``kept`` joins the
    words left by single spaces. Equal windows are told by 64-bit hashes of all words.
    """
    slices = rows_per_group(docs, slice_rows)
    bits = max(1, (slices - 1).bit_length())
    sliced = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"), "doc_id", "text")

    def read(frame: pd.DataFrame) -> tuple[pd.DataFrame, list[bytes], WordHashes]:
        frame = frame.assign(text=frame["text"].fillna("")).sort_values(["doc_id", "text"], ignore_index=True)
        texts = [text.encode("utf-8", "replace") for text in frame["text"]]
        return frame, texts, hash_words(texts)

    def send_symbols(frame: pd.DataFrame) -> pd.DataFrame:
        _, _, hashed = read(frame)
        return to_parts(int(frame["slice"].iloc[0]), interior_symbols(hashed)[0] if len(hashed.words) else hashed.words, bits)

    def send_windows(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, _, hashed = read(frame)
        n, slice_id = len(hashed.words), int(frame["slice"].iloc[0])
        if n < window:
            return pd.DataFrame({"slice": [], "part": [], "data": []})
        names, low, high = interior_symbols(hashed)
        single = ~is_repeated(names, answers, bits) & (high - low <= window)
        begin, end = np.maximum(high[single] - window, 0), low[single] + 1  # windows that hold the symbol and its surroundings
        some = end > begin
        ruled_out = np.cumsum(np.bincount(begin[some], minlength=n + 1) - np.bincount(end[some], minlength=n + 1))[: n - window + 1] > 0
        text_of = hashed.text_of
        open_ = ~ruled_out & (text_of[: n - window + 1] == text_of[window - 1 :])
        at = np.flatnonzero(open_)
        own = pd.DataFrame({"slice": [slice_id], "part": [-1 - slice_id], "data": [np.packbits(open_).tobytes()]})
        return pd.concat([own, to_parts(slice_id, run_hashes(hashed.words, at, at + window), bits)])

    def cut(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        frame, texts, hashed = read(frame)
        n, covered = len(hashed.words), np.zeros(len(hashed.words), bool)
        own = answers.loc[answers["part"] < 0, "data"]
        if len(own):
            at = np.flatnonzero(np.unpackbits(np.frombuffer(own.iloc[0], np.uint8), count=n - window + 1))
            at = at[is_repeated(run_hashes(hashed.words, at, at + window), answers, bits)]
            covered = np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1))[:n] > 0
        rows = []
        for doc_id, text, a, b in zip(frame["doc_id"], texts, hashed.edges, hashed.edges[1:], strict=False):
            kept = b" ".join(compress(text.split(), ~covered[a:b])).decode("utf-8")
            rows.append((doc_id, b - a, int(covered[a:b].sum()), kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    by_slice = sliced.groupBy("slice")
    symbols = by_slice.applyInPandas(send_symbols, BLOBS).groupBy("part").applyInPandas(mark_repeated, BLOBS)
    windows = by_slice.cogroup(symbols.groupBy("slice")).applyInPandas(send_windows, BLOBS).groupBy("part").applyInPandas(mark_repeated, BLOBS)
    return by_slice.cogroup(windows.groupBy("slice")).applyInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as parts of passages of 35 words that occur elsewhere, with a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
