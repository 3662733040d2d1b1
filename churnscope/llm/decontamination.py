"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words (A-Z lowered; letters, digits and every
character beyond ASCII belong to words) joined by single spaces. Every run of
``window`` words of a benchmark item is a pattern; an item of fewer words is one.
One scan of a document finds all patterns, and word numbers lead from the
normalised text back to places in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.common import read_table, text_slices
from churnscope.llm.hashing import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """An automaton whose values are (number of words, ids of the items that hold the pattern)."""
    owners: dict[bytes, set] = {}
    lengths: dict[bytes, int] = {}
    for item_id, text in items:
        item = words(text or "")
        for i in range(max(1, len(item) - window + 1) if item else 0):
            run = item[i : i + window]
            pattern = b" " + b" ".join(run) + b" "
            owners.setdefault(pattern, set()).update([] if item_id is None else [item_id])
            lengths[pattern] = len(run)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern.decode("latin-1"), (lengths[pattern], tuple(ids)))
    automaton.make_automaton()
    return automaton


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word runs (start, end) joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(set(runs)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, part_chars: int = 400_000) -> DataFrame:
    """Per document: its words, words inside benchmark passages, the items found and the places in the text.

    ``spans`` counts characters of the original text, end exclusive. Null and empty
    texts have no words; items without words match nothing; an item with a null id
    marks words but is not listed. A benchmark over ``part_chars`` is scanned for in
    parts, one automaton after the other: each takes about 0.6 KB a character, so
    0.25 GB in a task, or more only for a single item longer than that.
    """
    # Benchmarks are fixed test sets that people write; they do not grow with the corpus.
    items = [tuple(row) for row in benchmark.selectExpr("cast(item_id as string)", "text").distinct().toLocalIterator()]
    ends = list(accumulate(len(text or "") for _, text in items))
    parts: dict[int, list] = {}
    for item, end in zip(items, ends, strict=True):
        parts.setdefault(end // part_chars, []).append(item)
    shared = docs.sparkSession.sparkContext.broadcast(list(parts.values()))
    slice_chars = 1_000_000 if len(parts) < 2 else 10_000_000  # automata that take turns are built anew for each slice

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton_of = lru_cache(maxsize=1)(lambda k: build_automaton(shared.value[k], window))
        for part in text_slices(frames, slice_chars):
            split = [words(text) for text in part["text"]]
            runs: list[list] = [[] for _ in split]
            found: list[set] = [set() for _ in split]
            for k in range(len(shared.value)):
                if (automaton := automaton_of(k)) is None:
                    continue
                for d, tokens in enumerate(split):
                    text = (b" " + b" ".join(tokens) + b" ").decode("latin-1")
                    if hits := list(automaton.iter(text)):
                        after = np.cumsum(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)  # words begun up to each byte
                        for last, (n, ids) in hits:
                            end = int(after[last]) - 1
                            runs[d].append((end - n, end))
                            found[d].update(ids)
            rows = []
            for d, (doc_id, text) in enumerate(zip(part["doc_id"], part["text"], strict=True)):
                joined = merged(runs[d])
                places = [m.span() for m in WORD.finditer(text)] if joined else []
                rows.append((doc_id, len(split[d]), sum(b - a for a, b in joined), sorted(found[d]), [(places[a][0], places[b - 1][1]) for a, b in joined]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return docs.select("doc_id", "text").mapInPandas(scan, HITS)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages: counts, a digest of the items and the verdict (5% of the words or more)."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.selectExpr(
        "doc_id", "n_words", "n_hit", "cast(size(item_ids) as long) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256", CONTAMINATED + " as contaminated",
    )


CONTAMINATED = "(n_hit > 0 and 20 * n_hit >= n_words)"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those whose words are benchmark passages to 5% or more."""
    bad = find_contamination(docs, benchmark).where(CONTAMINATED).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")


