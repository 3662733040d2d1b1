"""Rank all documents for many items at once, adding up only once what the items share.

Terms that the same items ask for form one part of a score. Pairs of parts that several items
share are then joined to larger parts, again and again. The items become a graph of sums: each
shared part is computed once per document and added wherever it is needed. All scores are whole
numbers, so the order of adding changes nothing.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, read_table, text_slices
from churnscope.llm.hashing import words

BLOCK_TERMS = 200_000  # distinct terms per item, summed over the items searched in one pass
WIDEST = 64  # parts of one item that are looked at in pairs at a time; it bounds the search for shared sums
DOCUMENTS_AT_ONCE = 512
LENGTH_SHARE = 90  # how much of a document's length counts against it, of 100


@dataclass(frozen=True)
class SharedSums:
    """How to add up the scores of many items.

    ``part_of`` gives for each term the row of a table of sums that it counts towards. Each of
    ``steps`` has rows to write and the two earlier rows that each of them adds; ``totals`` has
    the rows that make up each item.
    """

    terms: dict[bytes, int]
    part_of: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    totals: list[np.ndarray]
    rows: int

    def scores(self, term: np.ndarray, document: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
        """The score of each item (rows) for each document (columns), from the weights of terms in documents."""
        sums = np.zeros((self.rows, documents), np.int64)
        np.add.at(sums, (self.part_of[term], document), weight)
        for made, left, right in self.steps:
            sums[made] = sums[left] + sums[right]
        return np.stack([sums[parts].sum(0) for parts in self.totals])


def shared_pairs(parts: Sequence[set[int]], rows: int) -> list[tuple[int, int]]:
    """Pairs of parts that two or more items hold, the most common first; no part is in two of them."""
    held = Counter(part for own in parts for part in own)
    codes = []
    for own in parts:
        common = np.sort(np.array(sorted((p for p in own if held[p] > 1), key=lambda p: (-held[p], p))[:WIDEST], np.int64))
        left, right = np.triu_indices(len(common), 1)
        codes.append(common[left] * rows + common[right])
    pairs, counts = np.unique(np.concatenate(codes), return_counts=True)
    chosen, taken = [], set()
    for code in pairs[np.lexsort((pairs, -counts))][: (counts > 1).sum()].tolist():
        pair = divmod(code, rows)
        if taken.isdisjoint(pair):
            taken.update(pair)
            chosen.append(pair)
    return chosen


def share_sums(items: Sequence[set[bytes]]) -> SharedSums:
    """Find what the term sets of ``items`` share and plan every sum once."""
    asking = defaultdict(list)
    for number, terms in enumerate(items):
        for term in terms:
            asking[term].append(number)
    terms, groups = {term: k for k, term in enumerate(sorted(asking))}, {}
    part_of = np.array([groups.setdefault(tuple(asking[term]), len(groups)) for term in terms], np.int64)
    parts: list[set[int]] = [set() for _ in items]
    for holders, part in groups.items():
        for number in holders:
            parts[number].add(part)
    steps, rows = [], len(groups)
    while chosen := shared_pairs(parts, rows):
        made = np.arange(rows, rows + len(chosen))
        steps.append((made, *np.array(chosen).T))
        joined = dict(zip(chosen, made.tolist(), strict=True))
        partner = {left: (left, right) for left, right in chosen}
        for own in parts:
            for pair in [partner[p] for p in own if p in partner and partner[p][1] in own]:
                own.difference_update(pair)
                own.add(joined[pair])
        rows += len(chosen)
    return SharedSums(terms, part_of, steps, [np.array(sorted(own), np.int64) for own in parts], rows)


@dataclass(frozen=True)
class Collection:
    """What weights need to know about all documents: those with terms, their terms, and documents per term."""

    documents: int
    length: int
    holding: list[int]

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding], np.int64)

    def damping(self, length: int) -> int:
        """Grows with the length of a document; 100 for one of average length."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // max(self.length, 1)


def count_collection(docs: DataFrame, terms: dict[bytes, int]) -> Collection:
    """Count documents, their terms, and the documents that hold each of ``terms``, over whole texts."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = known.value
        totals = np.zeros(len(vocabulary) + 2, np.int64)  # the last two: documents and their length
        for part in text_slices(frames):
            for text in part["text"]:
                found = words(text)
                totals[-2:] += (len(found) > 0, len(found))
                totals[[vocabulary[t] for t in vocabulary.keys() & set(found)]] += 1
        filled = np.flatnonzero(totals)
        yield pd.DataFrame({"term": filled, "n": totals[filled]})

    sums = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = dict((r.term, r.n) for r in sums)
    known.destroy()
    *holding, documents, length = (totals.get(k, 0) for k in range(len(terms) + 2))
    return Collection(documents, length, holding)


def best_of(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest scores of each item, equal ones by document."""
    hits = hits.sort_values(["item", "score", "doc_id"], ascending=[True, False, True], ignore_index=True)
    return hits[hits.groupby("item").cumcount() < k]


def search_block(docs: DataFrame, items: Sequence[set[bytes]], k: int) -> DataFrame:
    """(item, doc_id, score): the k best documents of each item, numbered from 0, among those of each partition."""
    sums = share_sums(items)
    collection = count_collection(docs, sums.terms)
    shared = docs.sparkSession.sparkContext.broadcast((sums, collection, collection.weights()))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, collection, weights = shared.value
        least = np.ones(len(sums.totals), np.int64)  # lower scores can't be among the best any more
        best = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype=np.int64)
        for part in text_slices(frames):
            for start in range(0, len(part), DOCUMENTS_AT_ONCE):
                rows = part.iloc[start : start + DOCUMENTS_AT_ONCE]
                found = []
                for document, text in enumerate(rows["text"]):
                    counts = Counter(words(text))
                    damping = 8 * collection.damping(counts.total())
                    for term in sums.terms.keys() & counts.keys():
                        found.append((sums.terms[term], document, 1_000_000_000 * counts[term] // (1000 * counts[term] + damping)))
                if not found:
                    continue
                term, document, share = np.array(found, np.int64).T
                scores = sums.scores(term, document, weights[term] * share, len(rows))
                item, at = np.nonzero(scores >= least[:, None])
                best = best_of(pd.concat([best, pd.DataFrame({"item": item, "doc_id": rows["doc_id"].to_numpy()[at], "score": scores[item, at]})]), k)
                full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @k")
                least[full.index] = full["min"]
        yield best

    return docs.select("doc_id", "text").mapInPandas(search, "item int, doc_id long, score long")


def blocks_of_items(items: DataFrame, most_terms: int) -> Iterator[dict[int | str | None, set[bytes]]]:
    """The terms of each item, in blocks of about ``most_terms`` terms; the driver holds one block at a time."""
    block, size = {}, 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if size >= most_terms and row.item_id not in block:
            yield block
            block, size = {}, 0
        terms = block.setdefault(row.item_id, set())
        size -= len(terms)
        terms.update(words(row.text or ""))
        size += len(terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest score for each item, equal scores by doc_id.

    Terms are runs of letters, digits and characters beyond ASCII, A to Z lower-cased. A term
    counts more the fewer documents hold it and the more often one holds it, less in long
    documents. Texts that share an item_id are one item; rows that share a doc_id are documents
    of their own; those without a doc_id take no part. An item is only given documents with a
    score above 0, so one without terms gets none. Each block of items reads the documents twice,
    once to count terms and once to search, and every partition hands on its k best.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = docs.sparkSession.createDataFrame([], schema)
    in_item = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in blocks_of_items(items, block_terms):
        hits = search_block(docs, list(block.values()), k).withColumn("rank", F.row_number().over(in_item)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(list(enumerate(block)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.unionByName(checkpointed(hits.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    return ranked


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
