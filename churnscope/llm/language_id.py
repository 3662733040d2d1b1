"""Label the languages of texts, word by word, with a Viterbi path over the words.

Character n-grams counted on a labelled sample score each word in each language.
The script of a word leaves only the languages that are written in it. A penalty
for each change of language then turns word scores into spans, so that mixed texts
are cut where their language changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.common import read_table, text_slices, unsigned_hash

LETTERS = regex.compile(r"\p{L}+")
# First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic and
# south-east Asian scripts, Georgian to Ethiopic, further Latin, Greek, kana and CJK, Hangul, rest.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x10A0, 0x1E00, 0x1F00, 0x3040, 0xAC00, 0xD7B0])
BUCKETS = 1 << 15
UNDETERMINED = "und"
SLICE_CHARS = 2_000_000


@dataclass
class LanguageModel:
    """Log scores of n-gram buckets and the scripts of each language, learned from ``languages``."""

    languages: list[str]
    scores: np.ndarray  # buckets x languages
    scripts: np.ndarray  # scripts x languages, bool


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams of 1 to 4 characters that end at each character, the words' starts and scripts.

    The words are laid out in one array with a space before each, which marks word beginnings.
    """
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    gap = codes == 32
    grams, joined, open_ = [], np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(4):
        shifted = np.concatenate([np.full(n, 32, np.uint64), codes[: len(codes) - n]])
        joined = (joined * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(n + 1)) ^ (joined >> np.uint64(29))
        mixed = joined * np.uint64(0xBF58476D1CE4E5B9)
        grams.append(np.where(open_, (mixed >> np.uint64(49)).astype(np.int64), -1))
        if n:
            open_ &= ~np.concatenate([np.ones(n, bool), gap[: len(gap) - n]])
    starts = np.flatnonzero(gap)[:-1]
    return np.stack(grams), starts, np.searchsorted(SCRIPT_STARTS, codes[starts + 1], "right") - 1


def choose_labelled(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Ids of at most ``docs_per_language`` documents of each language, those with the least hash of the id.

    Only about twice as many are ranked, however many there are. Texts are not read.
    """
    keyed = labelled.where("lang is not null").select("doc_id", "lang", unsigned_hash("doc_id").alias("hash"))
    sizes = F.broadcast(keyed.groupBy("lang").agg(F.count("*").alias("n_docs")))  # the model has a column for each language, too
    low = F.col("hash") / 2.0**63 <= (2 * docs_per_language + 50) / F.col("n_docs")
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    return keyed.join(sizes, "lang").where(low).withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language).select("doc_id", "lang")


def train_language_model(labelled: DataFrame, docs_per_language: int = 1000) -> LanguageModel:
    """Learn from columns doc_id, text and lang, at most ``docs_per_language`` documents of each language.

    The sample is taken by a hash of the id, so it repeats. Documents without a language
    are not in it, and null texts in it teach nothing.
    """
    chosen = F.broadcast(choose_labelled(labelled, docs_per_language).distinct())  # bounded by the sample
    sample = labelled.select("doc_id", "text", "lang").where("text is not null").join(chosen, ["doc_id", "lang"], "left_semi")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames, SLICE_CHARS):
            for lang, texts in part.groupby("lang")["text"]:
                words = LETTERS.findall(" ".join(texts).lower())
                if not words:
                    continue
                grams, _, scripts = gram_buckets(words)
                seen = np.bincount(grams[grams >= 0], minlength=BUCKETS)
                used = np.bincount(scripts, minlength=len(SCRIPT_STARTS))
                counts = np.concatenate([seen, used])
                at = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "feature": at, "n": counts[at]})

    counts = sample.mapInPandas(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[counts["feature"].astype(int), np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= 0.01 * scripts.sum(0).clip(1))


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Mean log score of each word's n-grams per language, languages of other scripts far below."""
    grams, starts, scripts = gram_buckets(words)
    total = np.zeros((grams.shape[1], len(model.languages)), np.float32)
    for row in grams:
        total += np.where(row[:, None] >= 0, model.scores[row], 0)
    scores = np.add.reduceat(total, starts)
    allowed = model.scripts[scripts]
    return np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores - 100)


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi path of every document at once; ``scores`` holds their words one document after the other."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # documents longer than t
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    switched, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t, n in enumerate(active):
        at, now = starts[:n] + t, value[:n]
        best = now.max(1, keepdims=True) - penalty
        switched[at], source[at] = now < best, now.argmax(1)
        value[:n] = np.maximum(now, best) + scores[at]
    path, state = np.zeros(len(scores), np.int16), value.argmax(1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], source[at], state[:n])
    return path


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0) -> DataFrame:
    """Per document: its main language, that language's share of the words, and the spans (language, first word, words).

    A null text or one without letters, or a model without languages, gives ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for part in text_slices(frames, SLICE_CHARS):
            known: dict[str, int] = {}
            number = known.setdefault
            texts = [[number(w, len(known)) for w in LETTERS.findall(text.lower())] if model.languages else [] for text in part["text"]]
            lengths = np.array([len(t) for t in texts])
            rows = [(UNDETERMINED, 0.0, [])] * len(texts)
            if known:
                scores = word_scores(list(known), model)
                path = best_paths(scores[np.concatenate([np.array(t, np.int64) for t in texts])], lengths, switch_penalty)
                for d, (start, n) in enumerate(zip(np.cumsum(lengths) - lengths, lengths, strict=True)):
                    if n:
                        own = path[start : start + n]
                        counts, cuts = np.bincount(own), np.flatnonzero(np.diff(own, prepend=-1))
                        spans = [(model.languages[own[a]], int(a), int(b - a)) for a, b in zip(cuts, [*cuts[1:], n], strict=True)]
                        rows[d] = (model.languages[counts.argmax()], float(counts.max() / n), spans)
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "spans"]).assign(doc_id=part["doc_id"])

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:long,words:long>>"
    return docs.select("doc_id", "text").mapInPandas(label, schema)


HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(f"not ({HELD_OUT})"))
    return label_languages(docs, model).selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents in which one language covers ``least_share`` of the words; learned from their own labels.

    If no document with letters has a label, languages cannot be told apart, and all documents with letters are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labels = label_languages(docs, model)
    rejected = labels.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_share)).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
