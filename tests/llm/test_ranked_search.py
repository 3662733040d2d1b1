"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import re

import numpy as np

from churnscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_one_by_one(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    found = [(d, terms_of(text)) for d, text in docs]
    n, length = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    out = set()
    for item, text in items.items():
        scores = []
        for d, terms in found:
            score = 0
            for term in set(terms_of(text)) & set(terms):
                df, tf, m = sum(term in t for _, t in found), terms.count(term), 10 + 90 * len(terms) * n // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


def test_equals_scores_computed_one_by_one(spark):
    draw = np.random.default_rng(6)
    vocabulary = [f"{a}{b}" for a in "aäЖ7" for b in "bcdefgh"] + ["ÀB", "Zz"]
    docs = [(int(d), " ".join(draw.choice(vocabulary, draw.integers(1, 60)))) for d in draw.permutation(300)]
    docs += [(400 + k, docs[3][1]) for k in range(30)] + [(500, None), (501, ""), (502, "?! --"), (503, "ab_ac-AD " * 20_000)]
    items = {k: " ".join(draw.choice(vocabulary, 12)) for k in range(25)} | {90: None, 91: "", 92: "unseen words", 93: "ab", 94: docs[3][1]}
    given = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, item_id string").repartition(7)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(93, "ab", "x")], "item_id long, text string, doc_id string")
    want = ranked_one_by_one(docs, items, 10)
    for block_terms in (10_000, 150):
        got = ranked_search.rank_documents(given, asked, block_terms=block_terms).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert ranked_search.rank_documents(given.where("false"), asked).count() == 0
    assert ranked_search.rank_documents(given, asked.where("false")).count() == 0


def test_shared_sums_save_additions_and_change_nothing():
    draw = np.random.default_rng(8)
    items = [{b"%d" % t for t in np.minimum(draw.zipf(1.3, 40), 200)} for _ in range(60)]
    sums = ranked_search.share_sums(items)
    names = {index: term for term, index in sums.terms.items()}
    weight = draw.integers(0, 1000, (len(names), 5))
    term, document = np.indices(weight.shape).reshape(2, -1)
    scores = sums.scores(term, document, weight.ravel(), 5)
    assert all((scores[i] == sum(weight[t] for t in names if names[t] in own)).all() for i, own in enumerate(items))
    assert sum(len(made) for made, _, _ in sums.steps) + sum(map(len, sums.totals)) < 0.7 * sum(map(len, items))
