"""Corpus operators against brute force on small rows that hold odd cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from churnscope.llm import decontamination, language_id, near_duplicates, packing, repeated_passages, secret_scan
from churnscope.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, slice string, unit string"


def make_docs(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "s"), None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def invented_words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, shared passages, repeats within a text, and odd texts."""
    base, passage = invented_words(1, 120), invented_words(2, 40)
    near = [*base[:60], "other", *base[61:]]
    out = [" ".join(base), " ".join(near), " ".join(base), " ".join(base).upper(), None, "", " \n\t", "one two", "one  two", "%%%", "\U0001f600 é ß"]
    out += [" ".join(invented_words(k, 50) + passage + invented_words(k + 50, 30)) for k in range(10, 14)]
    out += [" ".join(passage + ["gap"] + passage), "same " * 90, "a b " * 40, " ".join(invented_words(5, 5000))]
    return out


def test_repeated_passages_match_brute_force(spark, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(make_docs(spark, texts), slice_rows=4).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(split):
        gone = {k for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for k in range(a, a + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone)), i
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_near_duplicates_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)  # also compare blocks of large groups
    sets = []
    for t in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    got = {r.doc_id: r for r in near_duplicates.join_near_duplicates(make_docs(spark, texts)).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert all(got[i].class_id == min([i, *x]) for i, x in links.items())
    kept = {r.doc_id for r in near_duplicates.keep_one_of_each(make_docs(spark, texts)).collect()}
    assert kept == {i for i, x in links.items() if not any(j < i for j in x)}


def test_repeated_rows_count_as_one_document(spark, texts):
    docs = make_docs(spark, [texts[0], texts[1], texts[10], None, texts[-1]])
    other = make_docs(spark, ["x"] * 4 + ["another text under the id of a long one"]).where("doc_id = 4")
    rows = docs.union(docs).union(docs)
    got = Counter(tuple(r) for r in near_duplicates.join_near_duplicates(rows).collect())
    assert got == {(0, 0, 1): 3, (1, 0, 1): 3, (2, 2, 0): 3, (3, 3, 0): 3, (4, 4, 0): 3}
    kept = near_duplicates.keep_one_of_each(rows.union(other)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3, 4, 4] and kept[0].__fields__ == docs.columns


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101), (7, 7)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_passages_match_brute_force(spark):
    items = [("q1", " ".join(invented_words(20, 30))), ("q2", "Short item"), ("q3", None), ("q4", "..."), (None, " ".join(invented_words(21, 15))), ("q1", " ".join(invented_words(20, 30)))]
    texts = [None, "", "short, ITEM!", "shorter items", " ".join(invented_words(22, 100) + invented_words(20, 30)[3:20]), " ".join(invented_words(20, 30)[:12]), "é " + items[4][1]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(make_docs(spark, texts), benchmark, part_chars=60).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].item_ids) for i in range(7)] == [(0, 0, []), (0, 0, []), (2, 2, ["q2"]), (2, 0, []), (117, 17, ["q1"]), (12, 0, []), (16, 15, [])]
    assert texts[2][got[2].spans[0].start : got[2].spans[0].end] == "short, ITEM"
    assert texts[4][got[4].spans[0].start : got[4].spans[0].end] == " ".join(items[0][1].split()[3:20])
    assert {r.doc_id for r in decontamination.drop_contaminated(make_docs(spark, texts), benchmark).collect()} == {0, 1, 3, 5}


def test_secrets_match_regular_expressions(spark):
    # Made-up credentials for the test.
    live, shared = "bc0d31ba76f17e56642e8751295a3fd50cd8e61f", "0123456789abcdef0123"
    texts = [f'x token = "{live}" y', None, "", f"é\U0001f600 Password:hunter2hunter2 {'AKIA' + 'Q' * 16} {'AKIA' + 'Q' * 3}", "token: short", 'password: "token" = "abcdefghijklmnop"'] + [f"see {shared} here"] * 6
    docs = make_docs(spark, texts, sources={i: f"s{i}" for i in range(len(texts))})
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    for i, t in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, t or "") if least[kind](m))
        assert [(s.start, s.kind_no, s.end) for s in got[i].base] == want, i
    assert len(got[0].live) == 2 and not got[7].live and got[7].n_examples == 1
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert live not in masked[0] and "[SECRET]" in masked[0] and masked[7] == texts[7] and masked[1] is None


def test_many_secrets_in_one_text_keep_their_places(spark):
    # Made-up keys for the test.
    text = "".join(f"é{'x' * (k % 7)} {k:020x}," for k in range(1000))
    found = secret_scan.find_candidates(make_docs(spark, [text, text[:24]], sources={0: "a", 1: "a"})).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in found[0].candidates] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    assert len(found[1].candidates) == 1


def test_numbers_and_symbols_are_no_letters(spark):
    labelled = make_docs(spark, ["the house is over there"] * 3, langs={0: "en", 1: "en", 2: "en"})
    model = language_id.train_language_model(labelled)
    odd = make_docs(spark, ["½ ²", "①", "Ⅷ ٣ _", "½ of the house"])
    assert [r.lang_pred for r in language_id.label_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_languages_of_mixed_and_odd_texts(spark):
    en, fr, ru = "the house is over there with that thing ", "les maisons sont dans une vallée près du château ", "дом стоит на горе над рекой "
    texts = [en * 5, fr * 5, ru * 5, None, "", "123 !!", en * 3 + fr * 6, "river", en.upper()]
    docs = make_docs(spark, texts, langs={0: "en", 1: "fr", 2: "ru", 3: "en"})
    model = language_id.train_language_model(docs)
    got = {r.doc_id: r for r in language_id.label_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 6, 8)] == ["en", "fr", "ru", "und", "und", "und", "fr", "en"]
    assert [(s.lang, s.first_word) for s in got[6].spans] == [("en", 0), ("fr", 24)]
    nothing = language_id.train_language_model(docs.where("false"))
    assert {r.lang_pred for r in language_id.label_languages(docs, nothing).collect()} == {"und"}


def test_documents_without_any_label_are_kept(spark):
    docs = make_docs(spark, ["some words", "дом", "123 !!", None, ""])
    assert {r.doc_id for r in language_id.keep_known_languages(docs).collect()} == {0, 1}


def test_language_sample_is_bounded(spark):
    docs = make_docs(spark, [None] * 3000, langs={i: "en" if i % 100 else "fr" for i in range(2990)})
    chosen = language_id.choose_labelled(docs, 40).collect()
    assert Counter(r.lang for r in chosen) == {"en": 40, "fr": 30} and len({r.doc_id for r in chosen}) == 70


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_report(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0


def test_packing_places_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    texts = [*texts, "a<|endoftext|>b", "it's  2  o'clock\n\n x ", *[f"copy {k % 3}" for k in range(40)]]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = packing.pack_documents(make_docs(spark, texts), packing.default_ranks_path(), capacity=64, rows_per_rank_group=5).collect()
    import zlib

    import numpy as np

    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.length == 64 or r.piece == 0
    assert Counter(r.doc_id for r in rows for _ in range(r.length)) == {i: len(ids) for i, ids in want.items()}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= -(-sum(filled.values()) // 64) + 1


def test_empty_tables(spark):
    empty = make_docs(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert packing.pack_documents(empty, packing.default_ranks_path()).count() == 0
    assert near_duplicates.join_near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert language_id.keep_known_languages(empty).count() == 0
