"""The reports over a folder of tables, column by column, against plain Python on odd rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from churnscope.llm import decontamination, html_text, license_scan, repeated_passages, secret_scan, url_filter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up credentials for the test.
SECRETS = "é token = 'abcdefghijkl' AKIA" + "Q" * 16 + " and 0123456789abcdef0123 password: short"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of small tables with null, empty, repeated and overlapping texts."""
    path = str(tmp_path_factory.mktemp("tables"))
    numbers = [f"W{k}" for k in range(100)]
    texts = [None, "", " \n", " ".join(numbers), "x " + " ".join(numbers[:40]) + "  y", "same " * 80, "Ünder the MIT License. " + " ".join(numbers[60:]), SECRETS, SECRETS, "One, two; THREE"]
    docs = [(k, text, None, f"s{k % 2}", 0) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    items = [("b", " ".join(numbers[5:30]).lower()), ("a", "three"), ("c", None), ("a2", "!?"), ("d", " ".join(numbers[62:76]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "http://A.net/x", "<main><p>Grüße &amp; more</p></main>"), (2, None, None), (3, "http://k.org/fr/1?q", "<p>" + "long text " * 20)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, dict(enumerate(texts)), dict(items)


def test_contamination(spark, folder):
    path, texts, items = folder

    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]

    for r in decontamination.contamination_report(spark, path).collect():
        own, hit, found = terms(texts[r.doc_id]), set(), set()
        for item, text in items.items():
            wanted = terms(text)
            for at in range(max(1, len(wanted) - 12) if wanted else 0):
                window = wanted[at : at + 13]
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(item)
        want = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want, r.doc_id


def test_repeated_passages(spark, folder):
    path, texts, _ = folder
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", text or "") for d, text in texts.items()}
    windows: dict[tuple, int] = {}
    for own in words.values():
        for at in range(len(own) - 34):
            windows[tuple(own[at : at + 35])] = windows.get(tuple(own[at : at + 35]), 0) + 1
    for r in repeated_passages.repeated_passage_report(spark, path).collect():
        own = words[r.doc_id]
        gone = {k for at in range(len(own) - 34) if windows[tuple(own[at : at + 35])] > 1 for k in range(at, at + 35)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))), r.doc_id


def test_secrets(spark, folder):
    path, texts, _ = folder
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
    }
    for r in secret_scan.secret_report(spark, path).collect():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, group, least)) in enumerate(patterns.items()) for m in re.finditer(p, texts[r.doc_id] or "") if len(m[group]) >= least]
        listed = [text for _, _, text in sorted(spans)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3)), r.doc_id
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}


def test_pages(spark, folder):
    path, _, _ = folder
    texts = {r.page_id: (r.url, r.text, r.n_chars) for r in html_text.main_text_report(spark, path).collect()}
    assert texts == {1: ("http://A.net/x", "Grüße & more", 12), 2: (None, "", 0), 3: ("http://k.org/fr/1?q", ("long text " * 20).strip(), 199)}
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_report(spark, path).collect()}
    assert judged == {1: ("a.net", "/x", "net/", "block"), 2: ("", "", None, "allow"), 3: ("k.org", "/fr/1", "org/fr/", "allow")}


def test_licences_of_repeated_rows(spark):
    notice = "Some text.\nMore of it.\n\nReleased under the MIT License."
    rows = [(1, "First line.\nLicensed under the Apache License, version 2.0."), (1, notice), (1, notice), (2, None), (None, notice)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.families, [s.line for s in r.statements]) for r in found)
    assert got == [(0, ["MIT"], [4]), (1, ["Apache-2.0"], [2]), (1, ["MIT"], [4]), (1, ["MIT"], [4]), (2, [], [])]
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_benchmark_in_parts_gives_the_same(spark, folder):
    path, _, _ = folder
    docs, benchmark = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "benchmark"))
    whole, parts = (decontamination.find_contamination(docs, benchmark, part_chars=n).orderBy("doc_id").collect() for n in (400_000, 10))
    assert whole == parts
