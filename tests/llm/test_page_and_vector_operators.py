"""Page, address, licence and vector operators, and the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import html_text, license_scan, url_filter, vector_search


def test_main_text_leaves_out_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
      <nav><ul><li><a href="/a">Home</a><li><a href='/b'>News > more</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>&nbsp;text,<br>second line.<script>var x = "</p>";</script><p>Yes.
      <div class="ad">Buy now!</div><form><input name=q> Search here</form><p>Last words.</article>
      <section id="comments"><p>Great article, thanks!</section><aside>More</aside><footer>&copy; 2020</footer></body></html>"""
    rows = [(1, "u", page, 7), (2, None, None, 7), (3, "u", "", 7), (4, "u", "just some plain text without any markup in it, as long as a sentence", 7), (5, "u", "<p <a '", 7)]
    rows.append((6, "u", "<head><title>T</title><meta name=a><body><main><div class='post-header'><h1>Heading</h1></div><p>Text of a page whose head is left open.</main>", 7))
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[1].text == "A & B\nFirst bold text, second line.\nYes.\nLast words."
    assert [got[i].text for i in (2, 3, 5)] == ["", "", ""] and got[4].text == rows[3][2]
    assert got[6].text == "Heading\nText of a page whose head is left open."


def test_articles_inside_marked_parts_are_kept():
    tree = html_text.grow_tree(*html_text.labelled_rows())
    first, second = "A long sentence of the article that goes on for a while. " * 4, "Another sentence of the same article, also of some length. " * 3
    text, want = f"<p>{first}</p><div class='ad'>Buy now!</div><p>{second}</p>", f"{first.strip()}\n{second.strip()}"
    comments = "<section class='comments'><article><p>" + "I do not agree with this at all. " * 30 + "</article></section>"
    for page in ("<form>{}</form>", "<div class='content-with-sidebar'><article>{}</article></div>", "<div class='content-with-sidebar'>{}</div>", "<header>Name<article>{}</article>",
                 "<form><main>{}</main></form>", "<div class='comments-open'><article>{}</article></div>", "<article>{}</article>"):
        assert html_text.main_text(page.format(text), tree) == want, page
        assert html_text.main_text(f"<nav><a href='/'>Home</a></nav>{page.format(text)}</header>{comments}", tree) == want, page


LONG = "This sentence belongs to the article and goes on for quite a while, as sentences do."
LAYOUTS = {
    # Each page with its main text, one block a line.
    "divs only": (
        f"<div><a href='/'>Home</a></div><div><a href='/b'>Blog</a></div><div class='content'><h1>How to bake good bread</h1><h2>What you need for it</h2><p>{LONG}</p><h2>Flour</h2><p>{LONG}"
        "<p>Enjoy it!</p></div><div><a href='/i'>Imprint</a></div><div><a href='/c'>Contact us</a></div>",
        ["How to bake good bread", "What you need for it", LONG, "Flour", LONG, "Enjoy it!"],
    ),
    "plain-text menu": (
        f"<table><tr><td>Home<td>News<td>About us<td>Shop</table><h1>News of the day</h1><p>{LONG}</p><p>{LONG}</p>", ["News of the day", LONG, LONG],
    ),
    "links inside the article": (
        f"<article><h1><a href='/1'>A headline</a></h1><p>{LONG}</p><p><a href='/s'>The whole study</a></p><p>{LONG}</p><h3>More stories</h3>"
        "<ul><li><a href='/2'>Second story of today</a><li><a href='/3'>Third story</a><li><a href='/4'>One more story</a></ul></article>",
        ["A headline", LONG, "The whole study", LONG],
    ),
    "headings above lists": (
        f"<div><h3>Topics</h3><ul><li><a href='/x'>Travel</a><li><a href='/y'>Food</a></ul></div><div><p>{LONG}</p><h3>Last words</h3><p>{LONG}</p></div>"
        "<div><h3>Archive</h3><ul><li><a href='/m'>May</a><li><a href='/j'>June</a></ul></div>",
        [LONG, "Last words", LONG],
    ),
    "marked parts": (
        f"<header>My site</header><main><h1>One</h1><p>Yes.</p><div class='ad'>Buy a new car now!</div><p>{LONG}</p></main><div class='comments'><p>{LONG}</p></div><footer>All rights reserved.</footer>",
        ["One", "Yes.", LONG],
    ),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_hand_labelled_pages(name):
    page, blocks = LAYOUTS[name]
    assert html_text.main_text(page, html_text.grow_tree(*html_text.labelled_rows())).split("\n") == blocks


def test_the_text_around_a_block_decides():
    tree = html_text.grow_tree(*html_text.labelled_rows())
    short, linked = (0, 0, 4, 0.0), (1, 0, 4, 1.0)
    assert html_text.decide(tree, (*short, 60, 0.0, 45, 0.0)) and not html_text.decide(tree, (*short, 2, 0.0, 3, 0.0))
    assert html_text.decide(tree, (*linked, 60, 0.0, 45, 0.0)) and not html_text.decide(tree, (*linked, 60, 0.0, 4, 1.0))


def test_rules_come_before_learned_templates(spark):
    urls = {
        1: ("https://A.example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("http://b.net/de", "b.net", "/de", "net/", "block"),
        3: ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"), 4: ("x://example.com/de/1#f", "example.com", "/de/1", "example.com/de/", "block"),
        5: (None, "", "", None, "allow"), 6: ("no scheme/de/", "", "", None, "allow"), 7: ("http://k.net", "k.net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_clean_pages_pass_on_hosts_of_any_size(spark):
    for sections in (1, 51):
        urls = [f"http://example.com/de/{k}" for k in range(10)] + [f"http://example.com/s{'x' * k}/1" for k in range(min(sections, 20))]
        urls += [f"http://example.com/t{'y' * (k % 20)}{'z' * (k // 20)}/1" for k in range(sections)] + ["http://example.com/2024/17", "http://example.com/de"]
        judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
        assert len(judged) == len(urls) and all((r.verdict == "block") == (r.page_id < 10) for r in judged)


def test_blocked_templates_decide_for_pages_without_a_rule(spark):
    rules = (("shop.test", "/promo/1", "block"), ("shop.test", "/promo/2", "block"), ("shop.test", "/blog/", "allow"))
    urls = [f"http://shop.test/promo/{k}" for k in range(1, 30)] + [f"http://shop.test/{part}/{k}/x" for part in ("help", "blog", "jobs") for k in range(30)]
    urls += [f"http://shop.test/{'deep/' * 30}{'y' * 40}/{k}" for k in range(12)] + ["http://shop.test", "http://other.test/promo/3"]
    judged = {u: r for u, r in zip(urls, url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect(), strict=True)}
    unruled = {u.removeprefix("http://shop.test/promo/") for u, r in judged.items() if r.rule is None and r.verdict == "block"}
    assert unruled == {"3", "4", "5", "6", "7", "8", "9"} and judged["http://shop.test/promo/3"].template == "promo/*"
    assert judged["http://other.test/promo/3"].template is None


def tree_by_hand(paths: list[tuple[tuple, bool]], template: tuple, many: int, least: int) -> dict[tuple, tuple]:
    """The template, blocked and all pages of each path, found by walking down one branch after the other."""
    depth, bad = len(template), sum(b for _, b in paths)
    if bad in (0, len(paths)) or template[-1:] == ("",):
        return {path: (template, bad, len(paths)) for path, _ in paths}
    steps: dict[str, list] = {}
    for path, blocked in paths:
        steps.setdefault(path[depth] if depth < len(path) else "", []).append((path, blocked))
    groups: dict[str, list] = {}
    for step, own in steps.items():
        n, b, rest, rate = len(own), sum(x for _, x in own), len(paths) - len(own), bad / len(paths)
        apart = rest > 0 and n >= least and (b / n - (bad - b) / rest) ** 2 > 6.63 * rate * (1 - rate) * (1 / n + 1 / rest)
        groups.setdefault(step if len(steps.keys() - {""}) < many or not step or apart else "*", []).extend(own)
    return {path: found for step, own in groups.items() for path, found in tree_by_hand(own, (*template, step), many, least).items()}


def test_templates_match_a_tree_built_by_hand(spark):
    draw = np.random.default_rng(12)
    hosts = {}
    for host in ("a", "b", "c"):
        paths = [tuple(str(min(draw.zipf(1.5), 12)) for _ in range(draw.integers(0, 5))) for _ in range(300)]
        hosts[host] = [(path, bool(draw.random() < (0.9 if path[:1] == ("2",) else 0.3 if path[1:2] == ("1",) else 0.02))) for path in paths]
    rows = [(host, list(path), 1, int(blocked)) for host, paths in hosts.items() for path, blocked in paths]
    given = spark.createDataFrame(rows, "host string, segments array<string>, pages long, bad long")
    given = given.groupBy("host", "segments").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    learned = url_filter.learn_templates(given, 6, 5).collect()
    got = {(r.host, tuple(r.segments)): (tuple(r.template), r.bad, r.pages) for r in learned}
    assert got == {(host, path): found for host, paths in hosts.items() for path, found in tree_by_hand(paths, (), 6, 5).items()}
    assert any("*" in template for template, _, _ in got.values())


def test_licences_and_look_alikes(spark):
    texts = [None, "", "Text.\nReleased under the MIT License.\nMore", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.", "He lost his driving licence in the snow.", "no term",
             "This work is licensed under the GNU General Public License, version 2.\nLicensed under CC BY-NC 3.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    got = {r.doc_id: r.families for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["Apache-2.0"], 4: ["unknown"], 5: [], 6: ["CC", "GPL"]}


def test_licence_texts_and_wrapped_notices(spark):
    mit = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    texts = {
        mit: ["MIT"], bsd: ["BSD"], "The MIT License (MIT)": ["MIT"], "BSD 3-Clause License": ["BSD"], "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL"],
        "Apache License": ["Apache-2.0"], "# Licensed under the GNU Lesser\n# General Public License, version 2.1.": ["LGPL"], "MIT License\nApache License 2.0\nBSD 3-Clause License": ["Apache-2.0", "BSD", "MIT"],
        "Her driving licence\nis new.\n\nReleased under the\nMIT License.": ["MIT", "unknown"], "Use of the forms is permitted in source files.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i].families for i in range(len(texts))] == list(texts.values())
    assert [s.line for s in got[0].statements] == [1, 3] and [s.line for s in got[8].statements] == [1, 4]


def test_neighbours_match_brute_force(spark):
    made = np.random.default_rng(1).normal(size=(400, 20))
    made[50:90] = made[50]  # ties go to the smaller id
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(made)]
    odd = [(400, None, "x"), (401, [0.0] * 20, "x"), (402, [float("nan")] * 20, "x"), (403, [None] * 20, "x"), (404, [], "x"), (405, [float("inf")] + [1.0] * 19, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, cluster string")
    got = {}
    for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 25 = 0"), block_rows=15).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    found = 0
    for q in range(0, 400, 25):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        want = np.lexsort((np.arange(400), -score))[:5]
        found += len({v for v, _ in got[q]} & set(want.tolist()))
        assert all(abs(s - score[v]) < 1e-8 for v, s in got[q])
    assert got.keys() == set(range(0, 400, 25)) and found >= 0.95 * 80
    assert vector_search.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_neighbours_of_odd_lengths_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.1]), (5, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id in (0, 3, 5)")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {0: [1, 2, 2], 3: [4]}


def test_pipeline_runs_to_packed_sequences(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.7 * documents < pieces.select("doc_id").distinct().count() < documents
