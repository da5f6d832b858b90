"""The reports over whole tables, column by column, against plain Python."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import combinations

import pytest

from eventide.llm.near_copies import near_copy_report
from eventide.llm.passages import passage_report
from eventide.llm.substrings import substring_report
from eventide.llm.toxicity import toxicity_report
from eventide.llm.url_rules import url_report

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def tables(spark, prose, tmp_path_factory):
    """Folder with a table of documents that share passages, and labels for some."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(prose, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in prose], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _earlier(docs, width):
    """For each document, which of its items lie in a run of ``width`` that starts in an earlier document too."""
    first = {}
    for doc, items in sorted(docs.items()):
        for i in range(len(items) - width + 1):
            first.setdefault(tuple(items[i: i + width]), doc)
    return {doc: {p for i in range(len(items) - width + 1) if first[tuple(items[i: i + width])] < doc for p in range(i, i + width)}
            for doc, items in docs.items()}


def test_repeated_passages(spark, prose, tables):
    docs = {i: re.findall(WORD, t or "") for i, t in prose}
    removed = _earlier(docs, 13)
    want = {(i, len(w), len(removed[i]), sha256(" ".join(x for p, x in enumerate(w) if p not in removed[i]).encode()).hexdigest()) for i, w in docs.items()}
    rows = passage_report(spark, tables).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {tuple(r) for r in rows} == want and any(removed.values())


def test_repeated_substrings(spark, prose, tables):
    docs = {i: (t or "").encode() for i, t in prose}
    removed = _earlier(docs, 50)
    want = {(i, len(b), len(removed[i]), sum(p - 1 not in removed[i] for p in removed[i]),
             sha256(bytes(x for p, x in enumerate(b) if p not in removed[i])).hexdigest()) for i, b in docs.items()}
    rows = substring_report(spark, tables).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {tuple(r) for r in rows} == want


def test_near_copies(spark, prose, tables):
    def shingles(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    docs = {i: shingles(t) for i, t in prose}
    group = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        if docs[a] and docs[b] and 100 * len(docs[a] & docs[b]) >= 85 * len(docs[a] | docs[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    rows = near_copy_report(spark, tables).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in rows} == {(i, len(s), group[i], group[i] == i) for i, s in docs.items()}


def test_toxicity(spark, prose, tables):
    rows = toxicity_report(spark, tables).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(i, zlib.crc32(str(i).encode()) % 4 == 2) for i, _ in prose}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_url_rules(spark, tmp_path):
    want = [("https://Example.COM/en/a?q#x", "example.com", "/en/a", "example.com/en/", "block"),
            ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("http://a.www.example.com/en/b", "a.www.example.com", "/en/b", "www.example.com/en/", "allow"),
            ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
            ("http://b.example.com/en", "b.example.com", "/en", "com/", "allow"),
            ("ftp://x.net/es/1", "x.net", "/es/1", "net/es/", "block"), ("//x.net/fr/", "", "", None, "allow"), ("a://net/fr/", "net", "/fr/", "net/fr/", "block"),
            ("http://x.net/de/", "x.net", "/de/", None, "allow"), ("http://com", "com", "", None, "allow"), (None, "", "", None, "allow")]
    spark.createDataFrame([(i, r[0], "<p>") for i, r in enumerate(want)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = url_report(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()
    assert {tuple(r) for r in rows} == {(i, *r[1:]) for i, r in enumerate(want)}
