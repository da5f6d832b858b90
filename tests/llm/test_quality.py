"""Measures against plain Python, and verdicts on held-out junk."""

from __future__ import annotations

import random
import re

from eventide.llm.quality import quality_verdicts


def _measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {p for i, w in enumerate(windows) if seen[w] > 1 for p in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_measures(make_docs, prose, spark):
    rows = [*prose, (700, "x # y\n\nx # y\nx # y\r\n| <b> 50%"), (701, "\n\n a\n a\n"), (None, "a b")]
    got = quality_verdicts(make_docs(rows), spark.createDataFrame([], "doc_id long")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _measures(t) for i, t in rows}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert quality_verdicts(make_docs([]), spark.createDataFrame([], "doc_id long")).count() == 0


def test_text_unlike_the_trusted_is_dropped(make_docs, spark):
    rng = random.Random(1)
    clean = lambda: " ".join(rng.choice(["the", "river", "runs", "past", "green", "hills", "and", "stone"]) for _ in range(60))
    junk = lambda: " ".join(rng.choice(["XQ$", "ZZ@!", "##K", "J%Q", "VV!!"]) for _ in range(60))
    rows = [(i, clean() if i % 4 else junk()) for i in range(200)]
    trusted = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    kept = {r.doc_id for r in quality_verdicts(make_docs(rows), trusted).where("kept").collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_good_text_of_every_language_stays(spark):
    # Made-up languages. Nearly all trusted documents are in the first, and a tenth of each language is junk.
    rng = random.Random(2)
    words = {"aa": ["the", "river", "runs", "past", "hills"], "bb": ["dæt", "løber", "åen", "forbi", "høje"], None: ["uno", "fiume", "corre", "tra", "colli"]}
    rows = []
    for i in range(600):
        lang = rng.choice(["aa"] * 8 + ["bb", None])
        junk = i % 10 == 0
        rows.append((i, " ".join(rng.choice(["XQ$", "ZZ@!", "##K"] if junk else words[lang]) for _ in range(60)), lang, junk))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i, _, lang, junk in rows if not junk and (lang == "aa" or i % 3 == 0)], "doc_id long")
    kept = {r.doc_id for r in quality_verdicts(docs, trusted).where("kept").collect()}
    assert kept == {i for i, _, _, junk in rows if not junk}
