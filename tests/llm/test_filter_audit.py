"""The filter audit against plain Python over small built documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa

from eventide.llm.filter_audit import audit_filters, first_spans, scan_texts
from eventide.llm.spans import Texts


def _measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def _failed(text, earlier_copy):
    n, distinct, capitals, points, symbols = _measures(text)
    return {f for f, failed in zip("ABCDE", (n < 100, 100 * distinct < 80 * n, 100 * capitals > 10 * points, symbols > 0, earlier_copy)) if failed}


def _audit(docs, labels):
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    counts = defaultdict(lambda: [0] * 6)
    rows = [(lang or "", _failed(text or "", doc > first[text or ""]), *labels.get(doc, (0, 0))) for doc, text, lang in docs]
    for part, failed, good, toxic in rows:
        for order in permutations("ABCDE"):
            alive = True
            for step, f in enumerate(order, 1):
                c = counts[part, "".join(order), step]
                removed = alive and f in failed
                c[2] += not alive and f in failed
                c[3] += failed == {f}
                c[1] += removed
                c[4] += removed and good == 1
                c[5] += removed and toxic == 1
                alive = alive and not removed
                c[0] += alive
    shapley = defaultdict(int)
    for (part, order, step), c in counts.items():
        shapley[part, order[step - 1]] += c[1]
    return {(*k, *c, shapley[k[0], k[1][k[2] - 1]]) for k, c in counts.items()}


def test_counts_of_one_pass(prose):
    texts = [t for _, t in prose if t is not None] + ["Ab CéÉ #", "\n\nA", "A ", "x" * 10_000, "\U0001f600 \U0001f600 |", "a\x00b a\x00b", ""]
    got = np.stack(scan_texts(Texts(pa.array(texts)))).T.tolist()
    assert got == [list(_measures(t)) for t in texts]
    assert [len(x) for x in scan_texts(Texts(pa.array([], pa.string())))] == [0] * 5


def test_words_that_share_a_hash_stay_apart():
    # Two words made so that their sums of coded letters agree modulo a power of two.
    word = lambda bit: "".join("ab"[(bin(i).count("1") + bit) % 2] for i in range(2048))
    data = np.frombuffer(f"{word(0)} {word(1)} {word(0)}".encode(), np.uint8)
    starts = np.array([0, 2049, 4098])
    assert first_spans(data, starts, starts + 2048, np.zeros(3, np.int64)).tolist() == [True, True, False]


def test_audit_of_all_orders(spark, prose):
    langs = ["en", "de", None]
    docs = [(i, t, langs[i % 3]) for i, t in prose]
    docs += [(1000 + i, " ".join(f"w{i}x{k}" for k in range(120)) + (" #" if i % 5 == 0 else ""), langs[i % 2]) for i in range(30)]
    docs += [(2000 + i, t, "en") for i, (_, t, _) in enumerate(docs[-12:])]
    labels = {i: (i % 2, int(i % 7 == 0)) for i, *_ in docs if i % 3 != 2}
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, fails int, digest string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in audit_filters(table, marks).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()]
    assert len(got) == len(set(got)) == 3 * 600
    assert set(got) == _audit(docs, labels)
    assert audit_filters(table.where("doc_id < 0"), marks).count() == 0


def test_rows_without_an_id_are_counted(spark):
    table = spark.createDataFrame([(None, None, None), (None, "", "en"), (4, "", "en"), (4, "", "en")], "doc_id long, text string, lang string")
    rows = audit_filters(table, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' AND step = 1").collect()
    assert {r.part: (r.kept, r.removed) for r in rows} == {"": (0, 1), "en": (1, 2)}
