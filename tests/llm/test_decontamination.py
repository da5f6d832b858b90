"""Benchmark items in documents against exact containment of all pairs."""

from __future__ import annotations

import random

from eventide.llm import decontamination
from eventide.llm.decontamination import find_benchmark_items


def _shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i: i + 5]) for i in range(len(w) - 4)}


def test_items_inside_long_documents(make_docs, spark):
    rng = random.Random(6)
    text = lambda n: [f"W{rng.randrange(2000)}" for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([5, 9, 20, 40, 120, 500])))) for i in range(40)] + [(90, "too short"), (91, None), (92, ""), (None, "a b c d e f")]
    docs = []
    for i in range(150):
        parts = [text(rng.randint(0, 3000))]
        for item in rng.sample(items[:40], rng.randint(0, 2)):
            words = item[1].split()
            for _ in range(rng.choice([0, 0, 1, len(words) // 40])):
                words[rng.randrange(len(words))] = "changed"
            parts += [words, text(rng.randint(0, 50))]
        docs.append((i, "\n".join(" ".join(p) for p in parts)))
    docs += [(200, None), (201, ""), (202, items[3][1].lower()), (202, "else"), (None, items[3][1])]
    want = {}
    for i, t in docs:
        for j, x in items:
            part = len(_shingles(t) & _shingles(x)) / max(1, len(_shingles(x)))
            if part >= 0.8 and i is not None and j is not None:
                want[i, j] = round(part, 9)
    got = find_benchmark_items(make_docs(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(want) > 80 and {(r.doc_id, r.item_id): round(r.contained, 9) for r in got} == want


def test_empty_tables(make_docs, spark):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_items(make_docs([]), items).count() == 0
    assert find_benchmark_items(make_docs([(1, "a b c d e f")]), items.limit(0)).count() == 0


def test_items_are_prepared_by_several_tasks(spark, make_docs, monkeypatch, tmp_path):
    monkeypatch.setattr(decontamination, "new_run_dir", lambda *_: str(tmp_path))
    items = spark.range(40).selectExpr("id AS item_id", "concat('one two three four five ', id) AS text").repartition(4)
    found = find_benchmark_items(make_docs([(1, "One two three four five 7")]), items)
    assert [r.item_id for r in found.collect()] == [7]
    assert len(list(tmp_path.glob("sketches/part-*"))) > 1
