"""Near-copy groups against the similarity of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from eventide.llm import near_copies


def _brute(rows):
    sets = []
    for i, t in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^ \t-\r]+", t or "")]
        sets.append((i, {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(s), root(i), root(i) == i) for i, s in sets}


def _edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_are_complete(make_docs, monkeypatch):
    rng = random.Random(4)
    rows, i = [], 0
    for _ in range(30):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(30, 300))]
        for _ in range(rng.randint(1, 9)):
            rows.append((i := i + 1, _edited(rng, words, rng.randint(0, len(words) // 40 + 1))))
    rows += [(1000 + k, rows[3][1].upper()) for k in range(30)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one Two"), (2004, "one two"), (2005, "one two three"), (2006, "a " * 500), (2007, "a " * 90)]
    rng.shuffle(rows)
    want = _brute(rows)
    assert sum(1 for _, group, kept in want.values() if not kept) > 60
    for together in (2000, 3):  # the second cuts every longer list into parts
        monkeypatch.setattr(near_copies, "TOGETHER", together)
        got = near_copies.find_near_copies(make_docs(rows)).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_short_texts_that_differ_by_an_end_word(make_docs):
    rng, rows = random.Random(6), []
    for i in range(0, 1200, 2):
        words = [f"w{rng.randrange(10**9)}" for _ in range(rng.randint(11, 13))]
        rows += [(i, " ".join(words)), (i + 1, " ".join(rng.choice([words[1:], words[:-1]])))]
    got = near_copies.find_near_copies(make_docs(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_repeated_ids_missing_ids_and_empty_tables(make_docs):
    rows = [(5, "a b c d e f"), (5, "other words"), (7, "A b c d e f"), (3, "Other words"), (None, "a b c d e f")]
    got = sorted(tuple(r) for r in near_copies.find_near_copies(make_docs(rows)).collect())
    assert got == [(3, 1, 3, True), (5, 1, 3, False), (5, 2, 5, True), (7, 2, 5, False)]
    assert near_copies.find_near_copies(make_docs([])).count() == 0


def test_sets_of_one_group_are_not_compared_again():
    sets, group = np.tile(np.arange(9, dtype=np.uint64), 50), np.arange(50)
    compared = []
    for i, shared in near_copies._overlaps(sets, np.arange(0, 451, 9), group):
        compared.append(i)
        assert (shared == 9).all()
        group[:] = group[i]  # all are linked with the first
    assert compared == [0]


def test_sets_that_are_too_large_are_not_compared():
    size = np.array([10, 11, 12, 20, 23, 24])
    until = near_copies._too_large(size, 85)
    assert until.tolist() == [2, 3, 3, 5, 6, 6]
    bounds = np.append(0, np.cumsum(size))
    sets = np.concatenate([np.arange(n, dtype=np.uint64) for n in size])
    got = {i: shared.tolist() for i, shared in near_copies._overlaps(sets, bounds, until=until)}
    assert got == {0: [10], 1: [11], 3: [20], 4: [23]}


def test_lists_of_the_same_documents_are_compared_once(spark):
    lists = {-5: [1, 2], 7: [1, 2], 9: [1, 2], 3: [1, 2, 4], -8: [2, 4], -3: [2, 4], 6: [4], 11: [1, 4]}
    listed = spark.createDataFrame([(c, k) for k, v in lists.items() for c in v], "content long, list long")
    assert {tuple(r) for r in near_copies._lists_to_compare(listed).collect()} == {(7, 1), (3, 1), (-8, 1), (11, 1)}
