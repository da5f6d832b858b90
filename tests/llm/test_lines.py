"""Repeated lines against an edit distance between all pairs."""

from __future__ import annotations

import random

from eventide.llm.lines import remove_repeated_lines


def _within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute(rows, min_words):
    lines = [(i, n, x, x.split()) for i, t in sorted(rows) for n, x in enumerate((t or "").split("\n"))]
    out = {i: [] for i, _ in rows}
    for k, (i, _, x, w) in enumerate(lines):
        if not w or not any(v == w or min(len(v), len(w)) >= min_words and _within_one(v, w) for _, _, _, v in lines[:k]):
            out[i].append(x)
    return {i: "\n".join(x) for i, x in out.items()}


def test_lines_within_one_edit_are_removed(make_docs):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randint(3, 12))] for _ in range(40)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words))
            rng.choice([lambda: words.insert(at, rng.choice("xyz")), lambda: words.pop(at), lambda: words.__setitem__(at, rng.choice("xyz"))])()
        return rng.choice([" ", "  "]).join(words)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 5)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[3][1] + "\n"), (104, "\n" + rows[4][1]), (105, "a a a a a a a\n" * 3)]
    rng.shuffle(rows)
    got = remove_repeated_lines(make_docs(rows)).collect()
    assert {r.doc_id: r.kept for r in got} == _brute(rows, 6)
    assert all(r.n_lines == (dict(rows)[r.doc_id] or "").count("\n") + 1 for r in got)
    assert all(r.row.home == "x" for r in got)


def test_empty_table_and_missing_ids(make_docs):
    assert remove_repeated_lines(make_docs([])).count() == 0
    assert remove_repeated_lines(make_docs([(None, "a b c d e f")])).count() == 0
