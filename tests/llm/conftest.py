"""Small document tables built by the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) pairs, with a column that may clash with an operator's own."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, home string")

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up documents: random words, shared passages, exact copies, repeats within a text and odd rows."""
    rng = random.Random(7)
    words = ["ab", "c", "déf", "gh", "i,", "jkl", "m", "no", "p.", "qr", "Stu", "v", "wx", "yz", " ", "été"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for _ in range(n))

    shared = [text(n) for n in (12, 13, 14, 30, 60)]
    rows = []
    for i in range(120):
        parts = [text(rng.randint(0, 40)) for _ in range(3)]
        for s in rng.sample(shared, rng.randint(0, 2)):
            parts.insert(rng.randint(0, 3), s)
        rows.append((i * 3, "".join(parts)))
    rows += [(500 + i, rows[5][1]) for i in range(20)]
    rows += [(600, None), (601, ""), (602, " \n "), (603, "a"), (604, "a b " * 400), (605, "a b " * 300), (606, rows[7][1] * 40)]
    rng.shuffle(rows)
    return rows
