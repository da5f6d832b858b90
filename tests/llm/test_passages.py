"""Repeated passages against a search of every window."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from eventide.llm import matches
from eventide.llm.passages import _anchors, _word_hashes, remove_repeated_passages
from eventide.llm.spans import Texts


def _brute(rows, length):
    seen, words = {}, {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in rows}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            seen.setdefault(tuple(words[i][p: p + length]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - length + 1):
            if seen[tuple(w[p: p + length])] < i:
                gone.update(range(p, p + length))
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_every_repeated_window_is_removed(make_docs, prose):
    got = remove_repeated_passages(make_docs(prose)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == _brute(prose, 13)
    assert len(got) == len(prose)
    assert all(sum(x.end - x.start for x in r.repeats) == r.n_removed for r in got)


def test_repeated_ids_missing_ids_and_empty_tables(make_docs):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (2, text + " end"), (2, text + " end"), (2, "other"), (None, text)]
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(make_docs(rows)).collect())
    assert got == [(1, 20, 0, text), (1, 20, 0, text), (2, 1, 0, "other"), (2, 21, 20, "end"), (2, 21, 20, "end")]
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_anchors_are_dealt_evenly():
    sums, _, _, owner = _word_hashes(Texts(pa.array([" ".join(f"w{i}" for i in range(100_000))])))
    _, anchor = _anchors(sums, owner, 13)
    dealt = np.bincount(matches.key_bucket(np.unique(anchor), 100), minlength=100)
    assert dealt.max() < 2 * dealt.mean()
