"""Repeated byte strings against a search of every position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventide.llm import matches
from eventide.llm.spans import Texts
from eventide.llm.substrings import _anchors, nearest_smaller, remove_repeated_substrings


def _brute(rows, length):
    seen, texts = {}, {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            seen.setdefault(texts[i][p: p + length], i)
    out = {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if seen[t[p: p + length]] < i:
                gone[p: p + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone, strict=False) if not g))
    return out


def test_every_repeated_string_is_removed(make_docs, prose):
    got = remove_repeated_substrings(make_docs(prose)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.repeats), bytes(r.kept)) for r in got} == _brute(prose, 50)
    assert len(got) == len(prose)


def test_repeated_ids_missing_ids_and_empty_tables(make_docs):
    text = "".join(f"w{i} " for i in range(20))
    rows = [(1, text), (1, text), (2, text + "end"), (2, "other"), (None, text)]
    got = sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in remove_repeated_substrings(make_docs(rows)).collect())
    assert got == [(1, 0, text.encode()), (1, 0, text.encode()), (2, 0, b"other"), (2, len(text), b"end")]
    assert remove_repeated_substrings(make_docs([])).count() == 0


def test_nearest_smaller_value():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 300):
        values = rng.integers(0, 12, n)
        want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
        assert nearest_smaller(values).tolist() == want


def test_more_text_is_dealt_to_more_buckets(make_docs, prose, monkeypatch):
    docs, size = make_docs(prose), sum(len((t or "").encode()) for _, t in prose)
    monkeypatch.setattr(matches, "BUCKET_TEXT", size // 200)
    assert matches.bucket_count(docs) >= 200
    got = remove_repeated_substrings(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == {i: kept for i, (*_, kept) in _brute(prose, 50).items()}


def test_anchors_are_dealt_evenly():
    letters = np.random.default_rng(5).integers(97, 123, 200_000, dtype=np.uint8)
    *_, anchor = _anchors(Texts(pa.array([letters.tobytes()])), 50)
    dealt = np.bincount(matches.key_bucket(np.unique(anchor), 100), minlength=100)
    assert dealt.max() < 2 * dealt.mean()
