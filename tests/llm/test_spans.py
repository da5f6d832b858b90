"""Arithmetic on whole columns of texts."""

from __future__ import annotations

import numpy as np

from eventide.llm.spans import distinct


def test_distinct_entries_are_sorted_by_text_and_key():
    rng = np.random.default_rng(3)
    for n, texts in ((0, 1), (1, 1), (500, 7), (500, 400)):
        owner, keys = rng.integers(0, texts, n), rng.integers(0, 40, n).astype(np.uint64) << np.uint64(58)
        given = owner.copy(), keys.copy()
        got = distinct(owner, keys)
        assert list(zip(*(x.tolist() for x in got), strict=True)) == sorted(set(zip(owner.tolist(), keys.tolist(), strict=True)))
        assert (owner == given[0]).all() and (keys == given[1]).all()
