"""Kernel values against all occurrences, and held-out accuracy on made-up insults."""

from __future__ import annotations

import itertools
import random

import numpy as np

from eventide.llm.toxicity import DECAY, fit_toxicity, score_toxicity, subsequence_match


def test_match_is_that_of_the_tightest_occurrence():
    rng = random.Random(2)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(200)]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    got = subsequence_match(data, ends - [len(w) for w in words], ends, b"abca")
    for word, value in zip(words, got, strict=True):
        spans = [p[-1] - p[0] - 3 for p in itertools.combinations(range(len(word)), 4) if "".join(word[i] for i in p) == "abca"]
        assert abs(value - (DECAY ** min(spans) if spans else 0)) < 1e-5


def test_held_out_insults_are_found(spark, make_docs):
    rng = random.Random(3)
    insults = ["blorgface", "snurk", "dripwit"]  # made up for the test
    syllables = ["an", "the", "or", "in", "ed", "ti", "sh", "wo", "la", "mi"]

    def text(toxic, spoil=lambda w: w):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = spoil(rng.choice(insults))
        return " ".join(words)

    rows = [(i, text(i % 2)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity(make_docs(rows), labels)
    inserted = lambda w: w[:2] + rng.choice("-.*x") + w[2:].upper()
    tests = [(i, text(i % 2, inserted if i % 4 == 1 else lambda w: w + "!")) for i in range(200)] + [(200, None), (202, ""), (None, "fine")]
    got = score_toxicity(make_docs(tests), model).collect()
    assert len(got) == len(tests) and all(0 <= r.toxicity <= 1 and r.home == "x" for r in got)
    right = sum((r.toxicity >= 0.3) == bool((r.doc_id or 0) % 2) for r in got)
    assert right >= 0.98 * len(tests)


def test_nothing_to_learn_from(spark, make_docs):
    labels = spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int")
    assert fit_toxicity(make_docs([(1, "a")]), labels) is None
    assert [r.toxicity for r in score_toxicity(make_docs([(1, "a")]), None).collect()] == [0.0]
