"""The most viewed keys per window against plain Python, over a made-up log with odd rows and ties."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import hot_items


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(rng.choice([1, 1, 1, 2, 2, 3, None, *range(4, 60)]), rng.choice([None, None, None, *range(9)]), rng.choice(["pv", "pv", "pv", "PV", None]),
             rng.choice([None, *range(-900, 9000, 7)])) for _ in range(3000)]
    return made + made[:50] + [(70, 1, "pv", 50000), (71, None, "pv", 50000), (70, 1, "pv", 50400)]


@pytest.mark.parametrize("key", ["item_id", "category_id"])
def test_hopeless_counts_are_dropped_and_the_top_is_whole(spark, rows, key):
    log = spark.createDataFrame(rows, "item_id long, category_id int, behavior string, ts long")
    counts, pieces = Counter(), Counter()
    for item, category, behavior, ts in rows:
        k = item if key == "item_id" else category
        if behavior == "pv" and ts is not None and (k is not None or key == "item_id"):
            start = ts - ts % 300
            pieces[start, k] += 1
            counts.update((end, k) for end in range(start + 300, start + 3900, 300))

    def best(counted, at, n):
        return sorted(((-c, k is not None, k or 0, k) for (t, k), c in counted.items() if t == at))[:n]

    ends = {end for end, _ in counts}
    top = hot_items.top_viewed(log, key, n=3).select(F.unix_seconds("window_end"), key, "cnt", "rnk")
    assert sorted(top.collect(), key=lambda r: (r[0], r[3])) == [
        (end, k, -c, r) for end in sorted(ends) for r, (c, _, _, k) in enumerate(best(counts, end, 3), 1)]

    third = {at: -found[2][0] for at in {at for at, _ in pieces} if len(found := best(pieces, at, 3)) == 3}
    want = {end: max(inside) for end in ends if (inside := [third[at] for at in range(end - 3600, end, 300) if at in third])}
    least = hot_items.least_counts(log, key, 3600, 300, 3).select(F.unix_seconds("window_end"), "least")
    assert dict(map(tuple, least.collect())) == want
    assert max(want.values()) > 1
