"""Sliding windows and gap sessions against plain Python, over made-up rows with a busy key."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventide.operators.windows import gap_sessions, join_sessions, sliding_aggregate

ROWS = [("busy", i * 7 % 900) for i in range(400)] + [("calm", t) for t in (-61, -1, 0, 5, 5, 58, 59, 400, 2000)] + [("once", 77)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_are_counted_without_shuffling_their_copies(spark):
    rows = spark.createDataFrame(ROWS, "k string, t long")
    got = sliding_aggregate(rows, ["k"], F.col("t"), 60, 5, {"n": F.count("*"), "last": F.max("t")}, {"n": F.sum, "last": F.max}, lambda end: end)
    inside = [(end, k, t) for k, t in ROWS for end in range(t - t % 5 + 5, t - t % 5 + 65, 5)]
    counts, last = Counter((end, k) for end, k, _ in inside), {(end, k): t for end, k, t in sorted(inside)}
    assert sorted(map(tuple, got.collect())) == sorted((*w, n, last[w]) for w, n in counts.items())
    # The plan is printed from the result down: no shuffle stands above the fan-out into windows.
    assert "Exchange" not in _plan(got).split("Generate inline")[0]


def test_sessions_run_on_across_blocks_and_read_their_source_once(spark):
    rows = spark.createDataFrame(ROWS, "k string, t long")
    want = []
    for k, t in sorted(ROWS):
        if want and want[-1][0] == k and t - want[-1][2] <= 20:
            want[-1] = (k, want[-1][1], t, want[-1][3] + 1)
        else:
            want.append((k, t, t, 1))
    for width in (1, 30, None):
        got = gap_sessions(rows, "k", "t", 20, {"n": F.count("*")}, {"n": F.sum}, width)
        assert sorted(map(tuple, got.collect())) == want
        assert _plan(got).split("Initial Plan")[-1].count("Scan ExistingRDD") == 1


def test_a_long_session_joins_all_that_it_spans(spark):
    pieces = spark.createDataFrame([("a", 0, 100, 1), ("a", 10, 20, 1), ("a", 105, 110, 1), ("a", 121, 130, 1)],
                                   "k string, session_start long, session_last long, n long")
    assert sorted(map(tuple, join_sessions(pieces, "k", 10, {"n": F.sum}).collect())) == [("a", 0, 110, 3), ("a", 121, 130, 1)]
