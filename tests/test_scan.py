"""Blocked keyed scans against plain per-key windows.

Tiny block widths force every key across many blocks, so each result
depends on the values carried between blocks. Rows are built here: a hot
key holding most rows, gaps in the order, null values and NaN.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import scan

ROWS = (
    [("hot", i * 3, float(i % 7) - 2.5 if i % 11 else None) for i in range(200)]
    + [("cold", i * 10, float(-i) if i != 3 else float("nan")) for i in range(12)]
    + [("single", 5, 1.0), ("nulls", 1, None), ("nulls", 2, None), ("nulls", 40, 4.0)]
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "k string, t long, v double").repartition(3)


def _plain(rows, expr, frame=(Window.unboundedPreceding, 0)):
    w = Window.partitionBy("k").orderBy("t").rowsBetween(*frame)
    return rows.withColumn("want", expr.over(w))


def _norm(v):
    if isinstance(v, float) and v != v:
        return "nan"
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _same(got, col, want):
    left = {(r.k, r.t): _norm(r[col]) for r in got.collect()}
    right = {(r.k, r.t): _norm(r.want) for r in want.collect()}
    assert left.keys() == right.keys()
    for key, value in right.items():
        assert left[key] == value, (key, left[key], value)


@pytest.mark.parametrize("width", [1, 4, 25, 1 << 20])
@pytest.mark.parametrize("how", ["sum", "count", "min", "max"])
def test_running_matches_a_plain_window(rows, width, how):
    agg = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[how]
    got = scan.running(rows, "k", "t", how, value=F.col("v"), out="got", width=width,
                       exclusive_out="got_before")
    _same(got, "got", _plain(rows, agg("v")))
    _same(got, "got_before", _plain(rows, agg("v"), (Window.unboundedPreceding, -1)))


@pytest.mark.parametrize("width", [1, 4, 25])
def test_previous_matches_lag(rows, width):
    got = scan.previous(rows, "k", "t", F.col("v"), out="got", width=width)
    w = Window.partitionBy("k").orderBy("t")
    _same(got, "got", rows.withColumn("want", F.lag("v").over(w)))


@pytest.mark.parametrize("width", [1, 4, 25])
def test_recent_matches_a_row_frame(rows, width):
    got = scan.recent(rows, "k", "t", F.col("v"), 4, out="got", width=width)
    _same(got, "got", _plain(rows, F.collect_list("v"), (-3, 0)))


def test_positions_count_rows_in_order(rows):
    got = scan.positions(rows, "k", "t", out="got", width=2)
    _same(got, "got", rows.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy("t"))))


@pytest.mark.parametrize("width", [1, 4])
def test_chained_scans_share_blocks(rows, width):
    prev = scan.previous(rows, "k", "t", F.col("v"), out="p", width=width, keep_block=True)
    assert scan.BLOCK in prev.columns
    got = scan.running(prev, "k", "t", "min", value=F.col("v"), out="got", width=width)
    assert scan.BLOCK not in got.columns
    w = Window.partitionBy("k").orderBy("t")
    _same(got, "got", _plain(rows, F.min("v")))
    _same(got.withColumn("got", F.col("p")), "got", rows.withColumn("want", F.lag("v").over(w)))
