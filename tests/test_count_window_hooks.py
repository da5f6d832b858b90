"""Count-window user hooks: an order-dependent fold and a pandas function per block.

The rows are built here: a key with many rows over several blocks and an
incomplete tail, gaps in the order, a key with fewer rows than a block.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.windows import apply_count_windows, fold_count_windows

ROWS = ([("a", t * 2, t % 5) for t in range(23)] + [("b", 7, 1), ("b", 9, 2)]
        + [("c", t, 9 - t) for t in range(6)])


def _blocks(n):
    by_key = {}
    for k, t, v in sorted(ROWS):
        by_key.setdefault(k, []).append(v)
    for k, values in by_key.items():
        for w in range(len(values) // n):
            yield k, w, values[w * n:(w + 1) * n]


def test_fold_is_left_to_right(spark):
    df = spark.createDataFrame(ROWS, "k string, t long, v long").repartition(4)
    n = 3
    got = fold_count_windows(df, "k", "t", n, F.col("v"), lambda acc, x: acc * 10 - x, width=4).collect()
    want = set()
    for k, w, values in _blocks(n):
        acc = values[0]
        for x in values[1:]:
            acc = acc * 10 - x
        want.add((k, w, acc))
    assert {tuple(r) for r in got} == want


def test_fold_of_single_row_blocks_is_the_value(spark):
    df = spark.createDataFrame(ROWS, "k string, t long, v long")
    got = fold_count_windows(df, "k", "t", 1, F.col("v"), lambda acc, x: acc + x).collect()
    assert {tuple(r) for r in got} == {(k, w, vals[0]) for k, w, vals in _blocks(1)}


def test_pandas_function_sees_each_complete_block_in_order(spark):
    df = spark.createDataFrame(ROWS, "k string, t long, v long").repartition(4)
    n = 4

    def spread(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [block["k"].iloc[0]], "window_no": [int(block["window_no"].iloc[0])],
                             "rows": [len(block)], "first_last": [int(block["v"].iloc[-1] - block["v"].iloc[0])]})

    got = apply_count_windows(df, "k", "t", n, spread,
                              "k string, window_no long, rows int, first_last long", width=4).collect()
    want = {(k, w, n, vals[-1] - vals[0]) for k, w, vals in _blocks(n)}
    assert {tuple(r) for r in got} == want


def test_pandas_function_gets_whole_blocks_across_arrow_batches(spark):
    df = spark.createDataFrame(ROWS, "k string, t long, v long").repartition(2)
    n = 4
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        got = apply_count_windows(
            df, "k", "t", n,
            lambda block: pd.DataFrame({"k": [block["k"].iloc[0]], "window_no": [int(block["window_no"].iloc[0])],
                                        "values": [",".join(str(v) for v in block["v"])]}),
            "k string, window_no long, values string").collect()
    finally:
        spark.conf.set(key, before)
    want = {(k, w, ",".join(str(v) for v in vals)) for k, w, vals in _blocks(n)}
    assert {tuple(r) for r in got} == want
