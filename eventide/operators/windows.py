"""Time windows, count windows and gap sessions over keyed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import scan
from eventide.session import ship_code_with_tasks

ship_code_with_tasks()

Merge = Callable[[Column], Column]

BLOCK_WINDOWS = 16  # window lengths in a block of time that one task takes


def slice_number(t: Column, slide: int) -> Column:
    """Number of the epoch-aligned slice of length ``slide`` that holds the whole-number time ``t``."""
    return ((t - F.pmod(t, F.lit(slide))) / F.lit(slide)).cast("long")


def sliding_aggregate(df: DataFrame, keys: Sequence[str], t: Column, size: int, slide: int,
                      partial: dict[str, Column], merge: dict[str, Merge],
                      to_time: Callable[[Column], Column],
                      start_col: str | None = None, end_col: str | None = "window_end") -> DataFrame:
    """Aggregate rows into epoch-aligned sliding windows.

    ``t`` is a whole-number time (seconds, or any unit) and ``size`` and
    ``slide`` use the same unit; ``size`` must be a multiple of ``slide``. A row
    belongs to every window ``[end - size, end)`` with ``end`` a multiple of
    ``slide`` and ``end - size <= t < end``.

    Rows are first aggregated per key and slice of length ``slide`` with
    ``partial`` (one pass, combined map-side). ``merge`` (a function of each partial
    column) then combines the slices of every window while a key's slices pass
    by in order, so that slices are shuffled and sorted, never their copies per
    window. A key's slices are cut into blocks of time, which different tasks
    take. ``to_time`` turns a whole-number time into the output column type.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    per_window = size // slide
    width = per_window * BLOCK_WINDOWS
    sliced = df.groupBy(*keys, slice_number(t, slide).alias("_slice")).agg(
        *[c.alias(n) for n, c in partial.items()])
    # A block is a range of window ends. Slices near its edge belong to two of them.
    first, last = (F.floor((F.col("_slice") + k) / F.lit(width)) for k in (1, per_window))
    blocked = sliced.withColumn("_block", F.explode(F.array_distinct(F.array(first, last))))
    in_order = Window.partitionBy(*keys, "_block").orderBy("_slice")
    # A window that ends k slices on, and before the key's next slice, holds the slices since per_window - k ago.
    ends = [F.struct((F.col("_slice") + k).alias("_end_slice"),
                     *[fn(F.col(n)).over(in_order.rangeBetween(k - per_window, 0)).alias(n) for n, fn in merge.items()])
            for k in range(1, per_window + 1)]
    until_next = F.least(F.lead("_slice").over(in_order) - F.col("_slice"), F.lit(per_window)).cast("int")
    out = (blocked.select(*keys, "_block", F.array(*ends).alias("_ends"), until_next.alias("_n"))
                  .select(*keys, "_block", F.inline(F.slice("_ends", F.lit(1), F.col("_n"))))
                  .where(F.floor(F.col("_end_slice") / F.lit(width)) == F.col("_block")))
    end = F.col("_end_slice") * F.lit(slide)
    cols = []
    if start_col:
        cols.append(to_time(end - F.lit(size)).alias(start_col))
    if end_col:
        cols.append(to_time(end).alias(end_col))
    return out.select(*cols, *keys, *merge.keys())


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window of length ``size`` holding ``t``."""
    return t - F.pmod(t, F.lit(size))


def count_windows(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str], n: int,
                  aggs: Sequence[Column], width: int = scan.DEFAULT_WIDTH,
                  window_col: str = "window_no") -> DataFrame:
    """Cut each key's rows, in order, into consecutive blocks of ``n`` rows.

    Returns one row per complete block: the keys, ``window_no`` (from 0) and
    ``aggs`` over the block's rows. An incomplete last block gives no row, as a
    count window fires only on its n-th row. A key's position is computed with
    a balanced prefix scan, so a key with very many rows is spread over many
    tasks, and the final grouping is by (key, window_no).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [keys] if isinstance(keys, str) else list(keys)
    pos = scan.positions(df, keys, order, out="_pos", width=width)
    grouped = pos.groupBy(*keys, ((F.col("_pos") - 1) / F.lit(n)).cast("long").alias(window_col))
    return (grouped.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
                   .filter(F.col("_rows") == n).drop("_rows"))


def _numbered(df: DataFrame, keys: list[str], order: str | Sequence[str], n: int, width: int,
              window_col: str) -> DataFrame:
    pos = scan.positions(df, keys, order, out="_pos", width=width)
    return pos.withColumn(window_col, ((F.col("_pos") - 1) / F.lit(n)).cast("long"))


def fold_count_windows(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str], n: int,
                       value: Column, fold: Callable[[Column, Column], Column], out: str = "folded",
                       width: int = scan.DEFAULT_WIDTH, window_col: str = "window_no") -> DataFrame:
    """Fold every complete block of ``n`` consecutive rows of a key, left to right.

    The fold starts from the block's first ``value`` and applies
    ``fold(acc, next_value)`` to each later value in order, so it need not be
    commutative or associative; it must return the type of ``value``. A block
    holds exactly ``n`` rows, so gathering one block in a group is bounded.
    Returns the keys, ``window_no`` and ``out``; incomplete last blocks give
    no row.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [keys] if isinstance(keys, str) else list(keys)
    numbered = _numbered(df, keys, order, n, width, window_col)
    items = F.sort_array(F.collect_list(F.struct(F.col("_pos"), value.alias("v"))))
    blocks = (numbered.groupBy(*keys, window_col).agg(items.alias("_items"))
                      .filter(F.size("_items") == n))
    values = F.transform("_items", lambda x: x["v"])
    folded = F.aggregate(F.slice(values, 2, n - 1), F.element_at(values, 1), fold)
    return blocks.select(*keys, window_col, folded.alias(out))


def apply_count_windows(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str], n: int,
                        fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType,
                        width: int = scan.DEFAULT_WIDTH, window_col: str = "window_no") -> DataFrame:
    """Call ``fn`` on every complete block of ``n`` consecutive rows of a key.

    ``fn`` receives one block as a pandas DataFrame (the input columns plus
    ``window_no``, rows in order) and returns rows of ``schema``; it may emit
    any number of rows. Rows are hash-partitioned by (key, block) and sorted
    within partitions, so each Arrow batch holds whole blocks one after
    another. The blocks of a batch are cut apart in Python, and only a block
    that runs past the batch end is held for the next one. Memory per task
    is one batch plus one block, and there is no round trip per block.
    Prefer ``count_windows`` with built-in aggregates where they express the
    result: they stay in the JVM.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [keys] if isinstance(keys, str) else list(keys)
    group = [*keys, window_col]
    numbered = _numbered(df, keys, order, n, width, window_col)
    arranged = numbered.repartition(*group).sortWithinPartitions(*group, "_pos")
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by block, so a block starts wherever a group column changes.
        if rows.empty:
            return
        starts = np.zeros(len(rows), dtype=bool)
        starts[0] = True
        for c in group:
            values = rows[c].to_numpy()
            starts[1:] |= values[1:] != values[:-1]
        first = np.flatnonzero(starts)
        body = rows.drop(columns="_pos")
        for a, b in zip(first, np.append(first[1:], len(rows))):
            if b - a == n:
                yield fn(body.iloc[a:b].reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            if held is not None:
                rows = pd.concat([held, rows], ignore_index=True)
            if rows.empty:
                continue
            last = rows.iloc[-1]
            same = np.logical_and.reduce([rows[c].to_numpy() == last[c] for c in group])
            held = rows[same]
            done = list(blocks(rows[~same]))
            if done:
                yield pd.concat(done, ignore_index=True)
        if held is not None:
            done = list(blocks(held))
            if done:
                yield pd.concat(done, ignore_index=True)

    return arranged.mapInPandas(run, out_schema)


def gap_sessions(df: DataFrame, keys: str | Sequence[str], t: str, gap: int,
                 partial: dict[str, Column], merge: dict[str, Merge],
                 width: int | None = None) -> DataFrame:
    """Group each key's rows into sessions: runs with at most ``gap`` between times.

    ``t`` is a whole-number time column. Rows with equal times always share a
    session, and rows exactly ``gap`` apart join. Rows are shuffled once, by key and
    block of ``width`` time units, so that a key with very many rows is spread
    over many tasks. The runs inside a block are aggregated with ``partial``,
    and ``join_sessions`` puts them together with ``merge``. Returns keys,
    ``session_start``, ``session_last`` (the last time) and the merged columns.
    Rows without a key or time are left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    width = width or max(gap * 4, 1)
    for c in (*keys, t):
        df = df.where(F.col(c).isNotNull())
    blocked = df.withColumn("_block", F.floor(F.col(t) / F.lit(width)))
    in_order = Window.partitionBy(*keys, "_block").orderBy(t)
    opens = F.coalesce(F.col(t) - F.lag(t).over(in_order) > gap, F.lit(True))
    runs = blocked.withColumn("_opens", opens.cast("long")).withColumn(
        "_run", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = runs.groupBy(*keys, "_block", "_run").agg(
        F.min(t).alias("session_start"), F.max(t).alias("session_last"), *[c.alias(n) for n, c in partial.items()])
    return join_sessions(pieces, keys, gap, merge)


def join_sessions(pieces: DataFrame, keys: str | Sequence[str], gap: int, merge: dict[str, Merge]) -> DataFrame:
    """Join a key's sessions that overlap or lie at most ``gap`` apart.

    ``pieces`` has the columns that ``gap_sessions`` returns, and so has the result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    until = F.max("session_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") - until > gap, F.lit(True))
    numbered = pieces.withColumn("_opens", opens.cast("long")).withColumn(
        "_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_last").alias("session_last"),
        *[fn(F.col(n)).alias(n) for n, fn in merge.items()]).drop("_session")
