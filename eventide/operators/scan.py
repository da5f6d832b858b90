"""Keyed prefix scans that stay balanced when one key is huge.

A running aggregate "per key, in order" is usually written as a window
partitioned by the key. That puts every row of a key into one task, so a key
holding a third of the data makes one task do a third of the work.

Here each key's rows are cut into blocks of ``width`` consecutive values of the
first order column. The window runs per (key, block), which bounds the rows any
one task sorts. What earlier blocks contribute (the *carry*) comes from a
summary with one row per (key, block): the block's aggregate, computed as a
plain grouped aggregation that combines map-side. The summary is scanned per
key (its rows per key number at most the key's order range divided by
``width``) and joined back on (key, block). The rows are shuffled once, on
(key, block); only partial aggregates and the summary move otherwise.

All scans need an order that is unique within a key; the first order column
must be a whole number (an arrival position, an id, or epoch seconds).
Key columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
_LOCAL = "_local"
_CARRY = "_carry"

# Default number of consecutive order values per block: a block holds at most
# about a million rows of one key, while a key's summary has one row per
# million order values.
DEFAULT_WIDTH = 1 << 20

_AGGS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_CARRY_AGGS = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def with_block(df: DataFrame, order_col: str, width: int) -> DataFrame:
    """Add the block number ``floor(order_col / width)``.

    A ``_block`` column that an earlier scan kept (``keep_block=True``, same
    order column and width) is reused: the rows are then still partitioned
    by (key, block), and the next scan needs no new shuffle.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def _local_window(keys: list[str], order: list[str], start, end) -> Window:
    return (Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(start, end))


def _last_in_block(keys: list[str], order: list[str]) -> Column:
    """True on the last row of its (key, block) in order."""
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    return F.lead(F.lit(True)).over(w).isNull()


def together(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
             outs: dict[str, tuple[str, Column]], width: int = DEFAULT_WIDTH,
             keep_block: bool = False) -> DataFrame:
    """Add several scans at once, from one shuffle of the rows and one summary.

    ``outs`` maps each new column to ``(how, value)``. ``how`` is ``sum``,
    ``count``, ``min`` or ``max`` for the aggregate over the key's rows so far,
    the same with ``earlier_`` in front to leave the current row out, or
    ``previous`` for the value on the key's previous row.
    """
    keys, order = _as_list(keys), _as_list(order)
    blocked = with_block(df, order[0], width)
    in_order = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    earlier_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    # A single order column orders max_by directly, which keeps the
    # aggregation buffer fixed-width and the aggregate hash-based.
    last_by = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])
    local, partial, carry, combined = {}, {}, {}, {}
    for i, (out, (how, value)) in enumerate(outs.items()):
        mine, block_value, before = f"{_LOCAL}{i}", f"_part{i}", f"{_CARRY}{i}"
        if how == "previous":
            local[mine] = F.lag(value).over(in_order)
            local["_first"] = F.lag(F.lit(True)).over(in_order).isNull()
            partial[block_value] = F.max_by(value, last_by)
            carry[before] = F.lag(block_value).over(earlier_blocks)
            combined[out] = F.when(F.col("_first"), F.col(before)).otherwise(F.col(mine))
            continue
        kind = how.removeprefix("earlier_")
        if kind not in _AGGS:
            raise ValueError(f"unknown aggregate {how!r}")
        local[mine] = _AGGS[kind](value).over(
            in_order.rowsBetween(Window.unboundedPreceding, 0 if how == kind else -1))
        partial[block_value] = _AGGS[kind](value)
        carry[before] = _CARRY_AGGS[kind](F.col(block_value)).over(
            earlier_blocks.rowsBetween(Window.unboundedPreceding, -1))
        combined[out] = _combine(kind, F.col(before), F.col(mine))
    summary = blocked.groupBy(*keys, BLOCK).agg(*[c.alias(n) for n, c in partial.items()])
    carried = summary.select(*keys, BLOCK, *[c.alias(n) for n, c in carry.items()])
    joined = blocked.withColumns(local).join(carried, on=[*keys, BLOCK], how="inner")
    result = joined.withColumns(combined).drop(*local, *carry)
    return result if keep_block else result.drop(BLOCK)


def _combine(how: str, carry: Column, local: Column) -> Column:
    """The aggregate over earlier blocks and the rows of this one."""
    if how in ("min", "max"):
        return F.least(carry, local) if how == "min" else F.greatest(carry, local)
    total = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    return total if how == "count" else F.when(carry.isNotNull() | local.isNotNull(), total)


def running(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
            how: str, value: Column | None = None, out: str = "running",
            width: int = DEFAULT_WIDTH, exclusive_out: str | None = None,
            keep_block: bool = False) -> DataFrame:
    """Add ``out``: the ``how`` aggregate of ``value`` over the key's rows so far.

    ``how`` is ``sum``, ``count``, ``min`` or ``max``. ``min``/``max`` accept any
    orderable value, including a struct (``struct(temperature, line_no)`` gives
    the whole row with the smallest temperature, the earliest on ties). Nulls
    are skipped; ``count`` with no ``value`` counts rows (the 1-based position).
    ``exclusive_out`` names an optional second column holding the same
    aggregate over the earlier rows only (null or 0 before the first row).
    ``keep_block`` keeps the ``_block`` column for a following scan.
    """
    v = F.lit(1) if value is None else value
    outs = {out: (how, v)} | ({exclusive_out: (f"earlier_{how}", v)} if exclusive_out else {})
    return together(df, keys, order, outs, width, keep_block)


def previous(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
             value: Column, out: str = "previous", width: int = DEFAULT_WIDTH,
             keep_block: bool = False) -> DataFrame:
    """Add ``out``: ``value`` on the key's previous row in order (null for the first).

    ``keep_block`` keeps the ``_block`` column for a following scan.
    """
    return together(df, keys, order, {out: ("previous", value)}, width, keep_block)


def recent(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
           value: Column, k: int, out: str = "recent", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the non-null values among the key's last ``k`` rows up to this row, oldest first.

    Values are carried wrapped in a one-field struct, so a row with a null
    value still takes its place among the last ``k`` rows; nulls are dropped
    only from the final list, as ``collect_list`` over a ``k``-row frame does.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys, order = _as_list(keys), _as_list(order)
    d = with_block(df, order[0], width)
    d = d.withColumn(_LOCAL, F.collect_list(F.struct(value.alias("v"))).over(
        _local_window(keys, order, -(k - 1), 0)))

    def values(wrapped: Column) -> Column:
        return F.filter(F.transform(wrapped, lambda x: x["v"]), lambda x: x.isNotNull())

    if k == 1:
        return d.withColumn(out, values(F.col(_LOCAL))).drop(BLOCK, _LOCAL)
    # The block's last k-1 rows; a row needs at most k-1 rows from before its
    # block, and every earlier block holds at least one, so k-1 blocks suffice.
    d = d.withColumn("_tail", F.slice(F.col(_LOCAL), F.greatest(F.size(_LOCAL) - (k - 2), F.lit(1)), k - 1))
    summary = (d.withColumn("_is_last", _last_in_block(keys, order))
                .filter(F.col("_is_last")).select(*keys, BLOCK, "_tail"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(-(k - 1), -1)
    carried = summary.select(*keys, BLOCK, F.flatten(F.collect_list("_tail").over(earlier)).alias(_CARRY))
    joined = d.join(carried, on=[*keys, BLOCK], how="inner")
    both = F.concat(F.coalesce(F.col(_CARRY), F.array().cast(joined.schema[_LOCAL].dataType)), F.col(_LOCAL))
    last_k = F.slice(both, F.greatest(F.size(both) - (k - 1), F.lit(1)), k)
    return joined.withColumn(out, values(last_k)).drop(BLOCK, _LOCAL, _CARRY, "_tail")


def positions(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str],
              out: str = "pos", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in order."""
    return running(df, keys, order, "count", out=out, width=width)
