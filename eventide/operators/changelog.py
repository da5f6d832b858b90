"""Changelogs (retract/add streams) of per-key running results.

A changelog publishes an updating result as rows with ``is_add``: a key's
first result is one addition; every change is a retraction of the old row
followed by an addition of the new one. Applying the changelog in order
(add on ``is_add``, remove otherwise) leaves exactly the final result.
Both builders derive every change row from the row that caused it, so the
work is spread like the input and no key is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import scan


def running_count_changelog(records: DataFrame, key: str, order: str,
                            width: int = scan.DEFAULT_WIDTH) -> DataFrame:
    """Changelog of the running row count per ``key`` in ``order``.

    The k-th row of a key gives, for k = 1, an addition with count 1
    (``change_no`` 1); for k > 1 a retraction of count k - 1 (``change_no``
    2k - 2) and an addition of count k (``change_no`` 2k - 1). ``change_no``
    numbers one key's changes; use it with the key.
    """
    pos = scan.positions(records.select(key, order), key, order, out="_k", width=width)
    k = F.col("_k")
    changes = F.when(k == 1, F.array(F.struct(F.lit(1).cast("long").alias("change_no"),
                                              F.lit(True).alias("is_add"),
                                              F.lit(1).cast("long").alias("counts")))
                     ).otherwise(F.array(
                         F.struct((2 * k - 2).cast("long").alias("change_no"), F.lit(False).alias("is_add"),
                                  (k - 1).cast("long").alias("counts")),
                         F.struct((2 * k - 1).cast("long").alias("change_no"), F.lit(True).alias("is_add"),
                                  k.cast("long").alias("counts"))))
    return (pos.select(key, F.explode(changes).alias("_c"))
               .select("_c.change_no", "_c.is_add", key, "_c.counts"))


def replacement_changelog(rows: DataFrame, key: str, order: str, now_col: str, before_col: str,
                          fields: dict[str, str]) -> DataFrame:
    """Changelog of a per-key running choice, such as the current minimum row.

    ``now_col`` holds the chosen struct including this row, ``before_col`` the
    one before it (null for the key's first row). A row whose choice differs
    from the one before causes a change: an addition alone for the first
    row, otherwise a retraction of the old choice and an addition of the new.
    ``fields`` maps output columns to fields of the struct.
    """
    now, before = F.col(now_col), F.col(before_col)
    changed = rows.filter(before.isNull() | (now != before))

    def entry(is_add: bool, s):
        return F.struct(F.lit(is_add).alias("is_add"), *[s[f].alias(o) for o, f in fields.items()])

    changes = F.when(before.isNull(), F.array(entry(True, now))).otherwise(
        F.array(entry(False, before), entry(True, now)))
    return (changed.select(order, key, F.explode(changes).alias("_c"))
                   .select(order, "_c.is_add", key, *[f"_c.{o}" for o in fields]))
