"""Top-N per group.

``row_number`` over a partition with a ``rnk <= n`` filter is planned by Spark
as a WindowGroupLimit: each task keeps only its local top ``n`` per group
before the shuffle, so the exchange carries at most ``n`` rows per group and
task, however many candidates a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of every group by ``order``; add a gapless rank.

    ``order`` must be a total order within a group (add a unique tie-break
    column), so that the result does not depend on how the data is split.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= n))
