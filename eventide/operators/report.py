"""Printable leaderboard text per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default labels of the leaderboard text: "window end time", "item id" and
# "popularity", followed by the rule that closes every report.
END_LABEL = "窗口结束时间："
ITEM_LABEL = "商品ID = "
COUNT_LABEL = "热门度 = "
RULE = "=" * 34


def leaderboard_text(ranked: DataFrame, group_col: str = "window_end", item_col: str = "item_id",
                     count_col: str = "cnt", rank_col: str = "rnk",
                     end_label: str = END_LABEL, item_label: str = ITEM_LABEL,
                     count_label: str = COUNT_LABEL) -> DataFrame:
    """One text block per group from already ranked (top-N) rows.

    The block is: the end label and the group time as ``yyyy-MM-dd HH:mm:ss.S``
    and a newline; one line ``NO<r>: \\t<item label><item>\\t<count label><count>``
    per rank; a blank line, the rule and two newlines. The input holds at most
    N rows per group, so collecting a group's rows is bounded.
    """
    entry = F.struct(F.col(rank_col).alias("r"), F.col(item_col).alias("i"), F.col(count_col).alias("c"))
    grouped = ranked.groupBy(group_col).agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
    lines = F.transform(F.col("_rows"), lambda e: F.format_string(
        "NO%d: \t%s%d\t%s%d\n", e["r"], F.lit(item_label), e["i"], F.lit(count_label), e["c"]))
    report = F.concat(F.lit(end_label), F.date_format(F.col(group_col), "yyyy-MM-dd HH:mm:ss.S"),
                      F.lit("\n"), F.array_join(lines, ""), F.lit("\n" + RULE + "\n\n"))
    return grouped.select(group_col, report.alias("report"))
