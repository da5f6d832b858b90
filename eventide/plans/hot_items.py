"""Leaderboards of the most viewed items and categories in the behaviour log.

A view is a row whose ``behavior`` is exactly ``'pv'``: dirty variants such as
``'PV'`` or ``' pv'`` and nulls are not views. Event time is ``ts`` in epoch
seconds, UTC. Late and repeated rows count like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_time, floor_to
from eventide.operators.ranking import top_n
from eventide.operators.report import leaderboard_text
from eventide.operators.windows import sliding_aggregate, slice_number
from eventide.sinks.tables import materialize
from eventide.sources.tables import read_table

VIEW = "pv"


def views(log: DataFrame) -> DataFrame:
    """The page-view rows of a behaviour log."""
    return log.filter(F.col("behavior") == VIEW)


def keyed_views(log: DataFrame, key: str) -> DataFrame:
    """Key and time of the views that count towards a ``key``."""
    v = views(log).select(key, "ts")
    if key != "item_id":
        v = v.filter(F.col(key).isNotNull())
    return v


def window_counts(log: DataFrame, key: str = "item_id", size: int = 3600, slide: int = 300) -> DataFrame:
    """Views per ``key`` and epoch-aligned sliding window: window_end, key, cnt."""
    return sliding_aggregate(keyed_views(log, key), [key], F.col("ts"), size, slide,
                             partial={"cnt": F.count(F.lit(1))}, merge={"cnt": F.sum},
                             to_time=epoch_time)


def least_counts(log: DataFrame, key: str, size: int, slide: int, n: int) -> DataFrame:
    """Per sliding window, a number of views that at least ``n`` of its keys reach: window_end, least.

    Keys have at least as many views in a window as in any slice of it. So the
    ``n``-th highest count of every slice is such a number, and a window takes the
    highest of its slices. Windows whose slices all hold fewer than ``n`` keys are left out.
    """
    sliced = keyed_views(log, key).groupBy(key, slice_number(F.col("ts"), slide).alias("slice")).agg(F.count(F.lit(1)).alias("cnt"))
    alike = sliced.groupBy("slice", "cnt").agg(F.count(F.lit(1)).alias("keys"))
    reached = F.sum("keys").over(Window.partitionBy("slice").orderBy(F.desc("cnt")))
    return sliding_aggregate(alike.withColumn("reached", reached).where(F.col("reached") >= n), [],
                             F.col("slice") * F.lit(slide), size, slide,
                             partial={"least": F.max("cnt")}, merge={"least": F.max}, to_time=epoch_time)


def top_viewed(log: DataFrame, key: str = "item_id", size: int = 3600, slide: int = 300,
               n: int = 5) -> DataFrame:
    """The ``n`` most viewed ``key`` values per sliding window, ties by key ascending.

    Ranking sorts the counts. Those that ``n`` others surpass for certain are
    dropped before that, by a table of one row per window.
    """
    counts = window_counts(log, key, size, slide)
    least = F.broadcast(least_counts(log, key, size, slide, n))
    likely = counts.join(least, "window_end", "left").where("least IS NULL OR cnt >= least").drop("least")
    return top_n(likely, ["window_end"], [F.desc("cnt"), F.asc(key)], n)


def hot_items_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per one-hour window sliding by five minutes, written as a table."""
    ranked = top_viewed(read_table(spark, base_dir, "behavior_log"))
    return materialize(spark, ranked.select("window_end", "item_id", "cnt", "rnk"), "hot_items_top5")


def hot_items_daily_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per one-day window sliding by two hours."""
    ranked = top_viewed(read_table(spark, base_dir, "behavior_log"), size=86400, slide=7200)
    return ranked.select("window_end", "item_id", "cnt", "rnk")


def hot_categories_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 categories per one-hour window sliding by five minutes (null categories left out)."""
    ranked = top_viewed(read_table(spark, base_dir, "behavior_log"), key="category_id")
    return ranked.select("window_end", "category_id", "cnt", "rnk")


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable leaderboard text per one-hour window with its top 5 items."""
    return leaderboard_text(top_viewed(read_table(spark, base_dir, "behavior_log")))


def item_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of every item in every one-hour window sliding by five minutes, as a table."""
    counts = window_counts(read_table(spark, base_dir, "behavior_log"))
    return materialize(spark, counts.select("window_end", "item_id", "cnt"), "item_window_counts")


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(((ts - F.pmod(ts, F.lit(86400))) / F.lit(86400)).cast("int"))


def category_hot_items_daily(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every category on every UTC day."""
    v = views(read_table(spark, base_dir, "behavior_log")).filter(F.col("category_id").isNotNull())
    counts = v.groupBy(utc_day(F.col("ts")).alias("day"), "category_id", "item_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, ["day", "category_id"], [F.desc("cnt"), F.asc("item_id")], n)
    return ranked.select("day", "category_id", "item_id", "cnt", "rnk")


def hour_start(ts: F.Column) -> F.Column:
    return epoch_time(floor_to(ts, 3600))


# DuckDB statements that state the same results over the raw tables, used to
# check the jobs above.
_SLIDING_VIEWS_SQL = """
WITH v AS (SELECT {key} AS k, ts - (((ts % {slide}) + {slide}) % {slide}) AS slice_start
           FROM behavior_log WHERE behavior = 'pv' {extra}),
w AS (SELECT k, slice_start + {slide} * i AS end_s FROM v, range(1, {per} + 1) r(i)),
c AS (SELECT end_s, k, count(*) AS cnt FROM w GROUP BY end_s, k)
"""

HOT_ITEMS_TOP5_SQL = _SLIDING_VIEWS_SQL.format(key="item_id", slide=300, per=12, extra="") + """
SELECT make_timestamp(end_s * 1000000) AS window_end, k AS item_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, k) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 5
"""

HOT_ITEMS_DAILY_TOP5_SQL = _SLIDING_VIEWS_SQL.format(key="item_id", slide=7200, per=12, extra="") + """
SELECT make_timestamp(end_s * 1000000) AS window_end, k AS item_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, k) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 5
"""

HOT_CATEGORIES_TOP5_SQL = _SLIDING_VIEWS_SQL.format(
    key="category_id", slide=300, per=12, extra="AND category_id IS NOT NULL") + """
SELECT make_timestamp(end_s * 1000000) AS window_end, k AS category_id, cnt,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, k) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 5
"""

ITEM_WINDOW_COUNTS_SQL = _SLIDING_VIEWS_SQL.format(key="item_id", slide=300, per=12, extra="") + """
SELECT make_timestamp(end_s * 1000000) AS window_end, k AS item_id, cnt FROM c
"""

HOT_ITEMS_REPORT_SQL = _SLIDING_VIEWS_SQL.format(key="item_id", slide=300, per=12, extra="") + """,
r AS (SELECT end_s, k, cnt, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, k) AS rnk
      FROM c QUALIFY rnk <= 5)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       '窗口结束时间：' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rnk || ': ' || chr(9) || '商品ID = ' || k || chr(9) || '热门度 = ' || cnt || chr(10),
                     '' ORDER BY rnk)
       || chr(10) || repeat('=', 34) || chr(10) || chr(10) AS report
FROM r GROUP BY end_s
"""

CATEGORY_HOT_ITEMS_DAILY_SQL = """
WITH c AS (SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, category_id, item_id, count(*) AS cnt
           FROM behavior_log WHERE behavior = 'pv' AND category_id IS NOT NULL
           GROUP BY ALL)
SELECT day, category_id, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY day, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""
