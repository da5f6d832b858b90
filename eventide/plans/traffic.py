"""Traffic counts over the behaviour log: hourly views, unique visitors, sessions.

Hours are tumbling one-hour windows aligned to the epoch on ``ts`` (epoch
seconds, UTC). Views are rows whose ``behavior`` is exactly ``'pv'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import decimal_slot
from eventide.functions.timeutil import epoch_time, floor_to
from eventide.operators.windows import gap_sessions
from eventide.plans.hot_items import VIEW, views
from eventide.sources.tables import read_table

# Bitmap visitor counting: the hash multiplier and the two bitmap sizes.
VISITOR_SEED = 61
LARGE_CAP = 1 << 29
SMALL_CAP = 256


def _hour(ts: F.Column) -> F.Column:
    return floor_to(ts, 3600)


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of view rows in each clock hour."""
    v = views(read_table(spark, base_dir, "behavior_log"))
    return (v.groupBy(_hour(F.col("ts")).alias("_h")).agg(F.count(F.lit(1)).alias("views"))
             .select(epoch_time(F.col("_h")).alias("window_start"), "views"))


def unique_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users among each hour's views.

    Planned as two aggregations: distinct (hour, user) pairs, shuffled on both
    columns, then a count per hour; no hour's users meet in one task.
    """
    v = views(read_table(spark, base_dir, "behavior_log"))
    pairs = v.select(_hour(F.col("ts")).alias("_h"), "user_id").distinct()
    return (pairs.groupBy("_h").agg(F.count(F.lit(1)).alias("visitors"))
                 .select(epoch_time(F.col("_h")).alias("window_start"), "visitors"))


def bitmap_visitors(v: DataFrame, seed: int = VISITOR_SEED, large: int = LARGE_CAP,
                    small: int = SMALL_CAP) -> DataFrame:
    """Occupied bitmap slots per hour at two bitmap sizes.

    A visitor (``user_id`` in plain decimal) is hashed into a slot of a bitmap
    of ``large`` bits; the count of occupied slots is the estimate. Since both
    sizes are powers of two and ``small`` divides ``large``, the small slot is
    the large slot's low bits: distinct (hour, large slot) pairs are found once
    and both counts come from them.
    """
    if large % small:
        raise ValueError("small must divide large")
    slots = v.select(_hour(F.col("ts")).alias("_h"),
                     decimal_slot(F.col("user_id"), seed, large).alias("_slot")).distinct()
    return (slots.groupBy("_h").agg(
                F.count(F.lit(1)).alias("slots_large"),
                F.count_distinct(F.col("_slot").bitwiseAND(F.lit(small - 1))).alias("slots_small"))
            .select(epoch_time(F.col("_h")).alias("window_start"), "slots_large", "slots_small"))


def unique_visitors_bitmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly unique visitors as occupied slots of hashed bitmaps of 2^29 and 256 bits."""
    return bitmap_visitors(views(read_table(spark, base_dir, "behavior_log")))


def approx_visitors(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``user_id`` per hour of ``v`` with HyperLogLog++.

    The sketch has a fixed size per hour (about 16 KB at ``rsd=0.01``) and
    merges map-side, so it scales to any number of users; its result depends
    only on the set of users, not on row order, splits or repeated rows.
    The relative standard error ``rsd`` of 1% keeps the estimate well within
    5% of the exact count.
    """
    return (v.groupBy(_hour(F.col("ts")).alias("_h"))
             .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("visitors_estimate"))
             .select(epoch_time(F.col("_h")).alias("window_start"), "visitors_estimate"))


def unique_visitors_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate hourly unique visitors among the views of the behaviour log."""
    return approx_visitors(views(read_table(spark, base_dir, "behavior_log")), rsd)


def user_sessions(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Activity sessions per user: runs of actions with at most ``gap`` seconds between them."""
    log = read_table(spark, base_dir, "behavior_log").select("user_id", "ts", "behavior")
    sessions = gap_sessions(
        log, "user_id", "ts", gap,
        partial={"events": F.count(F.lit(1)),
                 "views": F.count(F.when(F.col("behavior") == VIEW, 1))},
        merge={"events": F.sum, "views": F.sum})
    return sessions.select(
        "user_id", epoch_time(F.col("session_start")).alias("session_start"),
        epoch_time(F.col("session_last") + F.lit(gap)).alias("session_end"),
        F.col("events").cast("long").alias("events"), F.col("views").cast("long").alias("views"))


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, count(*) AS views
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, count(DISTINCT user_id) AS visitors
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

# The wrapped hash over the decimal digits of user_id, folded left to right.
UNIQUE_VISITORS_BITMAP_SQL = """
WITH v AS (SELECT ts - ts % 3600 AS h, CAST(user_id AS VARCHAR) AS s
           FROM behavior_log WHERE behavior = 'pv'),
hashed AS (SELECT h, list_reduce(list_prepend(0::UBIGINT,
                    [unicode(c)::UBIGINT FOR c IN string_split(s, '')]),
                    lambda acc, u: (acc * 61 + u) % 4294967296) AS hu FROM v)
SELECT make_timestamp(h * 1000000) AS window_start,
       count(DISTINCT hu & 536870911) AS slots_large, count(DISTINCT hu & 255) AS slots_small
FROM hashed GROUP BY h
"""

USER_SESSIONS_SQL = """
WITH t AS (SELECT user_id, ts, count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views
           FROM behavior_log GROUP BY user_id, ts),
p AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY ts) AS sid FROM p)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 1800) * 1000000) AS session_end,
       CAST(sum(events) AS BIGINT) AS events, CAST(sum(views) AS BIGINT) AS views
FROM s GROUP BY user_id, sid
"""
