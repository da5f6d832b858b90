"""Shopping sessions that end with items left in the cart, reported as each session closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_time
from eventide.operators.windows import gap_sessions, join_sessions
from eventide.session import new_run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.keyed import net_changes
from eventide.streaming.runner import BatchTable, KeyedStateTable, run_available_now

GAP = 1800
REPORTS = "user_id BIGINT, start BIGINT, end BIGINT, items ARRAY<BIGINT>, is_add BOOLEAN"
_SESSIONS = "user_id BIGINT, session_start BIGINT, session_last BIGINT, cart ARRAY<BIGINT>, bought ARRAY<BIGINT>"


def _reports(sessions: DataFrame, top: int | None, gap: int) -> DataFrame:
    """What to report of ``sessions`` when event time is ``top``: those past their end with items left in the cart."""
    end = F.col("session_last") + F.lit(gap)
    return sessions.where(end < F.lit(top).cast("long")).select(
        "user_id", F.col("session_start").alias("start"), end.alias("end"),
        F.array_sort(F.array_except("cart", "bought")).alias("items")).where(F.size("items") > 0)


def abandoned_carts_job(feed: DataFrame, folder: str, gap: int = GAP) -> None:
    """Report sessions with items in the cart that weren't bought, once event time is past their end.

    A session is a run of a user's rows at most ``gap`` seconds apart; it ends ``gap`` seconds
    after its last row. A late row that extends a reported session, or joins two,
    retracts their reports. ``<folder>/changes`` gets all reports, ``is_add`` false for the
    retracted ones. Between batches the job keeps every session, as a row may be
    late by any time, and event time, the largest ``ts`` so far.
    """
    changes = BatchTable(f"{folder}/changes")
    clock, sessions = KeyedStateTable(f"{folder}/clock", "top BIGINT"), KeyedStateTable(f"{folder}/sessions", _SESSIONS)
    items = {name: F.collect_set(F.when(F.col("behavior") == kind, F.col("item_id"))) for name, kind in (("cart", "cart"), ("bought", "buy"))}
    union = {name: lambda sets: F.array_distinct(F.flatten(F.collect_list(sets))) for name in items}

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, held = clock.read(spark, batch_id), sessions.read(spark, batch_id)
        clock.write(batch.select(F.col("ts").alias("top")).unionByName(before).agg(F.max("top").alias("top")), batch_id)
        was, now = (row["top"] if row else None for row in (before.first(), clock.read(spark, batch_id + 1).first()))
        arrived = gap_sessions(batch, "user_id", "ts", gap, partial=items, merge=union)
        sessions.write(join_sessions(arrived.unionByName(held), "user_id", gap, union) if batch_id else arrived, batch_id)
        old, new = _reports(held, was, gap), _reports(sessions.read(spark, batch_id + 1), now, gap)
        both = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1)))
        changes.write(both.groupBy("user_id", "start", "end", "items").agg(F.sum("n").alias("n")).where("n != 0")
                          .select("user_id", "start", "end", "items", (F.col("n") > 0).alias("is_add")), batch_id)

    run_available_now(feed, f"{folder}/checkpoint", each)


def current_carts(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that hold after the last batch of the job in ``folder``."""
    left = net_changes(BatchTable(f"{folder}/changes").rows(spark, REPORTS))
    return left.select("user_id", epoch_time(F.col("start")).alias("session_start"), epoch_time(F.col("end")).alias("session_end"), "items")


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed sessions of the table ``behavior_feed`` with items left in the cart."""
    folder = new_run_dir(spark, "abandoned_carts")
    abandoned_carts_job(stream_table(spark, base_dir, "behavior_feed"), folder)
    return current_carts(spark, folder)


ABANDONED_CARTS_SQL = """
WITH o AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800, true) AS opens FROM behavior_feed WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM o),
s AS (SELECT user_id, session, min(ts) AS first, max(ts) + 1800 AS last FROM n GROUP BY ALL),
i AS (SELECT user_id, session, item_id FROM n GROUP BY ALL HAVING bool_or(behavior = 'cart') AND NOT coalesce(bool_or(behavior = 'buy'), false))
SELECT user_id, make_timestamp(first * 1000000) AS session_start, make_timestamp(last * 1000000) AS session_end,
       list(item_id ORDER BY item_id) AS items
FROM s JOIN i USING (user_id, session) WHERE last < (SELECT max(ts) FROM behavior_feed) GROUP BY ALL
"""
