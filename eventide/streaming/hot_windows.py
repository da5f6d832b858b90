"""Leaderboards per sliding window as a continuous job, and the views that come too late for them.

A window fires when event time, the largest ``ts`` so far, has passed its end by
``delay``. It is then ranked once. Between batches the job keeps the views per
item and five-minute slice, a twelfth of what counts per item and window would
take, and only as long as a window over the slice is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_time, seconds
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_aggregate
from eventide.plans.hot_items import VIEW, views
from eventide.session import new_run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.runner import (END_OF_TIME, BatchTable, KeyedStateTable, OrderError, closable, close_stream,
                                       persisted, run_available_now)

SLICE = 300  # windows slide by one slice
PER_WINDOW = 12  # slices in a window
_CLOCK = "last BIGINT, top BIGINT"
_COUNTS = "item_id BIGINT, slice BIGINT, cnt BIGINT"
_TOP = "window_end TIMESTAMP, item_id BIGINT, cnt BIGINT, rnk INT"
_LATE = "arrival_no BIGINT, window_end TIMESTAMP, item_id BIGINT, ts BIGINT"
_BEFORE_ALL = -(1 << 62)


def _slice(ts: F.Column) -> F.Column:
    return F.floor(ts / F.lit(SLICE))


def _standings(counts: DataFrame, first: F.Column, last: F.Column, n: int) -> DataFrame:
    """Top ``n`` items of the windows that end with slice ``first`` to ``last`` of each count."""
    ends = (counts.withColumns({"_first": first, "_last": last}).filter("_first <= _last")
                  .select("item_id", "cnt", F.explode(F.sequence("_first", "_last")).alias("end")))
    totals = ends.groupBy("end", "item_id").agg(F.sum("cnt").alias("cnt"))
    return top_n(totals, ["end"], [F.desc("cnt"), F.asc("item_id")], n).select(
        epoch_time(F.col("end") * SLICE).alias("window_end"), "item_id", "cnt", "rnk")


def _missed(log: DataFrame, found: DataFrame, arrival: str, wait: int) -> DataFrame:
    """Add ``missed``: how many of a view's windows fired, within this batch, before it arrived.

    A window fires with the first row whose ``ts`` lies in slice ``end + wait``
    or later. The first arrivals per slice make a table with one row per five
    minutes of event time, which is all that is ordered as a whole.
    """
    arrivals = log.groupBy(_slice(F.col("ts")).alias("slice")).agg(F.min(arrival).alias("at"))
    in_order = Window.orderBy("slice")
    fired_by = F.array(*[F.min("at").over(in_order.rangeBetween(k + wait, Window.unboundedFollowing))
                         for k in range(1, PER_WINDOW + 1)])
    joined = found.join(arrivals.select("slice", fired_by.alias("fired_by")), "slice")
    return joined.withColumn("missed", F.size(F.filter("fired_by", lambda at: at < F.col(arrival)))).drop("fired_by")


def hot_items_job(log: DataFrame, folder: str, n: int = 5, delay: str | int = "3 hours",
                  arrival: str | None = None) -> None:
    """Top ``n`` items per one-hour window sliding by five minutes, emitted once per window.

    A view counts in those of its windows that have not fired when it arrives.
    ``arrival`` names the column with the arrival position. Views are then late
    exactly by that order, however the batches are cut, and each (view, window)
    that came too late goes to ``<folder>/late``. Without it, a batch's rows
    count as arriving together. ``delay`` must be a multiple of five minutes.
    """
    wait, odd = divmod(seconds(delay), SLICE)
    if odd:
        raise ValueError("delay must be a multiple of five minutes")
    result, late = BatchTable(f"{folder}/result"), BatchTable(f"{folder}/late")
    clock, counts = KeyedStateTable(f"{folder}/clock", _CLOCK), KeyedStateTable(f"{folder}/counts", _COUNTS)

    def fired(top: int | None) -> int:
        """The last slice whose window has fired at event time ``top``."""
        return _BEFORE_ALL if top is None else top // SLICE - wait

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place = F.col(arrival) if arrival else F.lit(None).cast("long")
        before = clock.read(spark, batch_id)
        was = before.first()
        first = batch.agg(F.min(place)).first()[0]
        if was and None not in (was["last"], first) and first <= was["last"]:
            raise OrderError(f"{arrival} {first} does not rise past {was['last']}")
        clock.write(batch.select(place.alias("last"), F.col("ts").alias("top")).unionByName(before)
                         .agg(F.max("last").alias("last"), F.max("top").alias("top")), batch_id)
        gone = fired(was["top"] if was else None)
        now = fired(clock.read(spark, batch_id + 1).first()["top"])

        found = views(batch).withColumn("slice", _slice(F.col("ts")))
        found = _missed(batch, found, arrival, wait) if arrival else found.withColumn("missed", F.lit(0))
        found = found.withColumn("missed", F.greatest(
            F.col("missed"), F.least(F.lit(gone) - F.col("slice"), F.lit(PER_WINDOW)))).withColumn(
            "from", F.col("slice") + 1 + F.col("missed"))
        held = counts.read(spark, batch_id)
        together = found.groupBy("item_id", "slice", "from").agg(F.count(F.lit(1)).alias("cnt")).unionByName(
            held.withColumn("from", F.greatest(F.col("slice") + 1, F.lit(gone + 1))))
        last = F.col("slice") + PER_WINDOW
        result.write(_standings(together, F.col("from"), F.least(last, F.lit(now)), n), batch_id)
        counts.write(together.filter((last > now) & (F.col("from") <= last)).groupBy("item_id", "slice")
                             .agg(F.sum("cnt").alias("cnt")), batch_id)
        if arrival:
            late.write(found.filter("missed > 0").select(
                F.col(arrival).alias("arrival_no"),
                F.explode(F.sequence(F.col("slice") + 1, F.col("from") - 1)).alias("end"), "item_id", "ts").select(
                "arrival_no", epoch_time(F.col("end") * SLICE).alias("window_end"), "item_id", "ts"), batch_id)

    run_available_now(log, f"{folder}/checkpoint", each)


def open_windows(spark: SparkSession, folder: str, n: int = 5, delay: str | int = "3 hours") -> DataFrame:
    """Standings of the windows that have not fired, for when no more input will come."""
    clock, counts = KeyedStateTable(f"{folder}/clock", _CLOCK), KeyedStateTable(f"{folder}/counts", _COUNTS)
    batch_id = clock.newest_batch(spark)
    top = clock.read(spark, batch_id + 1).first()["top"]
    gone = _BEFORE_ALL if top is None else top // SLICE - seconds(delay) // SLICE
    return _standings(counts.read(spark, batch_id + 1), F.greatest(F.col("slice") + 1, F.lit(gone + 1)),
                      F.col("slice") + PER_WINDOW, n)


def top_items_job(log: DataFrame, folder: str, n: int = 5, delay: str = "3 hours") -> None:
    """Top ``n`` items per one-hour window sliding by five minutes, emitted once the watermark passes a window.

    Spark counts views per item and five minutes, and emits these counts when the
    watermark passes them. They are kept in a table while a window over them is
    open, so neither state nor shuffles ever hold a count per item and window.
    Views later than ``delay`` are dropped.
    """
    # A window may end long after its last view. So each view also opens the next slices, with no item
    # and no count, which tell when the watermark passes them. As these run ahead, the watermark waits longer.
    ahead = (PER_WINDOW - 1) * SLICE
    opened = views(log).select("item_id", "ts", F.explode(F.sequence(F.lit(0), F.lit(ahead), F.lit(SLICE))).alias("ahead"))
    own = F.col("ahead") == 0
    at = opened.select(F.when(own, F.col("item_id")).alias("item_id"), own.cast("long").alias("view"),
                       epoch_time(F.col("ts") + F.col("ahead")).alias("at")).withWatermark("at", f"{seconds(delay) + ahead} seconds")
    slices = at.groupBy(F.window("at", "5 minutes").alias("slice"), "item_id").agg(F.sum("view").alias("cnt"))
    result = BatchTable(f"{folder}/result")
    clock, counts = KeyedStateTable(f"{folder}/clock", "fired BIGINT"), KeyedStateTable(f"{folder}/counts", _COUNTS)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.select("item_id", _slice(F.unix_timestamp("slice.start")).alias("slice"), "cnt")
        before = clock.read(spark, batch_id)
        clock.write(closed.select((F.col("slice") + 1).alias("fired")).unionByName(before).agg(F.max("fired").alias("fired")), batch_id)
        was, now = (row["fired"] if row and row["fired"] is not None else _BEFORE_ALL
                    for row in (before.first(), clock.read(spark, batch_id + 1).first()))
        together = closed.where("cnt > 0").unionByName(counts.read(spark, batch_id))
        totals = sliding_aggregate(together, ["item_id"], F.col("slice"), PER_WINDOW, 1, partial={"cnt": F.sum("cnt")},
                                   merge={"cnt": F.sum}, to_time=lambda end: end, end_col="end").where(F.col("end").between(was + 1, now))
        result.write(top_n(totals, ["end"], [F.desc("cnt"), F.asc("item_id")], n).select(
            epoch_time(F.col("end") * SLICE).alias("window_end"), "item_id", "cnt", "rnk"), batch_id)
        counts.write(together.where(F.col("slice") + PER_WINDOW > now), batch_id)

    run_available_now(slices, f"{folder}/checkpoint", each)


def hot_items_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five items of every window of the behaviour log, the last windows included."""
    folder = new_run_dir(spark, "hot_items_stream")
    log = closable(stream_table(spark, base_dir, "behavior_log"), folder)
    top_items_job(log, folder)
    # A view in the far future moves the watermark past all others. Its own windows stay open.
    close_stream(log, folder, item_id=0, behavior=VIEW, ts=END_OF_TIME)
    top_items_job(log, folder)
    return BatchTable(f"{folder}/result").rows(spark, _TOP)


def hot_items_late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views of the feed that arrived after their windows fired, one row per view and window."""
    folder = new_run_dir(spark, "hot_items_late_side_output")
    hot_items_job(stream_table(spark, base_dir, "behavior_feed"), folder, delay=0, arrival="arrival_no")
    return BatchTable(f"{folder}/late").rows(spark, _LATE)


HOT_ITEMS_LATE_SIDE_OUTPUT_SQL = """
WITH f AS (SELECT *, max(ts) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM behavior_feed)
SELECT arrival_no, make_timestamp((ts // 300 + k) * 300 * 1000000) AS window_end, item_id, ts
FROM f, range(1, 13) r(k) WHERE behavior = 'pv' AND (ts // 300 + k) * 300 <= seen
"""
