"""Hourly health of the sensor topic, published by the clock rather than by the next message."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_time
from eventide.plans.sensors import MESSAGES_SQL
from eventide.session import new_run_dir
from eventide.sources import sensor
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchTable, KeyedStateTable, persisted, run_available_now

HOUR = 3600
HEALTH = "window_start TIMESTAMP, messages BIGINT, rejected BIGINT, misdated BIGINT, wait_ms BIGINT"
_COUNTS = "outcome STRING, delay BIGINT, n BIGINT"
_LEAST_TS = -9_000_000_000_000_000  # earlier times have no delay in milliseconds


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Hour, outcome (rejected, misdated or on time) and delay in milliseconds of every message."""
    decoded = sensor.decode_messages(messages)
    ms, ts = F.unix_millis("timestamp"), F.col("ts")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(ts > F.floor(ms / F.lit(1000)), "misdated").otherwise("on time")
    delay = F.when(outcome == "on time", ms - F.greatest(ts, F.lit(_LEAST_TS)) * 1000)
    return decoded.select((F.floor(ms / F.lit(1000 * HOUR)) * HOUR).alias("hour"), outcome.alias("outcome"), delay.alias("delay"))


def hourly_health(counts: DataFrame, share: int = 99) -> DataFrame:
    """Summarise counts per hour, outcome and delay; ``wait_ms`` covers ``share`` percent of an hour's delays."""
    merged = counts.groupBy("hour", "outcome", "delay").agg(F.sum("n").alias("n"))
    by_delay = Window.partitionBy("hour", "outcome").orderBy("delay")
    reached = F.sum("n").over(by_delay) * 100 >= share * F.sum("n").over(Window.partitionBy("hour", "outcome"))
    of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("n"))), F.lit(0))
    return (merged.withColumn("wait", F.when((F.col("outcome") == "on time") & reached, F.col("delay")))
            .groupBy("hour").agg(F.sum("n").alias("messages"), of("rejected").alias("rejected"), of("misdated").alias("misdated"), F.min("wait").alias("wait_ms"))
            .select(epoch_time(F.col("hour")).alias("window_start"), "messages", "rejected", "misdated", "wait_ms"))


def feed_health_job(messages: DataFrame, folder: str, clock: Callable[[], float] = time.time, heartbeat: DataFrame | None = None) -> None:
    """Publish every hour's health once ``clock`` (epoch seconds) has passed its end, and again if it changes.

    A batch adds its counts per hour and delay to ``<folder>/counts``, a folder per hour.
    Hours that are over are summed up from there into ``<folder>/published``; the others
    wait. Without messages no batch would run, so ``heartbeat``, any stream whose rows
    keep coming (Spark's ``rate`` source, for one), makes hours appear on time.
    """
    outcomes = message_outcomes(messages)
    if heartbeat is not None:
        outcomes = outcomes.unionByName(heartbeat.select(*(F.lit(None).cast(t).alias(c) for c, t in outcomes.dtypes)))
    published = BatchTable(f"{folder}/published")
    waiting = KeyedStateTable(f"{folder}/waiting", "hour BIGINT")

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.where("hour IS NOT NULL").groupBy("hour", "outcome", "delay").agg(F.count("*").alias("n"))
        # Only this batch's folders are replaced, so a repeated batch counts once.
        (counts.withColumn("batch_id", F.lit(batch_id)).repartition("hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(f"{folder}/counts"))
        changed = batch.where("hour IS NOT NULL").select("hour").unionByName(waiting.read(spark, batch_id)).distinct()
        over = F.col("hour") + HOUR <= F.lit(clock())
        hours = [r["hour"] for r in changed.where(over).collect()]  # as many as the time covered has hours
        waiting.write(changed.where(~over), batch_id)
        if hours:
            stored = (spark.read.schema(f"{_COUNTS}, hour BIGINT, batch_id BIGINT").option("basePath", f"{folder}/counts")
                      .parquet(*(f"{folder}/counts/hour={h}" for h in hours)))
            published.write(hourly_health(stored), batch_id)
        else:
            published.write(spark.createDataFrame([], HEALTH), batch_id)

    run_available_now(outcomes, f"{folder}/checkpoint", each)


def current_health(spark: SparkSession, folder: str) -> DataFrame:
    """Every published hour as it was published last."""
    return BatchTable(f"{folder}/published").latest(spark, ["window_start"], HEALTH)


def sensor_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health of every hour of the table ``sensor_feed``; the whole table has been read, so every hour is over."""
    folder = new_run_dir(spark, "sensor_feed_health")
    topic = stream_table(spark, base_dir, "sensor_feed").where("topic = 'sensor'")
    feed_health_job(topic, folder, clock=lambda: float("inf"))
    return current_health(spark, folder)


SENSOR_FEED_HEALTH_SQL = MESSAGES_SQL + """
, all_messages AS (SELECT f."partition", f."offset", epoch_ms(f."timestamp") AS ms, m.ts, m."offset" IS NULL AS rejected
        FROM sensor_feed f LEFT JOIN messages m ON f."partition" = m."partition" AND f."offset" = m."offset" WHERE f.topic = 'sensor'),
dated AS (SELECT ms // 3600000 AS hour, rejected, coalesce(ts > ms // 1000, false) AS misdated, ms - ts * 1000 AS delay FROM all_messages)
SELECT make_timestamp(hour * 3600000000) AS window_start, count(*) AS messages, count(*) FILTER (rejected) AS rejected,
       count(*) FILTER (misdated) AS misdated,
       CAST(quantile_disc(delay, 0.99) FILTER (NOT rejected AND NOT misdated) AS BIGINT) AS wait_ms
FROM dated GROUP BY hour
"""
