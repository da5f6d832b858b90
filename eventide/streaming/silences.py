"""Sensors that fall silent, reported while they are silent and corrected when readings turn up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.sensors import READINGS_SQL
from eventide.session import new_run_dir
from eventide.sources import sensor
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchTable, KeyedStateTable, persisted, run_available_now

_CLOCK = "top BIGINT"
_RUNS = "id STRING, start BIGINT, last BIGINT"


def merge_runs(runs: DataFrame, silence: int) -> DataFrame:
    """Join a sensor's runs of readings that lie at most ``silence`` seconds apart."""
    order = Window.partitionBy("id").orderBy("start", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = runs.withColumn("opens", F.coalesce(F.col("start") - reached > silence, F.lit(True)).cast("int"))
    numbered = opens.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("last").alias("last")).drop("run")


def silences(runs: DataFrame, top: int | None, silence: int) -> DataFrame:
    """One row per silence: the gaps between runs, and the last run if event time ``top`` has left it behind."""
    back = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    return (runs.select("id", F.col("last").alias("last_ts"), back.alias("returned_ts"))
                .filter(F.col("returned_ts").isNotNull() | (F.lit(top) - F.col("last_ts") > silence)))


def _event_time(clock: DataFrame) -> int | None:
    row = clock.first()
    return row["top"] if row else None


def silent_sensor_job(lines: DataFrame, folder: str, silence: int = 600) -> None:
    """After every batch, report the silences that began, ended or turned out otherwise.

    Readings are first reduced to the first and last one per sensor and
    stretch of ``silence`` seconds. No silence fits into such a stretch, so
    what is put in order per sensor grows with time, not with its readings.
    Between batches a sensor carries its runs of readings. ``<folder>/alerts``
    gets a row with ``is_add`` true for each silence found and one with false
    for each earlier report that no longer holds.
    """
    alerts = BatchTable(f"{folder}/alerts")
    clock, state = KeyedStateTable(f"{folder}/clock", _CLOCK), KeyedStateTable(f"{folder}/runs", _RUNS)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs, top = state.read(spark, batch_id), clock.read(spark, batch_id)
        reduced = batch.groupBy("id", F.floor(F.col("ts") / F.lit(silence)).alias("stretch")).agg(
            F.min("ts").alias("start"), F.max("ts").alias("last")).drop("stretch")
        state.write(merge_runs(reduced.unionByName(runs), silence), batch_id)
        clock.write(batch.select(F.col("ts").alias("top")).unionByName(top).agg(F.max("top").alias("top")), batch_id)
        before = silences(runs, _event_time(top), silence)
        now = silences(state.read(spark, batch_id + 1), _event_time(clock.read(spark, batch_id + 1)), silence)
        alerts.write(now.exceptAll(before).withColumn("is_add", F.lit(True)).unionByName(
            before.exceptAll(now).withColumn("is_add", F.lit(False))), batch_id)

    run_available_now(sensor.readings(lines), f"{folder}/checkpoint", each)


def current_silences(spark: SparkSession, folder: str, silence: int = 600) -> DataFrame:
    """All silences known after the last batch of the job in ``folder``."""
    clock = KeyedStateTable(f"{folder}/clock", _CLOCK)
    batch_id = clock.newest_batch(spark)
    return silences(KeyedStateTable(f"{folder}/runs", _RUNS).read(spark, batch_id + 1),
                    _event_time(clock.read(spark, batch_id + 1)), silence)


def silent_sensor_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every silence of more than ten minutes, and when the sensor returned."""
    folder = new_run_dir(spark, "silent_sensor_alerts")
    silent_sensor_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return current_silences(spark, folder)


SILENT_SENSOR_ALERTS_SQL = READINGS_SQL + """
, t AS (SELECT DISTINCT id, ts FROM readings),
n AS (SELECT id, ts AS last_ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS returned_ts,
             max(ts) OVER () AS top FROM t)
SELECT id, last_ts, returned_ts FROM n WHERE coalesce(returned_ts, top) - last_ts > 600
"""
