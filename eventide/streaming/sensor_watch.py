"""Watching sensors as their readings arrive: implausible jumps, and heat that lasts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sensors import READINGS_SQL
from eventide.session import new_run_dir
from eventide.sources import sensor
from eventide.sources.tables import stream_table
from eventide.streaming.keyed import Condition, Rule, map_in_order, net_changes, spell_changes
from eventide.streaming.runner import BatchTable, run_available_now

MARKS = "line_no BIGINT, id STRING, temperature DOUBLE, trusted DOUBLE, spike BOOLEAN"
TRUST = "trusted DOUBLE, spikes INT"
SPELLS = "key STRING, since BIGINT, cleared BIGINT, is_add BOOLEAN"


def spike_rule(limit: float = 10.0, patience: int = 3) -> Rule:
    """Mark readings that differ by more than ``limit`` from the sensor's last reading that was no spike.

    NaN is always a spike. After ``patience`` spikes in a row the next number is
    trusted again, so that a lasting change is accepted.
    """
    def mark(key: tuple, rows: pd.DataFrame, value: tuple | None) -> tuple[pd.DataFrame, tuple]:
        trusted, spikes = value or (None, 0)
        before, marks = [], []
        for t in rows["temperature"].tolist():
            before.append(trusted)
            if t != t:
                spike = True
            else:
                spike = trusted is not None and spikes < patience and abs(round(t - trusted, 6)) > limit
                trusted = trusted if spike else t
            spikes = min(spikes + 1, patience) if spike else 0
            marks.append(spike)
        out = rows[["line_no", "id", "temperature"]].assign(trusted=pd.array(before, "Float64"), spike=marks)
        return out, (trusted, spikes)

    return mark


def spike_marks_job(lines: DataFrame, folder: str, rule: Rule | None = None, value: str = TRUST, output: str = MARKS) -> None:
    """Mark every arriving reading and append it to ``<folder>/result``.

    A caller's own ``rule`` (see ``map_in_order``) may keep another ``value`` per sensor and
    return other columns, ``output``.
    """
    marked = map_in_order(sensor.readings(lines), "id", "line_no", rule or spike_rule(), value, output)
    if rule is None:  # every reading has a temperature, but pandas hands NaN back as null
        marked = marked.withColumn("temperature", F.coalesce("temperature", F.lit(float("nan"))))
    run_available_now(marked, f"{folder}/checkpoint", BatchTable(f"{folder}/result").write)


def sensor_spike_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading of ``sensor_lines`` with the temperature trusted before it and whether it is a spike."""
    folder = new_run_dir(spark, "sensor_spike_marks")
    spike_marks_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/result").rows(spark, MARKS)


def above(limit: float) -> Condition:
    """The condition that a reading is above ``limit`` degrees."""
    return lambda rows: (rows["temperature"] > limit).to_numpy()


def overheat_job(lines: DataFrame, folder: str, condition: Callable[[pd.DataFrame], np.ndarray] | None = None, duration: int = 600) -> None:
    """Report sensors that stay hot for ``duration`` seconds, as soon as the time is up.

    ``condition`` tells which readings count as hot, by default those above 30 degrees;
    it may use any column of a reading. NaN temperatures are left out. The reports go
    to ``<folder>/changes``, see ``spell_changes``.
    """
    numbers = sensor.readings(lines).where(~F.isnan("temperature"))
    run_available_now(spell_changes(numbers, "id", "line_no", condition or above(30.0), duration), f"{folder}/checkpoint",
                      BatchTable(f"{folder}/changes").write)


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that hold after the last batch of the job in ``folder``."""
    changes = BatchTable(f"{folder}/changes").rows(spark, SPELLS)
    return net_changes(changes).select(F.col("key").alias("id"), F.col("since").alias("hot_since"), F.col("cleared").alias("cleared_ts"))


def overheat_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a sensor of ``sensor_lines`` stayed above 30 degrees for ten minutes or more."""
    folder = new_run_dir(spark, "overheat_alerts")
    overheat_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return current_alerts(spark, folder)


OVERHEAT_ALERTS_SQL = READINGS_SQL + """
, t AS (SELECT *, temperature > 30 AS hot, max(ts) OVER () AS top FROM readings WHERE NOT isnan(temperature)),
n AS (SELECT *, lag(hot) OVER w AS before, max(ts) OVER () AS latest FROM t WINDOW w AS (PARTITION BY id ORDER BY ts, line_no)),
turns AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, line_no) AS cleared_ts FROM n WHERE before IS DISTINCT FROM hot)
SELECT id, ts AS hot_since, cleared_ts FROM turns WHERE hot AND coalesce(cleared_ts, top) - ts >= 600
"""

SENSOR_SPIKE_MARKS_SQL = READINGS_SQL.replace("WITH f", "WITH RECURSIVE f", 1) + """
, r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS n FROM readings),
s AS (
  SELECT id, n, line_no, temperature, CAST(NULL AS DOUBLE) AS trusted, isnan(temperature) AS spike,
         CAST(isnan(temperature) AS INTEGER) AS spikes, CASE WHEN NOT isnan(temperature) THEN temperature END AS next
  FROM r WHERE n = 1
  UNION ALL
  SELECT id, n, line_no, temperature, next, spike, CASE WHEN spike THEN spikes + 1 ELSE 0 END,
         CASE WHEN spike THEN next ELSE temperature END
  FROM (SELECT r.id, r.n, r.line_no, r.temperature, s.next, s.spikes,
               isnan(r.temperature) OR (s.next IS NOT NULL AND s.spikes < 3 AND abs(round(r.temperature - s.next, 6)) > 10) AS spike
        FROM r JOIN s ON r.id = s.id AND r.n = s.n + 1))
SELECT line_no, id, temperature, trusted, spike FROM s
"""
