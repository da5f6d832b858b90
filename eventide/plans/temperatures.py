"""What temperatures to expect of a sensor: its usual range, and its daily rhythm."""

from __future__ import annotations

from collections.abc import Iterator
from math import pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.summaries import QuantileSummary, Summary, summarise
from eventide.plans.sensors import sensor_readings
from eventide.session import ship_code_with_tasks

DAY = 86400
WAVES = 2  # the rhythm is a daily wave and its first overtone
LARGEST = 1e6  # degrees; readings beyond count as this much when a rhythm is learned
CAUTION = 2.0  # readings' worth of evidence against any rhythm


def _numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_readings(spark, base_dir).where(~F.isnan("temperature"))


def sensor_usual_range(spark: SparkSession, base_dir: str, summary: type[Summary] = QuantileSummary,
                       result: str = "readings BIGINT, low DOUBLE, median DOUBLE, high DOUBLE") -> DataFrame:
    """Per sensor, the number of its readings and the 0.05, 0.5 and 0.95 quantiles of their temperatures.

    A quantile is right to within 1% of the sensor's readings by rank, for any number
    of them. A caller's own ``summary`` may take its place, with the schema of its ``result``.
    """
    return summarise(_numbers(spark, base_dir), "id", "temperature", summary, result)


def _rhythm(ts: Column) -> list[Column]:
    """Values at a time of day of the waves that make up a rhythm."""
    angle = F.pmod(ts, F.lit(DAY)) * (2 * pi / DAY)
    return [wave(angle * k) for k in range(1, WAVES + 1) for wave in (F.sin, F.cos)]


def daily_rhythms(readings: DataFrame) -> DataFrame:
    """Per sensor, the mean temperature and the strength of each wave around it (``level``, ``waves``).

    Least squares, from sums that combine before the shuffle. Sensors with few readings
    stay close to their mean.
    """
    ship_code_with_tasks()
    size = 2 * WAVES + 1
    values = [F.lit(1.0), *_rhythm(F.col("ts")), F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col("temperature")))]
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = readings.groupBy("id").agg(F.array(*(F.sum(values[i] * values[j]) for i, j in pairs)).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            products = np.zeros((len(batch), size, size + 1))
            for (i, j), column in zip(pairs, np.stack(batch["sums"].to_numpy()).T, strict=True):
                products[:, i, j] = column
                if j < size:
                    products[:, j, i] = column
            # Around the mean, so that only the waves are held back.
            n = products[:, 0, 0]
            means = products[:, 0, 1:] / n[:, None]
            around = products[:, 1:, 1:] - n[:, None, None] * means[:, :-1, None] * means[:, None, :]
            waves = np.linalg.solve(around[:, :, :-1] + CAUTION * np.eye(size - 1), around[:, :, -1:])[:, :, 0]
            yield pd.DataFrame({"id": batch["id"], "level": means[:, -1] - (waves * means[:, :-1]).sum(1), "waves": list(waves)})

    return sums.mapInPandas(solve, "id STRING, level DOUBLE, waves ARRAY<DOUBLE>")


def expected_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading of the latest day with the temperature that its sensor's earlier days lead to expect at that time.

    Sensors without earlier days are left out. Days are UTC dates of event time.
    """
    readings = _numbers(spark, base_dir)
    last = readings.agg(F.max(F.floor(F.col("ts") / F.lit(DAY)))).first()[0]
    start = F.lit((last or 0) * DAY)
    learned = daily_rhythms(readings.where(F.col("ts") < start))
    expected = sum((F.col("waves")[i] * wave for i, wave in enumerate(_rhythm(F.col("ts")))), F.col("level"))
    return readings.where(F.col("ts") >= start).join(learned, "id").select("line_no", "id", "ts", "temperature", expected.alias("expected"))
