"""Usual ranges within their stated error, and expectations that follow the daily rhythm."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators.summaries import QuantileSummary, summarise
from eventide.plans.sensors import sensor_readings
from eventide.plans.temperatures import expected_temperature, sensor_usual_range


def _right(values, estimate, q):
    return (values < estimate).sum() <= (q + 0.01) * len(values) and (values <= estimate).sum() >= (q - 0.01) * len(values)


@pytest.mark.parametrize("kind", ["random", "rising", "falling", "steps", "few values"])
def test_quantiles_of_many_values_merged_in_any_way(kind):
    rng = np.random.default_rng(4)
    n = 1_500_000
    values = {"random": rng.standard_normal(n), "rising": np.arange(n) * 1.0, "falling": -np.arange(n) * 1.0,
              "steps": np.arange(n) % 1000 * 1.0, "few values": rng.integers(0, 3, n) * 1.0}[kind]
    parts = []
    for part in np.split(values, np.sort(rng.integers(0, n, 60))):
        summary = QuantileSummary()
        for some in np.array_split(part, 7):
            summary.add(some)
        parts.append(summary)
    while len(parts) > 1:
        first = parts.pop(int(rng.integers(len(parts))))
        parts[int(rng.integers(len(parts)))].merge(first)
    count, *found = parts[0].result()
    assert count == n and found == sorted(found)
    assert all(_right(values, v, q) and v in values for v, q in zip(found, (0.05, 0.5, 0.95)))
    assert sum(map(len, parts[0].levels)) < 20 * QuantileSummary.size


def test_usual_range_of_every_sensor(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    readings = sensor_readings(spark, base).where(~F.isnan("temperature")).toPandas()
    got = {r.id: r for r in sensor_usual_range(spark, base).collect()}
    assert len(got) == readings["id"].nunique()
    for sensor, values in readings.groupby("id")["temperature"]:
        r = got[sensor]
        assert r.readings == len(values) and r.low <= r.median <= r.high
        assert all(_right(values, v, q) for v, q in ((r.low, 0.05), (r.median, 0.5), (r.high, 0.95)))


class Spread:
    """A caller's own summary: the difference between the largest and the smallest value."""

    def __init__(self):
        self.low, self.high = np.inf, -np.inf

    def add(self, values):
        self.low, self.high = min(self.low, values.min()), max(self.high, values.max())

    def merge(self, other):
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)

    def result(self):
        return (float(self.high - self.low),)


def test_own_summary(spark):
    from pyspark import cloudpickle

    import tests.test_temperatures as here

    cloudpickle.register_pickle_by_value(here)
    rows = spark.createDataFrame([(k, float(v)) for v in range(100) for k in ("a", None, "b")], "k string, v double").repartition(7)
    got = summarise(rows.where("k IS NULL OR k = 'a' OR v < 5"), "k", "v", here.Spread, "spread DOUBLE")
    assert {tuple(r) for r in got.collect()} == {("a", 99.0), (None, 99.0), ("b", 4.0)}
    assert summarise(rows.where("v < 0"), "k", "v", here.Spread, "spread DOUBLE").count() == 0


def test_expected_temperature(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    readings = sensor_readings(spark, base).where(~F.isnan("temperature")).toPandas()
    last = readings["ts"].max() // 86400 * 86400
    means = readings[readings["ts"] < last].groupby("id")["temperature"].mean()
    today = readings[(readings["ts"] >= last) & readings["id"].isin(means.index)]
    got = expected_temperature(spark, base).toPandas()
    assert sorted(got["line_no"]) == sorted(today["line_no"]) and np.isfinite(got["expected"]).all()
    assert (got.groupby(["id", "ts"])["expected"].nunique() == 1).all()
    error, plain = (got["temperature"] - got["expected"]).abs().mean(), (today["temperature"] - today["id"].map(means)).abs().mean()
    assert error <= 0.6 * plain


def test_few_and_absurd_readings(spark, tmp_path):
    # Made-up readings: one sensor with a single earlier reading, one with an infinite one, one that is new.
    lines = ["a,100,20", "a,86500,25", "a,86500,99", "b,5,1e999", "b,86401,3", "c,90000,1"]
    spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_no long, file_name string, line string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    got = {r.line_no: r.expected for r in expected_temperature(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 4} and got[1] == got[2] == pytest.approx(20) and np.isfinite(got[4])
