"""Approximate hourly visitors: error bound and independence from order and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans.hot_items import views
from eventide.plans.traffic import UNIQUE_VISITORS_HOURLY_SQL, approx_visitors, unique_visitors_approx
from eventide.sources.tables import read_table

from .oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_within_five_percent_of_exact(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = {r[0]: r[1] for r in unique_visitors_approx(spark, base).collect()}
    exact = dict(duck(base).execute(UNIQUE_VISITORS_HOURLY_SQL).fetchall())
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n, (hour, got[hour], n)


def test_estimate_ignores_order_splits_and_repeats(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "behavior_log")
    v = views(log)
    shuffled = v.union(v.sample(fraction=0.3, seed=7)).repartition(5, F.rand(3))
    first = sorted(tuple(r) for r in approx_visitors(v).collect())
    second = sorted(tuple(r) for r in approx_visitors(shuffled).collect())
    assert first == second
