"""A caller's own functions over keyed streams. All rows are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from eventide.sources.tables import BEHAVIOR_FEED, SENSOR_FEED, SENSOR_LINES, SUBJECT_SCORES
from eventide.streaming.carts import abandoned_carts_job, current_carts
from eventide.streaming.feed_health import current_health, feed_health_job
from eventide.streaming.latest_scores import PUBLISHED, latest_scores_job
from eventide.streaming.runner import BatchTable
from eventide.streaming.sensor_watch import SPELLS, current_alerts, overheat_job, spike_marks_job


@pytest.fixture
def arrivals(spark, tmp_path):
    """Send batches to a job one by one, each in a run of its own that resumes from the checkpoint."""
    def send(schema, job, batches):
        for part, rows in enumerate(batches):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/part-{part}")
            job(spark.readStream.schema(schema).parquet(f"{tmp_path}/in/part-*"), f"{tmp_path}/job")
            yield f"{tmp_path}/job"

    return send


def _lines(first, *readings):
    return [(first + i, "f", f"{sensor},{ts},{t}") for i, (sensor, ts, t) in enumerate(readings)]


def _changes(spark, folder):
    rows = BatchTable(f"{folder}/changes").rows(spark, SPELLS).collect()
    return sorted((r.key, r.since, r.cleared, r.is_add) for r in rows)


def test_an_alert_needs_no_further_reading_of_its_sensor(spark, arrivals):
    cold = lambda rows: (rows["temperature"] < 5).to_numpy()
    steps = arrivals(SENSOR_LINES, lambda s, f: overheat_job(s, f, cold, duration=60), [
        _lines(0, ("a", 1000, 3), ("b", 1000, 20)),
        _lines(10, ("b", 1059, 20)),
        _lines(20, ("b", 1060, 20)),
        _lines(30, ("a", 1030, 9)),  # late, and shows that the sensor wasn't cold for that long
        _lines(40, ("a", 1035, 2), ("a", 1500, 2), ("a", 1600, 8)),
    ])
    assert _changes(spark, next(steps)) == []
    assert _changes(spark, next(steps)) == []
    raised = ("a", 1000, None, True)
    assert _changes(spark, next(steps)) == [raised]
    folder = next(steps)
    assert sorted(_changes(spark, folder), key=str) == sorted([raised, ("a", 1000, None, False)], key=str)
    assert [tuple(r) for r in current_alerts(spark, next(steps)).collect()] == [("a", 1035, 1600)]


def test_own_rule_and_value_per_sensor(spark, arrivals):
    def count_rises(key, rows, value):
        last, rises = value or (None, 0)
        found = []
        for t in rows["temperature"]:
            rises += last is not None and t > last
            last = t
            found.append(rises)
        return rows[["line_no"]].assign(rises=found), (last, rises)

    *_, folder = arrivals(SENSOR_LINES, lambda s, f: spike_marks_job(s, f, count_rises, "last DOUBLE, rises BIGINT", "line_no BIGINT, rises BIGINT"), [
        _lines(0, ("a", 1, 3), ("a", 2, 4), ("b", 1, 9)), _lines(10, ("a", 0, 5), ("b", 2, 8)), _lines(20, ("b", 3, 9), ("a", 9, 1))])
    rows = BatchTable(f"{folder}/result").rows(spark, "line_no BIGINT, rises BIGINT").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0), (1, 1), (2, 0), (10, 2), (11, 0), (20, 1), (21, 2)]


def test_a_reading_out_of_order_fails_the_job(arrivals):
    with pytest.raises(Exception, match="does not rise"):
        list(arrivals(SENSOR_LINES, spike_marks_job, [_lines(5, ("a", 1, 3)), _lines(4, ("a", 2, 3))]))


def test_a_late_row_joins_two_reported_sessions(spark, arrivals):
    row = lambda n, user, item, behavior, ts: (n, user, item, 1, behavior, ts)
    steps = arrivals(BEHAVIOR_FEED, abandoned_carts_job, [
        [row(0, 1, 7, "cart", 10_000), row(1, 1, 8, "cart", 13_000), row(2, 2, 5, "pv", 14_800)],
        [row(3, 2, 5, "pv", 14_801)],
        [row(4, 1, 7, "buy", 11_500)],
        [row(5, 1, 8, "buy", 14_000), row(6, 2, 6, None, 30_000)],
    ])
    carts = lambda folder: sorted((r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r["items"]) for r in current_carts(spark, folder).collect())
    assert carts(next(steps)) == [(1, 10_000, 11_800, [7])]  # the second session ends with the last second seen
    assert carts(next(steps)) == [(1, 10_000, 11_800, [7]), (1, 13_000, 14_800, [8])]
    assert carts(next(steps)) == [(1, 10_000, 14_800, [8])]
    assert carts(next(steps)) == []


def test_all_carts_of_a_batch_are_kept_in_one_table(spark, arrivals):
    rows = [(n, n % 50, n, 1, "cart", 10_000 + n) for n in range(200)]
    *_, folder = arrivals(BEHAVIOR_FEED, abandoned_carts_job, [rows])
    kept = spark.read.parquet(f"{folder}/sessions/0")  # one row per session, whatever the number of users
    assert {(r.user_id, r.session_start, r.session_last, len(r.cart)) for r in kept.collect()} == {
        (u, 10_000 + u, 10_150 + u, 4) for u in range(50)}


def test_an_hour_is_published_by_the_clock(spark, tmp_path):
    now = [0.0]
    message = lambda offset, ts, at: (None, f"a,{ts},1".encode(), "sensor", 0, offset, pd.Timestamp(at, unit="s").to_pydatetime(), 0)

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")

    def run(at):
        now[0] = at
        messages = spark.readStream.schema(SENSOR_FEED).parquet(f"{tmp_path}/in-*")
        beats = spark.readStream.schema("beat INT").parquet(f"{tmp_path}/beat-*")
        feed_health_job(messages, f"{tmp_path}/job", clock=lambda: now[0], heartbeat=beats)
        rows = current_health(spark, f"{tmp_path}/job").collect()
        return sorted((int(r.window_start.timestamp()), r.messages, r.rejected, r.misdated, r.wait_ms) for r in rows)

    arrive("in-0", [message(0, 7200, 7201), message(1, 9000, 8000), message(2, "x", 8000)], SENSOR_FEED)
    arrive("beat-0", [(1,)], "beat INT")
    assert run(10_799) == []
    arrive("beat-1", [(1,)], "beat INT")
    assert run(10_800) == [(7200, 3, 1, 1, 1000)]
    arrive("in-1", [message(3, 7000, 7300), message(4, 10_800, 10_801)], SENSOR_FEED)
    assert run(10_900) == [(7200, 4, 1, 1, 300_000)]
    arrive("beat-2", [(1,)], "beat INT")
    assert run(20_000) == [(7200, 4, 1, 1, 300_000), (10_800, 1, 0, 0, 1000)]


def test_idle_students_are_forgotten(spark, arrivals):
    steps = arrivals(SUBJECT_SCORES, lambda s, f: latest_scores_job(s, f, idle_seconds=4), [
        [(1, "Li", "art", 50)], [(5, "Li", "music", 60), (3, "Li", "art", 55), (2, "Li", "music", 1)], [(6, "Li", "art", 70)]])
    published = lambda folder: [r.latest for r in BatchTable(f"{folder}/published").latest(spark, ["student"], PUBLISHED).collect()]
    assert published(next(steps)) == [{"art": 50}]
    time.sleep(5)
    assert published(next(steps)) == [{"music": 60, "art": 55}]
    time.sleep(5)
    assert published(next(steps)) == [{"art": 70}]


def test_condition_gets_every_reading_once(spark, arrivals):
    rng = np.random.default_rng(2)
    readings = [("s", int(ts), int(t)) for ts, t in zip(rng.integers(0, 100_000, 400), rng.choice([20, 40], 400))]
    *_, folder = arrivals(SENSOR_LINES, overheat_job, [_lines(100 * i, *readings[100 * i: 100 * i + 100]) for i in range(4)])
    ordered = sorted((ts, n, t > 30) for n, (_, ts, t) in enumerate(readings))
    want, since = set(), None
    for ts, _, hot in ordered:
        if hot and since is None:
            since = ts
        elif not hot and since is not None:
            want |= {(since, ts)} if ts - since >= 600 else set()
            since = None
    if since is not None and ordered[-1][0] - since >= 600:
        want.add((since, None))
    assert {(r.hot_since, r.cleared_ts) for r in current_alerts(spark, folder).collect()} == want
