"""Event-time stream jobs against brute-force results over small built inputs.

The rows below are made up for the tests. Each test feeds a job two files,
one per run of the job with the same folder, so that the second run resumes
from the checkpoint with a watermark set by the first. The second file holds
a reading far older than that watermark, which the job must drop.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.sources.tables import BEHAVIOR_LOG, SENSOR_LINES
from eventide.streaming.hot_windows import hot_items_job, top_items_job
from eventide.streaming.jobs import tumbling_min_job, tumbling_min_stream
from eventide.streaming.runner import BatchTable

HOUR = 3600


def _write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).parquet(os.path.join(folder, "part*"))


def _views(first, second):
    # Item ids cycle so windows hold ties and more than five items.
    def make(start, stop, step):
        return [(u % 13, (u * 7) % 9 + 1, 1, "pv" if u % 5 else "buy", start + u * step)
                for u in range((stop - start) // step)]
    return make(*first), make(*second)


def _top5_brute(rows, watermark, size=HOUR, slide=300, n=5):
    counts = defaultdict(int)
    for _, item, _, behavior, ts in rows:
        if behavior != "pv":
            continue
        last = ts - ts % slide
        for start in range(last - size + slide, last + 1, slide):
            counts[(start + size, item)] += 1
    by_end = defaultdict(list)
    for (end, item), c in counts.items():
        if end <= watermark:
            by_end[end].append((-c, item))
    out = set()
    for end, entries in by_end.items():
        for rnk, (neg, item) in enumerate(sorted(entries)[:n], start=1):
            out.add((end, item, -neg, rnk))
    return out


@pytest.mark.parametrize("job", [hot_items_job, top_items_job])
def test_hot_items_stream_emits_each_closed_window_once(spark, tmp_path, job):
    inputs, folder = str(tmp_path / "in"), str(tmp_path / "job")
    first, second = _views((0, 3 * HOUR, 40), (3 * HOUR, 6 * HOUR, 40))
    late = (3, 2, 1, "pv", 100)
    delay = HOUR
    _write_file(spark, first, BEHAVIOR_LOG, inputs, "part-1")
    job(_stream(spark, BEHAVIOR_LOG, inputs), folder, delay="1 hour")
    _write_file(spark, second + [late], BEHAVIOR_LOG, inputs, "part-2")
    job(_stream(spark, BEHAVIOR_LOG, inputs), folder, delay="1 hour")

    out = BatchTable(f"{folder}/result").rows(spark).select(
        F.unix_timestamp("window_end").alias("end"), "item_id", "cnt", "rnk").collect()
    got = [tuple(r) for r in out]
    assert len(got) == len(set(got)), "a window was emitted twice"
    watermark = max(r[4] for r in first + second) - delay
    assert set(got) == _top5_brute(first + second, watermark)


def test_hot_items_keep_no_count_per_window_as_state(spark, tmp_path):
    inputs, folder = str(tmp_path / "in"), str(tmp_path / "job")
    _write_file(spark, _views((0, 3 * HOUR, 40), (0, 0, 40))[0], BEHAVIOR_LOG, inputs, "part-1")
    top_items_job(_stream(spark, BEHAVIOR_LOG, inputs), folder, delay="1 hour")
    assert os.listdir(f"{folder}/checkpoint/state") == ["0"]  # the counts per item and five minutes


def test_hot_items_fire_when_event_time_passes_them_in_a_pause(spark, tmp_path):
    inputs, folder = str(tmp_path / "in"), str(tmp_path / "job")
    rows = [(1, 7, 1, "pv", 100), (1, 7, 1, "pv", 10 * HOUR)]
    _write_file(spark, rows, BEHAVIOR_LOG, inputs, "part-1")
    top_items_job(_stream(spark, BEHAVIOR_LOG, inputs), folder, delay="1 hour")
    got = BatchTable(f"{folder}/result").rows(spark).select(F.unix_timestamp("window_end"), "item_id", "cnt", "rnk")
    assert {tuple(r) for r in got.collect()} == _top5_brute(rows, 9 * HOUR)


def _sensor_lines(start_no, start_ts, count):
    # Three sensors, one odd line that the line rule rejects, a NaN reading.
    lines = []
    for i in range(count):
        sid = f"sensor_{i % 3}"
        temp = "NaN" if i == 7 else f"{20 + (i * 37) % 17 - 8}.5"
        lines.append((start_no + i, "f.csv", f"{sid},{start_ts + i * 2},{temp}"))
    lines.append((start_no + count, "f.csv", "sensor_0,not-a-time,1.0"))
    return lines


def _tumbling_brute(lines, watermark, dropped_before, size=15):
    best = {}
    for line_no, _, text in lines:
        sid, ts_text, temp_text = text.split(",")[:3]
        if not ts_text.lstrip("-").isdigit():
            continue
        ts, temp = int(ts_text), float(temp_text)
        if ts <= dropped_before.get(line_no, float("-inf")):
            continue
        start = ts - ts % size
        key = (sid, start)
        lowest, last_no, last_ts = best.get(key, (None, -1, None))
        if lowest is None or temp < lowest or (lowest != lowest and temp == temp):
            lowest = temp
        if line_no > last_no:
            last_no, last_ts = line_no, ts
        best[key] = (lowest, last_no, last_ts)
    def text(t):
        return "NaN" if t != t else str(t)
    return {(sid, start, start + size, text(v[0]), v[2]) for (sid, start), v in best.items()
            if start + size <= watermark}


def test_tumbling_min_stream_drops_late_readings(spark, tmp_path):
    inputs, folder = str(tmp_path / "in"), str(tmp_path / "job")
    base = 1_600_000_000
    first = _sensor_lines(0, base, 60)
    second = _sensor_lines(100, base + 200, 60)
    late_line = (500, "f.csv", f"sensor_1,{base + 1},-99.0")
    _write_file(spark, first, SENSOR_LINES, inputs, "part-1")
    tumbling_min_job(_stream(spark, SENSOR_LINES, inputs), folder, delay="10 seconds")
    _write_file(spark, second + [late_line], SENSOR_LINES, inputs, "part-2")
    tumbling_min_job(_stream(spark, SENSOR_LINES, inputs), folder, delay="10 seconds")

    out = BatchTable(f"{folder}/result").rows(spark).select(
        "id", F.unix_timestamp("window_start"), F.unix_timestamp("window_end"),
        F.col("temperature").cast("string"), "ts").collect()
    got = [tuple(r) for r in out]
    assert len(got) == len(set(got)), "a window was emitted twice"
    max_first = base + 59 * 2
    watermark = base + 200 + 59 * 2 - 10
    want = _tumbling_brute(first + second + [late_line], watermark, {500: max_first - 10})
    assert set(got) == want
    assert all(r[3] != "-99.0" for r in got)


def test_a_closed_stream_gives_its_last_windows(spark, tmp_path):
    rows = _sensor_lines(0, 1_600_000_000, 60)
    _write_file(spark, rows, SENSOR_LINES, str(tmp_path), "sensor_lines.parquet")
    got = tumbling_min_stream(spark, str(tmp_path)).select(
        "id", F.unix_timestamp("window_start"), F.unix_timestamp("window_end"), F.col("temperature").cast("string"), "ts")
    assert {tuple(r) for r in got.collect()} == _tumbling_brute(rows, float("inf"), {})
