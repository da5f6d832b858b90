"""Continuous jobs give the same result however their input is cut, stopped and replayed.

A table arrives as three files, each a micro-batch of its own. The job stops
after two, goes on with the third, and then has to repeat its last batch, as
after a failure between a batch's writes and its commit.
"""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from eventide.operators.upsert import declare_table
from eventide.plans import scores, sensors, traffic, words
from eventide.sinks.index import send_bulk
from eventide.sources.tables import SCHEMAS, SENSOR_LINES, SENSOR_TEMP
from eventide.streaming import carts, class_leaders, feed_health, hot_windows, jobs, latest_scores, sensor_watch, silences
from eventide.streaming.runner import BatchTable, KeyedStateTable

from .oracle import assert_same, duck


def _result(schema, name="result"):
    return lambda spark, folder: BatchTable(f"{folder}/{name}").rows(spark, schema)


CASES = {
    "readings": ("sensor_lines", jobs.ingest_sensor_lines, _result(
        "line_no BIGINT, id STRING, ts BIGINT, temperature DOUBLE", "readings"), sensors.PARSE_SENSOR_LINES_SQL),
    "messages": ("sensor_feed", jobs.ingest_sensor_messages, _result(
        "partition INT, offset BIGINT, id STRING, ts BIGINT, temperature DOUBLE, timestamp TIMESTAMP", "readings"),
        sensors.KAFKA_SENSOR_INGEST_SQL),
    "history": ("sensor_lines", jobs.recent_history_job, _result(
        "line_no BIGINT, id STRING, recent ARRAY<DOUBLE>"), sensors.SENSOR_RECENT_HISTORY_SQL),
    "silences": ("sensor_lines", silences.silent_sensor_job, silences.current_silences,
                 silences.SILENT_SENSOR_ALERTS_SQL),
    "late views": ("behavior_feed", lambda s, f: hot_windows.hot_items_job(s, f, delay=0, arrival="arrival_no"),
                   _result("arrival_no BIGINT, window_end TIMESTAMP, item_id BIGINT, ts BIGINT", "late"),
                   hot_windows.HOT_ITEMS_LATE_SIDE_OUTPUT_SQL),
    "score windows": ("subject_scores", jobs.score_window_job, _result(
        "student STRING, window_no BIGINT, last_subject STRING, total BIGINT, mean DOUBLE"),
        scores.SCORE_WINDOW_SUMMARY_SQL),
    "word counts": ("text_lines", jobs.running_word_count_job, lambda spark, f: BatchTable(f"{f}/published").latest(
        spark, ["word"], "word STRING, cnt BIGINT"), words.WORD_COUNT_SQL),
    "visitors": ("behavior_log", jobs.bitmap_visitors_job, lambda spark, f: KeyedStateTable(
        f"{f}/published", jobs.VISITOR_COUNTS).current(spark), traffic.UNIQUE_VISITORS_BITMAP_SQL),
    "index": ("sensor_lines", jobs.sensor_count_index_job, lambda spark, f: KeyedStateTable(
        f"{f}/sensor", jobs.INDEX_DOCUMENT).current(spark), jobs.SENSOR_COUNT_INDEX_SQL),
    "spikes": ("sensor_lines", sensor_watch.spike_marks_job, _result(sensor_watch.MARKS), sensor_watch.SENSOR_SPIKE_MARKS_SQL),
    "overheating": ("sensor_lines", sensor_watch.overheat_job, sensor_watch.current_alerts, sensor_watch.OVERHEAT_ALERTS_SQL),
    "class leaders": ("class_scores", class_leaders.class_leader_job, _result(class_leaders.CHANGES, "changes"),
                      class_leaders.CLASS_LEADER_CHANGELOG_SQL),
    "latest scores": ("subject_scores", latest_scores.latest_scores_job, lambda spark, f: BatchTable(f"{f}/published").latest(
        spark, ["student"], latest_scores.PUBLISHED), scores.STUDENT_LATEST_SCORES_SQL),
    "carts": ("behavior_feed", carts.abandoned_carts_job, carts.current_carts, carts.ABANDONED_CARTS_SQL),
    "feed health": ("sensor_feed", lambda s, f: feed_health.feed_health_job(s, f, clock=lambda: float("inf")),
                    feed_health.current_health, feed_health.SENSOR_FEED_HEALTH_SQL),
}


def _replay_last_batch(checkpoint):
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def _run_in_parts(spark, source, schema, job, tmp_path):
    table, inputs, folder = pq.read_table(source), tmp_path / "in", str(tmp_path / "job")
    inputs.mkdir()
    size = -(-table.num_rows // 3)

    def arrive(part):
        path = inputs / f"part-{part}.parquet"
        pq.write_table(table.slice(part * size, size), path)
        os.utime(path, (1_600_000_000 + part, 1_600_000_000 + part))

    def run():
        job(spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(inputs)), folder)

    arrive(0)
    arrive(1)
    run()
    arrive(2)
    run()
    _replay_last_batch(f"{folder}/checkpoint")
    run()
    return folder


@pytest.mark.parametrize("case", CASES)
def test_result_does_not_depend_on_the_batches(spark, data_dir, tmp_path, case):
    table, job, result, sql = CASES[case]
    base = os.path.join(data_dir, "sf0.001")
    folder = _run_in_parts(spark, f"{base}/{table}.parquet", SCHEMAS[table], job, tmp_path)
    assert_same(result(spark, folder), duck(base), sql)


def test_blocks_of_a_single_row_are_emitted_once(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001", "sensor_lines.parquet")
    folder = _run_in_parts(spark, source, SENSOR_LINES, lambda s, f: jobs.count_window_job(s, f, n=1), tmp_path)
    rows = BatchTable(f"{folder}/result").rows(spark)
    assert rows.count() == rows.select("id", "window_no").distinct().count()
    assert rows.count() == sensors.sensor_readings(spark, os.path.dirname(source)).count()


def test_index_service_gets_upserts_by_id(spark, data_dir, tmp_path):
    sent = str(tmp_path / "sent")
    os.mkdir(sent)

    def record(url, body):  # stands in for the search service
        import uuid
        with open(f"{sent}/{uuid.uuid4().hex}", "wb") as f:
            f.write(url.encode() + b"\n" + body)

    source = os.path.join(data_dir, "sf0.001", "sensor_lines.parquet")
    folder = _run_in_parts(spark, source, SENSOR_LINES, lambda s, f: jobs.sensor_count_index_job(
        s, f, send=lambda docs, index: send_bulk(docs, "http://search.example", index, "id", transport=record)), tmp_path)
    found = {}
    for name in os.listdir(sent):
        url, *lines = open(f"{sent}/{name}", encoding="utf-8").read().rstrip("\n").split("\n")
        assert url == "http://search.example/_bulk"
        for action, doc in zip(lines[::2], lines[1::2]):
            target = json.loads(action)["update"]
            assert target["_index"] == "sensor"
            counts = json.loads(doc)["doc"]["counts"]
            found[target["_id"]] = max(counts, found.get(target["_id"], 0))
    table = KeyedStateTable(f"{folder}/sensor", jobs.INDEX_DOCUMENT).current(spark)
    assert found == {r["id"]: r["counts"] for r in table.collect()}


def test_a_late_file_does_not_replace_a_newer_reading(spark, tmp_path):
    # The readings and the target's rows are made up for the test.
    spark.createDataFrame([("a", 0.0), ("idle", 7.0), ("idle", 8.0)], SENSOR_TEMP).write.parquet(f"{tmp_path}/target")
    declare_table(spark, "late_file_target", SENSOR_TEMP, f"{tmp_path}/target")
    try:
        for part, lines in enumerate([[(10, "a,100,1.5"), (11, "b,100,2.5")], [(3, "a,50,9.5"), (12, "b,120,3.5")]]):
            rows = spark.createDataFrame([(n, "f", text) for n, text in lines], SENSOR_LINES)
            rows.coalesce(1).write.parquet(f"{tmp_path}/in/part-{part}")
            stream = spark.readStream.schema(SENSOR_LINES).parquet(f"{tmp_path}/in/part-*")
            jobs.sensor_temp_upsert_job(stream, "late_file_target", f"{tmp_path}/job")
        got = sorted(tuple(r) for r in spark.table("late_file_target").collect())
        assert got == [("a", 1.5), ("b", 3.5), ("idle", 7.0), ("idle", 8.0)]
    finally:
        spark.sql("DROP TABLE late_file_target")
