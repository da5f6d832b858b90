"""Continuous jobs on Structured Streaming.

Every job takes a streaming DataFrame (a file stream of arriving Parquet
files, or a Kafka source with the same columns) and a job folder, keeps its
progress in ``<folder>/checkpoint``, and writes its outputs once per
micro-batch through ``BatchTable`` so that a replayed batch replaces its own
output. Stopping and starting a job with the same folder resumes it without
losing or repeating input.

The functions named after a job's result (``running_min_stream`` and so on)
take ``(spark, base_dir)``: they read the raw tables of ``base_dir`` as a
stream, run the job until everything available has been processed, and
return the job's result table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import decimal_slot
from eventide.functions.timeutil import epoch_time, floor_to
from eventide.operators import scan
from eventide.operators.ranking import top_n
from eventide.operators.upsert import (contents, declared_for_now, merge_replacing, remove_snapshot,
                                       replace_table_contents, table_location)
from eventide.plans.hot_items import VIEW
from eventide.plans.sensors import CSV_RECORDS_SQL
from eventide.plans.traffic import LARGE_CAP, SMALL_CAP, VISITOR_SEED
from eventide.session import new_run_dir, table_path
from eventide.sinks.index import documents
from eventide.sources import sensor
from eventide.sources.tables import SENSOR_TEMP, stream_table
from eventide.sources.text import words
from eventide.streaming.runner import (END_OF_TIME, BatchTable, KeyedStateTable, OrderError, closable, close_stream,
                                       persisted, run_available_now)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "sensor",
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of ``topic`` from Kafka (needs the Kafka connector on the classpath).

    Offsets are tracked in the query checkpoint, so a restarted job continues
    exactly after the last committed batch. ``max_offsets_per_trigger`` caps
    the messages of one micro-batch, so a backlog (a first run from
    ``earliest``) is taken in batches of a known size rather than all at once;
    every message is still read.
    """
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic)
                   .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


# --- ingestion -------------------------------------------------------------

def ingest_sensor_lines(lines: DataFrame, folder: str) -> None:
    """Parse arriving sensor lines; append readings and quarantine rejected lines."""
    parsed = sensor.parse_lines(lines)
    readings, quarantine = BatchTable(f"{folder}/readings"), BatchTable(f"{folder}/quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        readings.write(sensor.accepted(batch), batch_id)
        quarantine.write(sensor.rejected(batch, ["line_no", "file_name", "line"]), batch_id)
        batch.unpersist()

    run_available_now(parsed, f"{folder}/checkpoint", each)


def ingest_sensor_messages(messages: DataFrame, folder: str, topic: str = "sensor") -> None:
    """Decode arriving topic messages; append readings and quarantine rejected messages."""
    decoded = sensor.decode_messages(messages.filter(F.col("topic") == topic))
    readings, quarantine = BatchTable(f"{folder}/readings"), BatchTable(f"{folder}/quarantine")
    columns = ["partition", "offset", "id", "ts", "temperature", "timestamp"]

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        readings.write(sensor.accepted(batch, columns), batch_id)
        quarantine.write(sensor.rejected(batch, ["partition", "offset"]), batch_id)
        batch.unpersist()

    run_available_now(decoded, f"{folder}/checkpoint", each)


# --- per-key state ---------------------------------------------------------

def _readings(lines: DataFrame) -> DataFrame:
    return sensor.accepted(sensor.parse_lines(lines.select("line_no", "line")))


def _check_rising(batch: DataFrame, before: DataFrame, key: str, order: str) -> None:
    """Fail when a key's arriving rows repeat a place, or do not come after its rows of earlier batches.

    ``before`` holds rows of earlier batches, the latest of each key among them.
    """
    again = batch.groupBy(key, order).count().filter("count > 1").limit(1).collect()
    if again:
        raise OrderError(f"{order} {again[0][1]} of key {again[0][0]!r} arrives more than once")
    first = batch.groupBy(key).agg(F.min(order).alias("_first"))
    last = before.groupBy(key).agg(F.max(order).alias("_last"))
    stale = first.join(last, key).filter("_first <= _last").select(key, "_first", "_last").limit(1).collect()
    if stale:
        raise OrderError(f"{order} {stale[0][1]} of key {stale[0][0]!r} does not rise past {stale[0][2]}")


def _after(before: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch with what its keys carry over from earlier batches, as rows marked ``carried``.

    A carried row takes its place in the key's order like any other, so a
    keyed scan over both goes on where the last batch stopped. The rows need
    no join on the key alone, which would bring a hot key into one task.
    """
    return (batch.withColumn("carried", F.lit(False))
                 .unionByName(before.withColumn("carried", F.lit(True)), allowMissingColumns=True))


_RUNNING_MIN_STATE = "id STRING, line_no BIGINT, low STRUCT<temperature: DOUBLE, line_no: BIGINT, ts: BIGINT>"


def running_min_job(lines: DataFrame, folder: str) -> None:
    """One row per arriving reading with the sensor's lowest reading so far.

    Between batches a sensor carries one row: its last place and its lowest
    reading.
    """
    table = BatchTable(f"{folder}/result")
    state = KeyedStateTable(f"{folder}/state", _RUNNING_MIN_STATE)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch.sparkSession, batch_id)
        _check_rising(batch, before, "id", "line_no")
        rows = _after(before, batch.select("id", "line_no", F.struct("temperature", "line_no", "ts").alias("low")))
        lowest = scan.running(rows, "id", "line_no", "min", value=F.col("low"), out="lowest")
        table.write(lowest.filter("NOT carried").select("line_no", "id", "lowest.ts", "lowest.temperature"), batch_id)
        state.write(rows.groupBy("id").agg(F.max("line_no").alias("line_no"), F.min("low").alias("low")), batch_id)

    run_available_now(_readings(lines), f"{folder}/checkpoint", each)


_PREVIOUS_STATE = "id STRING, line_no BIGINT, temperature DOUBLE, low DOUBLE"


def previous_value_job(lines: DataFrame, folder: str) -> None:
    """Each arriving reading with the sensor's previous temperature and running minimum.

    Between batches a sensor carries its last reading and lowest temperature.
    """
    table = BatchTable(f"{folder}/result")
    state = KeyedStateTable(f"{folder}/state", _PREVIOUS_STATE)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch.sparkSession, batch_id)
        _check_rising(batch, before, "id", "line_no")
        rows = _after(before, batch.withColumn("low", F.col("temperature")))
        scanned = scan.together(rows, "id", "line_no", {
            "prev_temperature": ("previous", F.col("temperature")), "running_min": ("min", F.col("low"))})
        table.write(scanned.filter("NOT carried").select(
            "line_no", "id", "ts", "temperature", "prev_temperature", "running_min"), batch_id)
        state.write(rows.groupBy("id").agg(
            F.max("line_no").alias("line_no"), F.max_by("temperature", "line_no").alias("temperature"),
            F.min("low").alias("low")), batch_id)

    run_available_now(_readings(lines), f"{folder}/checkpoint", each)


def recent_history_job(lines: DataFrame, folder: str, k: int = 5) -> None:
    """Each arriving reading with the temperatures of the sensor's last ``k`` readings, oldest first.

    Between batches a sensor carries its last ``k`` readings.
    """
    table = BatchTable(f"{folder}/result")
    state = KeyedStateTable(f"{folder}/state", "id STRING, line_no BIGINT, temperature DOUBLE")

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch.sparkSession, batch_id)
        _check_rising(batch, before, "id", "line_no")
        rows = _after(before, batch.select("id", "line_no", "temperature"))
        recent = scan.recent(rows, "id", "line_no", F.col("temperature"), k, out="recent")
        table.write(recent.filter("NOT carried").select("line_no", "id", "recent"), batch_id)
        state.write(top_n(rows, ["id"], [F.desc("line_no")], k).select("id", "line_no", "temperature"), batch_id)

    run_available_now(_readings(lines), f"{folder}/checkpoint", each)


def count_window_stream_job(stream: DataFrame, folder: str, key: str, order: str, columns: str, n: int,
                            finish: Callable[[DataFrame], DataFrame]) -> None:
    """Cut each key's arriving rows, in order, into consecutive blocks of ``n``.

    ``columns`` is the DDL of the carried columns (key and order included).
    Between batches a key carries the rows of its unfinished block and the
    last row before it, marked ``emitted``. That row counts for all rows up to
    itself (``step``), so a running sum of steps numbers the key's rows across
    batches. The rows of completed blocks go to ``finish`` with their
    ``window_no``. An unfinished block is never emitted.
    """
    names = [c.strip().split()[0] for c in columns.split(",")]
    table = BatchTable(f"{folder}/result")
    state = KeyedStateTable(f"{folder}/state", f"{columns}, step BIGINT, emitted BOOLEAN")

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        before = state.read(batch.sparkSession, batch_id)
        _check_rising(batch, before, key, order)
        new = [F.lit(1).cast("long").alias("step"), F.lit(False).alias("emitted")]
        rows = batch.select(*names, *new).unionByName(before)
        numbered = scan.running(rows, key, order, "sum", value=F.col("step"), out="pos").withColumn(
            "window_no", F.floor((F.col("pos") - 1) / F.lit(n)))
        cut = numbered.withColumn("full", F.max("pos").over(Window.partitionBy(key, "window_no"))
                                  == (F.col("window_no") + 1) * n).persist()
        table.write(finish(cut.filter("full AND NOT emitted").select(*names, "window_no")), batch_id)
        last = F.struct(*[c for c in names if c != key], F.col("pos").alias("step"), F.lit(True).alias("emitted"))
        closed = cut.filter("full").groupBy(key).agg(F.max_by(last, order).alias("last"))
        state.write(cut.filter("NOT full").select(*names, *new).unionByName(closed.select(key, "last.*")), batch_id)
        cut.unpersist()

    run_available_now(stream, f"{folder}/checkpoint", each)


def count_window_job(lines: DataFrame, folder: str, n: int = 10) -> None:
    """Per sensor, blocks of ``n`` readings: lowest temperature and last reading's ts."""
    def finish(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id", "window_no").agg(
            F.max_by("ts", "line_no").alias("ts"), F.min("temperature").alias("temperature"))

    count_window_stream_job(_readings(lines), folder, "id", "line_no",
                            "id STRING, line_no BIGINT, ts BIGINT, temperature DOUBLE", n, finish)


def score_window_job(scores: DataFrame, folder: str, n: int = 5) -> None:
    """Per student, blocks of ``n`` scores: last subject, total and mean."""
    valid = scores.filter(F.col("score").isNotNull())

    def finish(rows: DataFrame) -> DataFrame:
        return rows.groupBy("student", "window_no").agg(
            F.max_by("subject", "seq").alias("last_subject"), F.sum("score").cast("long").alias("total")
        ).withColumn("mean", F.col("total") / F.lit(n))

    count_window_stream_job(valid, folder, "student", "seq",
                            "student STRING, seq BIGINT, subject STRING, score INT", n, finish)


# --- event-time windows ----------------------------------------------------

def tumbling_min_job(lines: DataFrame, folder: str, size: str = "15 seconds", delay: str = "1 hour") -> None:
    """Per sensor and tumbling event-time window: lowest temperature and last-arrived ts.

    A window is emitted once the watermark passes its end; readings later
    than ``delay`` are dropped.
    """
    readings = (_readings(lines).withColumn("event_time", epoch_time(F.col("ts")))
                .withWatermark("event_time", delay))
    agg = readings.groupBy("id", F.window("event_time", size)).agg(
        F.min("temperature").alias("temperature"), F.max_by("ts", "line_no").alias("ts"))
    table = BatchTable(f"{folder}/result")

    def each(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("id", F.col("window.start").alias("window_start"),
                                 F.col("window.end").alias("window_end"), "temperature", "ts"), batch_id)

    run_available_now(agg, f"{folder}/checkpoint", each)


# --- updating aggregates and upserts ---------------------------------------

def running_word_count_job(lines: DataFrame, folder: str) -> None:
    """After every batch, publish the running count of each word seen in it."""
    counts = lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))
    table = BatchTable(f"{folder}/published")
    run_available_now(counts, f"{folder}/checkpoint", table.write, output_mode="update")


def sensor_count_index_job(lines: DataFrame, folder: str, index: str = "sensor",
                           send: Callable[[DataFrame, str], None] | None = None) -> None:
    """Count CSV records per sensor and upsert one document per sensor into ``index``.

    The index is the table ``<folder>/<index>``, upserted by id. ``send(docs,
    index)`` gets each batch's documents as well, for example to pass them to
    a search service with ``eventide.sinks.index.send_bulk``; a replayed batch
    sends the same upserts again.
    """
    records = sensor.csv_records(lines.select("line_no", "line"))
    counts = records.filter(F.col("reason").isNull()).groupBy("id").agg(F.count(F.lit(1)).alias("counts"))
    table = KeyedStateTable(f"{folder}/{index}", INDEX_DOCUMENT)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch, "id", ["id", "counts"])
        table.upsert(docs, ["id"], batch_id)
        if send is not None:
            send(docs, index)

    run_available_now(counts, f"{folder}/checkpoint", each, output_mode="update")


INDEX_DOCUMENT = "id STRING, counts BIGINT, doc STRING"


def sensor_temp_upsert_job(lines: DataFrame, table: str, folder: str,
                           also: Callable[[DataFrame, int], None] | None = None) -> None:
    """After every batch, upsert each sensor's newest reading into ``table``.

    The newest reading is the one with the largest ``line_no`` so far, so a
    file that arrives late can't replace a newer reading. Replaying a batch
    upserts the same values again, which leaves the table unchanged. ``also``
    receives the (id, temp) rows of the batch's sensors as well, for example
    ``sinks.jdbc.jdbc_batch_writer(url, "sensor_temp")`` to keep a relational
    copy.
    """
    newest = KeyedStateTable(f"{folder}/newest", "id STRING, line_no BIGINT, temp DOUBLE")
    live: list[str] = []

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("id", "line_no", F.col("temperature").alias("temp")).unionByName(
            newest.read(spark, batch_id))
        newest.write(rows.groupBy("id").agg(F.max("line_no").alias("line_no"),
                                            F.max_by("temp", "line_no").alias("temp")), batch_id)
        latest = newest.read(spark, batch_id + 1).select("id", "temp")
        live.append(replace_table_contents(spark, table, merge_replacing(spark.table(table), latest, ["id"])))
        if len(live) > 1:  # the snapshot that this run wrote before is out of use
            remove_snapshot(spark, live.pop(0))
        if also is not None:
            also(latest.join(batch.select("id").distinct(), "id", "left_semi"), batch_id)

    run_available_now(_readings(lines), f"{folder}/checkpoint", each)


def bitmap_visitors_job(log: DataFrame, folder: str, seed: int = VISITOR_SEED,
                        large: int = LARGE_CAP, small: int = SMALL_CAP) -> None:
    """Hourly occupied bitmap slots, kept up to date as views arrive (late ones included).

    Streaming deduplication keeps the set of occupied (hour, slot) pairs of
    the large bitmap, so only a newly occupied slot passes it. The aggregation
    after it keeps each hour's count and the small bitmap's slots, which are
    the low bits of the large one's. After every batch, the counts of the
    hours that it touched replace their earlier ones in ``<folder>/published``.
    """
    slot = decimal_slot(F.col("user_id"), seed, large)
    occupied = (log.filter(F.col("behavior") == VIEW)
                   .select(floor_to(F.col("ts"), 3600).alias("hour"), slot.alias("slot"))
                   .dropDuplicates(["hour", "slot"]))
    totals = occupied.groupBy("hour").agg(
        F.count(F.lit(1)).alias("slots_large"),
        F.collect_set(F.col("slot").bitwiseAND(F.lit(small - 1))).alias("low_bits"))
    published = KeyedStateTable(f"{folder}/published", VISITOR_COUNTS)

    @persisted
    def each(batch: DataFrame, batch_id: int) -> None:
        published.upsert(batch.select(
            epoch_time(F.col("hour")).alias("window_start"), "slots_large",
            F.size("low_bits").cast("long").alias("slots_small")), ["window_start"], batch_id)

    run_available_now(totals, f"{folder}/checkpoint", each, output_mode="update")


VISITOR_COUNTS = "window_start TIMESTAMP, slots_large BIGINT, slots_small BIGINT"


# --- the jobs over the raw tables -------------------------------------------

def sensor_lines_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "sensor_lines_stream_ingest")
    ingest_sensor_lines(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/readings").rows(spark, "line_no BIGINT, id STRING, ts BIGINT, temperature DOUBLE")


def kafka_sensor_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic dump of ``base_dir`` replayed as the message stream."""
    folder = new_run_dir(spark, "kafka_sensor_ingest")
    ingest_sensor_messages(stream_table(spark, base_dir, "sensor_feed"), folder)
    return BatchTable(f"{folder}/readings").rows(
        spark, "partition INT, offset BIGINT, id STRING, ts BIGINT, temperature DOUBLE, timestamp TIMESTAMP")


def running_min_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "running_min_stream")
    running_min_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/result").rows(spark, "line_no BIGINT, id STRING, ts BIGINT, temperature DOUBLE")


def previous_value_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "previous_value_stream")
    previous_value_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/result").rows(
        spark, "line_no BIGINT, id STRING, ts BIGINT, temperature DOUBLE, prev_temperature DOUBLE, "
               "running_min DOUBLE")


def count_window_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "count_window_stream")
    count_window_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/result").rows(
        spark, "id STRING, window_no BIGINT, ts BIGINT, temperature DOUBLE").select(
        "id", "window_no", "ts", "temperature")


def score_window_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "score_window_stream")
    score_window_job(stream_table(spark, base_dir, "subject_scores"), folder)
    return BatchTable(f"{folder}/result").rows(
        spark, "student STRING, window_no BIGINT, last_subject STRING, total BIGINT, mean DOUBLE")


def recent_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "recent_history_stream")
    recent_history_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return BatchTable(f"{folder}/result").rows(spark, "line_no BIGINT, id STRING, recent ARRAY<DOUBLE>")


def tumbling_min_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest temperature per sensor and fifteen seconds, the last windows included."""
    folder = new_run_dir(spark, "tumbling_min_stream")
    lines = closable(stream_table(spark, base_dir, "sensor_lines"), folder)
    tumbling_min_job(lines, folder)
    close_stream(lines, folder, line=f"end,{END_OF_TIME},0")
    tumbling_min_job(lines, folder)
    return BatchTable(f"{folder}/result").rows(
        spark, "id STRING, window_start TIMESTAMP, window_end TIMESTAMP, temperature DOUBLE, ts BIGINT")


def running_word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "running_word_count_stream")
    running_word_count_job(stream_table(spark, base_dir, "text_lines"), folder)
    return BatchTable(f"{folder}/published").latest(spark, ["word"], "word STRING, cnt BIGINT")


def sensor_count_index(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "sensor_count_index")
    sensor_count_index_job(stream_table(spark, base_dir, "sensor_lines"), folder)
    return KeyedStateTable(f"{folder}/sensor", INDEX_DOCUMENT).current(spark)


def sensor_temp_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert into a ``sensor_temp`` table declared over ``base_dir``'s table for this run."""
    folder = new_run_dir(spark, "sensor_temp_upsert_stream")
    with declared_for_now(spark, "sensor_temp", SENSOR_TEMP, table_path(base_dir, "sensor_temp")) as table:
        sensor_temp_upsert_job(stream_table(spark, base_dir, "sensor_lines"), table, folder)
        return contents(spark, table_location(spark, table), SENSOR_TEMP)


def unique_visitors_bitmap_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "unique_visitors_bitmap_stream")
    bitmap_visitors_job(stream_table(spark, base_dir, "behavior_log"), folder)
    return KeyedStateTable(f"{folder}/published", VISITOR_COUNTS).current(spark)


# DuckDB statements for the final results of the jobs whose batch twins do not
# already state them.
SENSOR_COUNT_INDEX_SQL = CSV_RECORDS_SQL + """
SELECT id, count(*) AS counts, CAST(json_object('id', id, 'counts', count(*)) AS VARCHAR) AS doc
FROM records GROUP BY id
"""
