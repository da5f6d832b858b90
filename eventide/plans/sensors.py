"""Sensor jobs: ingestion, running minimum, per-sensor state, windows and upserts.

Readings are the lines of ``sensor_lines`` accepted by the line rule (see
``eventide.sources.sensor``), ordered per sensor by ``line_no``. The id is
compared exactly as written. Temperatures order with NaN above every number,
which is Spark's own ordering of doubles, so ``min`` skips NaN unless a group
has nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_time
from eventide.operators import scan
from eventide.operators.changelog import replacement_changelog, running_count_changelog
from eventide.operators.upsert import (contents, declared_for_now, latest_per_key, merge_replacing,
                                       replace_table_contents, upsert_table)
from eventide.operators.windows import (count_windows, fold_count_windows, gap_sessions, sliding_aggregate,
                                        tumbling_start)
from eventide.session import new_run_dir, table_path
from eventide.sinks.tables import materialize, write_table
from eventide.sources import sensor
from eventide.sources.tables import SENSOR_TEMP, read_table

READING = ["line_no", "id", "ts", "temperature"]


def sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted readings of ``sensor_lines`` (line_no, id, ts, temperature)."""
    return sensor.readings(read_table(spark, base_dir, "sensor_lines"))


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from raw sensor lines, with rejected lines quarantined.

    One read of the lines is parsed once; accepted readings and the
    quarantine (line_no, file_name, line, reason) are written as two tables,
    and the readings table is returned.
    """
    parsed = sensor.parse_lines(read_table(spark, base_dir, "sensor_lines"))
    run = new_run_dir(spark, "parse_sensor_lines")
    return write_readings_and_quarantine(spark, parsed, run, ["line_no", "file_name", "line"])


def write_readings_and_quarantine(spark: SparkSession, parsed: DataFrame, run: str,
                                  quarantine_cols: list[str]) -> DataFrame:
    """Write accepted rows to ``run/readings`` and rejected ones to ``run/quarantine``.

    The parsed rows are written once to a staging table partitioned by
    outcome, so the source is read and parsed a single time whatever the
    number of outputs; both tables are then plain folders of that write.
    """
    staged = parsed.select(*READING, *[c for c in quarantine_cols if c not in READING], "reason",
                           F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"))
    write_table(staged, f"{run}/parsed", partition_by=["outcome"])
    both = spark.read.parquet(f"{run}/parsed")
    write_table(both.filter(F.col("outcome") == "accepted").select(*READING), f"{run}/readings")
    write_table(both.filter(F.col("outcome") == "rejected").select(*quarantine_cols, "reason"),
                f"{run}/quarantine")
    return spark.read.parquet(f"{run}/readings")


def register_sensor_csv_table(spark: SparkSession, base_dir: str, name: str = "sensor_csv") -> DataFrame:
    """Declare the sensor lines as a headerless CSV table and register it for SQL.

    Returns the quarantine of rejected records (line_no, line, reason).
    """
    records = sensor.csv_records(read_table(spark, base_dir, "sensor_lines").select("line_no", "line"))
    records.filter(F.col("reason").isNull()).select(*READING).createOrReplaceTempView(name)
    return records.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def sensor_csv_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted CSV records of the sensor table, read back by name through SQL.

    The rejected records are written as table ``sensor_csv_quarantine`` (line_no,
    line, reason) under the shared folder.
    """
    materialize(spark, register_sensor_csv_table(spark, base_dir, "sensor_csv"), "sensor_csv_quarantine")
    return spark.sql("SELECT line_no, id, ts, temperature FROM sensor_csv")


def sensor_count_changelog(spark: SparkSession, base_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Changelog of the running record count of one sensor, through SQL.

    The filter on the id runs in SQL before any grouping; the running count is
    a balanced prefix scan over line_no, so the one sensor's rows are not
    funnelled into a single task.
    """
    register_sensor_csv_table(spark, base_dir, "sensor_csv")
    records = spark.sql("SELECT id, line_no FROM sensor_csv WHERE id = :sensor_id",
                        args={"sensor_id": sensor_id})
    return running_count_changelog(records, "id", "line_no")


def running_min_rows(readings: DataFrame, width: int = scan.DEFAULT_WIDTH,
                     exclusive_out: str | None = None) -> DataFrame:
    """Add ``_min``: the struct (temperature, line_no, ts) of the lowest reading so far."""
    lowest = F.struct("temperature", "line_no", "ts")
    return scan.running(readings, "id", "line_no", "min", value=lowest, out="_min",
                        width=width, exclusive_out=exclusive_out)


def running_min_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the sensor's lowest reading so far, beside a raw copy of all readings.

    The readings are parsed once and written unchanged to a raw table; the
    running minimum is computed from that table and written as a second one.
    """
    run = new_run_dir(spark, "running_min_reading")
    write_table(sensor_readings(spark, base_dir), f"{run}/raw")
    raw = spark.read.parquet(f"{run}/raw")
    result = running_min_rows(raw).select("line_no", "id", F.col("_min.ts").alias("ts"),
                                          F.col("_min.temperature").alias("temperature"))
    write_table(result, f"{run}/running_min")
    return spark.read.parquet(f"{run}/running_min")


def running_min_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of each sensor's current minimum reading."""
    rows = running_min_rows(sensor_readings(spark, base_dir), exclusive_out="_before")
    return replacement_changelog(rows, "id", "line_no", "_min", "_before",
                                 {"min_line_no": "line_no", "ts": "ts", "temperature": "temperature"})


def sensor_previous_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the sensor's previous temperature and running minimum."""
    temperature = F.col("temperature")
    return scan.together(sensor_readings(spark, base_dir), "id", "line_no", {
        "prev_temperature": ("previous", temperature), "running_min": ("min", temperature),
    }).select(*READING, "prev_temperature", "running_min")


def sensor_recent_history(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Every reading with the temperatures of the sensor's last ``k`` readings, oldest first."""
    readings = sensor_readings(spark, base_dir)
    return scan.recent(readings, "id", "line_no", F.col("temperature"), k, out="recent").select(
        "line_no", "id", "recent")


def count_window_min_reading(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per sensor, every block of ``n`` consecutive readings: lowest temperature, last reading's ts."""
    blocks = count_windows(sensor_readings(spark, base_dir), "id", "line_no", n,
                           [F.max_by("ts", "line_no").alias("ts"), F.min("temperature").alias("temperature")])
    return blocks.select("id", "window_no", "ts", "temperature")


def lower_with_last_ts(acc: Column, reading: Column) -> Column:
    """Reduce step of two readings: the lower temperature, the later reading's ts."""
    return F.struct(F.least(acc["temperature"], reading["temperature"]).alias("temperature"),
                    reading["ts"].alias("ts"))


def count_window_reduce_reading(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per sensor, every block of ``n`` readings reduced in arrival order by ``lower_with_last_ts``.

    The same result as ``count_window_min_reading``, computed through the
    general fold hook of count windows, which accepts any order-dependent
    reduce step written with column expressions.
    """
    value = F.struct("temperature", "ts")
    blocks = fold_count_windows(sensor_readings(spark, base_dir), "id", "line_no", n, value,
                                lower_with_last_ts, out="r")
    return blocks.select("id", "window_no", F.col("r.ts").alias("ts"), F.col("r.temperature").alias("temperature"))


def tumbling_min_reading(spark: SparkSession, base_dir: str, size: int = 15) -> DataFrame:
    """Per sensor and tumbling event-time window: lowest temperature, ts of the last-arrived reading."""
    r = sensor_readings(spark, base_dir)
    start = tumbling_start(F.col("ts"), size)
    grouped = r.groupBy("id", start.alias("_start")).agg(
        F.min("temperature").alias("temperature"), F.max_by("ts", "line_no").alias("ts"))
    return grouped.select("id", epoch_time(F.col("_start")).alias("window_start"),
                          epoch_time(F.col("_start") + F.lit(size)).alias("window_end"),
                          "temperature", "ts")


def session_min_reading(spark: SparkSession, base_dir: str, gap: int = 10) -> DataFrame:
    """Per sensor, sessions of readings at most ``gap`` seconds apart in ts."""
    r = sensor_readings(spark, base_dir)
    sessions = gap_sessions(
        r, "id", "ts", gap,
        partial={"readings": F.count(F.lit(1)), "temperature": F.min("temperature"),
                 "_last": F.max(F.struct("line_no", "ts"))},
        merge={"readings": F.sum, "temperature": F.min, "_last": F.max})
    return sessions.select(
        "id", epoch_time(F.col("session_start")).alias("session_start"),
        epoch_time(F.col("session_last") + F.lit(gap)).alias("session_end"),
        F.col("readings").cast("long").alias("readings"), "temperature", F.col("_last.ts").alias("ts"))


def sensor_temp_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge each sensor's latest reading into the table ``sensor_temp(id, temp)``.

    ``table`` names the target. Without it, a table over ``base_dir``'s
    ``sensor_temp`` is declared for this run only, and the merged contents are
    returned. They are written as a new snapshot, and the table is pointed at
    it only after the write commits, so a failed run leaves the old contents.
    """
    latest = latest_per_key(sensor_readings(spark, base_dir), ["id"], "line_no", ["temperature"])
    updates = latest.withColumnRenamed("temperature", "temp")
    if table is not None:
        return upsert_table(spark, table, updates, ["id"])
    with declared_for_now(spark, "sensor_temp", SENSOR_TEMP, table_path(base_dir, "sensor_temp")) as name:
        merged = merge_replacing(spark.table(name), updates, ["id"])
        return contents(spark, replace_table_contents(spark, name, merged), SENSOR_TEMP)


def feed_readings(feed: DataFrame) -> DataFrame:
    """Accepted topic messages as readings with partition, offset and message time."""
    decoded = sensor.decode_messages(feed)
    return sensor.accepted(decoded, ["partition", "offset", "id", "ts", "temperature", "timestamp"])


def sliding_arrival_min(spark: SparkSession, base_dir: str, size_s: int = 15, slide_s: int = 3) -> DataFrame:
    """Per sensor, lowest temperature per window of arrival time (15 s sliding by 3 s).

    Arrival time is the message timestamp. Messages are first reduced per
    sensor and 3-second slice, then each slice feeds its five windows.
    """
    msgs = feed_readings(read_table(spark, base_dir, "sensor_feed"))
    micros = F.unix_micros(F.col("timestamp"))
    out = sliding_aggregate(
        msgs, ["id"], micros, size_s * 1_000_000, slide_s * 1_000_000,
        partial={"temperature": F.min("temperature"), "_last": F.max(F.struct("offset", "ts"))},
        merge={"temperature": F.min, "_last": F.max},
        to_time=F.timestamp_micros, start_col="window_start", end_col="window_end")
    return out.select("id", "window_start", "window_end", "temperature", F.col("_last.ts").alias("ts"))


# DuckDB statements that state the same results over the raw tables, used to
# check the jobs above. ``READINGS_SQL`` is the line rule.
READINGS_SQL = r"""
WITH f AS (SELECT line_no, string_split(line, ',') AS p FROM sensor_lines),
g AS (SELECT line_no, p[1] AS id, len(p) AS n,
             regexp_replace(p[2], '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS ts_t,
             regexp_replace(p[3], '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS te_t FROM f),
readings AS (
  SELECT line_no, id, TRY_CAST(ts_t AS BIGINT) AS ts, TRY_CAST(te_t AS DOUBLE) AS temperature FROM g
  WHERE n >= 3 AND regexp_full_match(ts_t, '[+-]?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
    AND regexp_full_match(te_t, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')),
ranked AS (SELECT *, struct_pack(n := isnan(temperature),
                                 t := CASE WHEN isnan(temperature) THEN 0 ELSE temperature END,
                                 l := line_no, ts := ts) AS key FROM readings)
"""

PARSE_SENSOR_LINES_SQL = READINGS_SQL + "SELECT line_no, id, ts, temperature FROM readings"

RUNNING_MIN_READING_SQL = READINGS_SQL + """
, m AS (SELECT line_no, id, min(key) OVER (PARTITION BY id ORDER BY line_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM ranked)
SELECT line_no, id, k.ts AS ts, CASE WHEN k.n THEN 'NaN'::DOUBLE ELSE k.t END AS temperature FROM m
"""

RUNNING_MIN_CHANGELOG_SQL = READINGS_SQL + """
, m AS (SELECT line_no, id,
          min(key) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now,
          min(key) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM ranked),
c AS (SELECT line_no, id, true AS is_add, now AS k FROM m WHERE before IS NULL OR now <> before
      UNION ALL
      SELECT line_no, id, false AS is_add, before AS k FROM m WHERE before IS NOT NULL AND now <> before)
SELECT line_no, is_add, id, k.l AS min_line_no, k.ts AS ts,
       CASE WHEN k.n THEN 'NaN'::DOUBLE ELSE k.t END AS temperature FROM c
"""

SENSOR_PREVIOUS_VALUE_SQL = READINGS_SQL + """
, m AS (SELECT line_no, id, ts, temperature,
          lag(temperature) OVER (PARTITION BY id ORDER BY line_no) AS prev_temperature,
          min(key) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
        FROM ranked)
SELECT line_no, id, ts, temperature, prev_temperature,
       CASE WHEN k.n THEN 'NaN'::DOUBLE ELSE k.t END AS running_min FROM m
"""

SENSOR_RECENT_HISTORY_SQL = READINGS_SQL + """
SELECT line_no, id, list(temperature) OVER (PARTITION BY id ORDER BY line_no
                                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent
FROM readings
"""

COUNT_WINDOW_MIN_READING_SQL = READINGS_SQL + """
, b AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY line_no) - 1) // 10 AS window_no FROM ranked)
SELECT id, window_no, arg_max(ts, line_no) AS ts,
       CASE WHEN min(key).n THEN 'NaN'::DOUBLE ELSE min(key).t END AS temperature
FROM b GROUP BY id, window_no HAVING count(*) = 10
"""

TUMBLING_MIN_READING_SQL = READINGS_SQL + """
, b AS (SELECT *, ts - (((ts % 15) + 15) % 15) AS s FROM ranked)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 15) * 1000000) AS window_end,
       CASE WHEN min(key).n THEN 'NaN'::DOUBLE ELSE min(key).t END AS temperature,
       arg_max(ts, line_no) AS ts
FROM b GROUP BY id, s
"""

SESSION_MIN_READING_SQL = READINGS_SQL + """
, t AS (SELECT id, ts, count(*) AS c, min(key) AS k, max(line_no) AS l FROM ranked GROUP BY id, ts),
p AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 10 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY ts) AS sid FROM p)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 10) * 1000000) AS session_end, CAST(sum(c) AS BIGINT) AS readings,
       CASE WHEN min(k).n THEN 'NaN'::DOUBLE ELSE min(k).t END AS temperature, arg_max(ts, l) AS ts
FROM s GROUP BY id, sid
"""

SENSOR_TEMP_UPSERT_SQL = READINGS_SQL + """
, latest AS (SELECT id, arg_max(temperature, line_no) AS temp FROM readings GROUP BY id)
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT id, temp FROM latest
"""

# The CSV record rule: exactly three fields, quotes removed, empty ts or
# temperature read as null.
CSV_RECORDS_SQL = r"""
WITH f AS (SELECT line_no, string_split(line, ',') AS p FROM sensor_lines WHERE line <> ''),
g AS (SELECT line_no, regexp_replace(p[1], '^"(.*)"$', '\1') AS id, len(p) AS n,
             regexp_replace(regexp_replace(p[2], '^"(.*)"$', '\1'), '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS ts_t,
             regexp_replace(regexp_replace(p[3], '^"(.*)"$', '\1'), '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS te_t
      FROM f),
records AS (
  SELECT line_no, id, TRY_CAST(NULLIF(ts_t, '') AS BIGINT) AS ts, TRY_CAST(NULLIF(te_t, '') AS DOUBLE) AS temperature
  FROM g WHERE n = 3
    AND (ts_t = '' OR (regexp_full_match(ts_t, '[+-]?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL))
    AND (te_t = '' OR regexp_full_match(te_t, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')))
"""

SENSOR_CSV_TABLE_SQL = CSV_RECORDS_SQL + "SELECT line_no, id, ts, temperature FROM records"

SENSOR_COUNT_CHANGELOG_SQL = CSV_RECORDS_SQL + """
, k AS (SELECT id, row_number() OVER (ORDER BY line_no) AS k FROM records WHERE id = 'sensor_1')
SELECT CAST(1 AS BIGINT) AS change_no, true AS is_add, id, CAST(1 AS BIGINT) AS counts FROM k WHERE k = 1
UNION ALL SELECT CAST(2 * k - 2 AS BIGINT), false, id, CAST(k - 1 AS BIGINT) FROM k WHERE k > 1
UNION ALL SELECT CAST(2 * k - 1 AS BIGINT), true, id, CAST(k AS BIGINT) FROM k WHERE k > 1
"""

# The message rule over the topic dump.
MESSAGES_SQL = r"""
WITH d AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS body FROM sensor_feed
           WHERE value IS NOT NULL),
f AS (SELECT *, string_split(body, ',') AS p FROM d WHERE body IS NOT NULL),
g AS (SELECT "partition", "offset", "timestamp", p[1] AS id, len(p) AS n,
             regexp_replace(p[2], '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS ts_t,
             regexp_replace(p[3], '^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$', '', 'g') AS te_t FROM f),
messages AS (
  SELECT "partition", "offset", id, TRY_CAST(ts_t AS BIGINT) AS ts, TRY_CAST(te_t AS DOUBLE) AS temperature,
         "timestamp" FROM g
  WHERE n >= 3 AND regexp_full_match(ts_t, '[+-]?[0-9]+') AND TRY_CAST(ts_t AS BIGINT) IS NOT NULL
    AND regexp_full_match(te_t, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)'))
"""

KAFKA_SENSOR_INGEST_SQL = MESSAGES_SQL + """
SELECT "partition", "offset", id, ts, temperature, "timestamp"::TIMESTAMP AS "timestamp" FROM messages
"""

SLIDING_ARRIVAL_MIN_SQL = MESSAGES_SQL + """
, k AS (SELECT *, epoch_us("timestamp") // 3000000 AS s,
               struct_pack(n := isnan(temperature), t := CASE WHEN isnan(temperature) THEN 0 ELSE temperature END)
                 AS key FROM messages),
w AS (SELECT *, (s - i) * 3000000 AS start_us FROM k, range(0, 5) r(i))
SELECT id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 15000000) AS window_end,
       CASE WHEN min(key).n THEN 'NaN'::DOUBLE ELSE min(key).t END AS temperature,
       arg_max(ts, "offset") AS ts
FROM w GROUP BY id, start_us
"""
