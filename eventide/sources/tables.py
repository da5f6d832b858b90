"""Declared schemas of the raw tables and typed readers for them.

Schemas are always declared, never inferred: a reader that infers types from
data silently changes a job when the data changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import apply_runtime_defaults, table_path

# User actions on a shop, one row per action, in arrival order.
BEHAVIOR_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

# User actions on a second shop, with the position at which each arrived.
BEHAVIOR_FEED = T.StructType([T.StructField("arrival_no", T.LongType()), *BEHAVIOR_LOG])

# Raw CSV text lines from sensor gateways, one row per physical line.
SENSOR_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Messages of a topic as a Kafka source delivers them.
SENSOR_FEED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Latest known temperature per sensor (the upsert target).
SENSOR_TEMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

# Lines of plain-text files.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One score per student and subject, in arrival order.
SUBJECT_SCORES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("student", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("score", T.IntegerType()),
])

# Score entries per class, in arrival order.
CLASS_SCORES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("student", T.StringType()),
    T.StructField("score", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": BEHAVIOR_LOG,
    "behavior_feed": BEHAVIOR_FEED,
    "sensor_lines": SENSOR_LINES,
    "sensor_feed": SENSOR_FEED,
    "sensor_temp": SENSOR_TEMP,
    "text_lines": TEXT_LINES,
    "subject_scores": SUBJECT_SCORES,
    "class_scores": CLASS_SCORES,
}


# A backlog is taken in batches of this many files, so that no batch is unbounded.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Event times are epoch seconds in UTC and results render times in UTC, so
    reading also pins the session time zone to UTC.
    """
    apply_runtime_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read table ``name`` as a stream of arriving Parquet files, the oldest first.

    The path is a pattern so that a table stored as one file or as a folder of
    files that keep arriving is read the same way.
    """
    apply_runtime_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_pattern(table_path(base_dir, name)))


def stream_pattern(path: str) -> str:
    """File-source pattern that matches exactly ``path``, whether it is a file or a folder.

    The file source lists a single file only through a pattern, so the last
    character stands in brackets. Neighbours such as ``<path>.bak`` don't match.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
