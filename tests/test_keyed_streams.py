"""Order-sensitive stream jobs carry per-key state across batches and restarts.

The sensor lines are made up for the test: a hot sensor in every batch, a
sensor that skips a batch, NaN readings and a rejected line. They arrive
as three files, one per micro-batch, over two runs of each job.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.sources.tables import SENSOR_LINES
from eventide.streaming.jobs import previous_value_job, running_min_job
from eventide.streaming.runner import BatchTable


def _files():
    files, no = [], 0
    for part in range(3):
        lines = []
        for i in range(40):
            sid = "hot" if i % 4 else ("b" if part != 1 else "hot")
            temp = "NaN" if (i + part) % 9 == 0 else f"{(i * 7 + part * 5) % 23 - 11}.25"
            lines.append((no, "f.csv", f"{sid},{1000 + no},{temp}"))
            no += 1
        lines.append((no, "f.csv", "c,oops,1.0"))
        no += 1
        files.append(lines)
    return files


def _run(spark, job, tmp_path):
    inputs, folder = str(tmp_path / "in"), str(tmp_path / "job")
    files = _files()

    def stream():
        return (spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", "1")
                     .parquet(os.path.join(inputs, "part-*")))

    for i, lines in enumerate(files[:2]):
        spark.createDataFrame(lines, SENSOR_LINES).coalesce(1).write.parquet(os.path.join(inputs, f"part-{i}"))
    job(stream(), folder)
    spark.createDataFrame(files[2], SENSOR_LINES).coalesce(1).write.parquet(os.path.join(inputs, "part-2"))
    job(stream(), folder)
    readings = [(no, text.split(",")[0], int(text.split(",")[1]), float(text.split(",")[2]))
                for lines in files for no, _, text in lines if "oops" not in text]
    rows = spark.createDataFrame(readings, "line_no long, id string, ts long, temperature double")
    result = BatchTable(f"{folder}/result")
    assert result.read(spark).select("batch_id").distinct().count() == 3
    return result.rows(spark), rows


def _norm(rows):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def test_running_min_stream_over_batches(spark, tmp_path):
    got, rows = _run(spark, running_min_job, tmp_path)
    w = Window.partitionBy("id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    low = F.min(F.struct("temperature", "line_no", "ts")).over(w)
    want = rows.select("line_no", "id", low.alias("m")).select(
        "line_no", "id", F.col("m.ts").alias("ts"), F.col("m.temperature").alias("temperature"))
    assert _norm(got.select("line_no", "id", "ts", "temperature").collect()) == _norm(want.collect())


def test_previous_value_stream_over_batches(spark, tmp_path):
    got, rows = _run(spark, previous_value_job, tmp_path)
    order = Window.partitionBy("id").orderBy("line_no")
    want = rows.select("line_no", "id", "ts", "temperature",
                       F.lag("temperature").over(order).alias("prev_temperature"),
                       F.min("temperature").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        .alias("running_min"))
    cols = ["line_no", "id", "ts", "temperature", "prev_temperature", "running_min"]
    assert _norm(got.select(*cols).collect()) == _norm(want.collect())


def test_count_window_stream_over_batches(spark, tmp_path):
    from eventide.streaming.jobs import count_window_job

    got, rows = _run(spark, lambda stream, folder: count_window_job(stream, folder, n=7), tmp_path)
    order = Window.partitionBy("id").orderBy("line_no")
    numbered = rows.withColumn("window_no", ((F.row_number().over(order) - 1) / 7).cast("long"))
    want = (numbered.groupBy("id", "window_no")
                    .agg(F.count(F.lit(1)).alias("c"), F.max_by("ts", "line_no").alias("ts"),
                         F.min("temperature").alias("temperature"))
                    .filter("c = 7").drop("c"))
    cols = ["id", "window_no", "ts", "temperature"]
    assert _norm(got.select(*cols).collect()) == _norm(want.select(*cols).collect())
