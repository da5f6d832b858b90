"""What a stream reads, what it refuses to go on without, and which numbers count as readings."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide.functions.parsing import csv_fields, decimal_number, strip_control
from eventide.sources.tables import stream_table
from eventide.sources.text import read_text_files
from eventide.streaming.jobs import OrderError, _check_rising
from eventide.streaming.runner import KeyedStateTable


@pytest.mark.parametrize("single_file", [False, True])
def test_a_stream_reads_only_the_named_table(spark, tmp_path, single_file):
    rows = lambda n: spark.createDataFrame([(n, "f", "x")], "line_no long, file_name string, line string").coalesce(1)
    rows(1).write.parquet(f"{tmp_path}/made")
    rows(2).write.parquet(f"{tmp_path}/sensor_lines.parquet.bak")
    part = next((tmp_path / "made").glob("part-*"))
    part.rename(tmp_path / "sensor_lines.parquet") if single_file else (tmp_path / "made").rename(tmp_path / "sensor_lines.parquet")
    query = (stream_table(spark, str(tmp_path), "sensor_lines").writeStream.format("memory").queryName("named_table")
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r.line_no for r in spark.table("named_table").collect()] == [1]


def test_missing_state_is_an_error_after_the_first_batch(spark, tmp_path):
    state = KeyedStateTable(str(tmp_path / "state"), "id string, last long")
    assert state.read(spark, 0).count() == 0
    with pytest.raises(AnalysisException):
        state.read(spark, 7)


def test_a_place_that_comes_twice_in_one_batch_is_an_error(spark):
    batch = spark.createDataFrame([("s1", 1), ("s1", 2), ("s1", 2)], "id string, line_no long")
    with pytest.raises(OrderError, match="line_no 2"):
        _check_rising(batch, spark.createDataFrame([], "id string, line_no long"), "id", "line_no")


def test_csv_records_of_any_length(spark):
    texts = ['a,1,2', '"a,b","x""y",', 'a"b,c,1', '"open,1,2', '""', '"a"b,"",c', ",".join(['"q,q"'] * 20_000), '"' + "long, " * 50_000 + '",1,2']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_fields(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["a", "1", "2"], ["a,b", 'x"y', ""], ['a"b', "c", "1"], ['"open', "1", "2"], [""], ['"a"b', "", "c"],
                                    ["q,q"] * 20_000, ["long, " * 50_000, "1", "2"]]


def test_file_names_stay_as_they_are(spark, tmp_path):
    lines = spark.createDataFrame([("007", "a"), ("7", "b"), ("1e3", "c")], "file_name string, line string")
    lines.write.partitionBy("file_name").text(f"{tmp_path}/files")
    got = {tuple(r) for r in read_text_files(spark, f"{tmp_path}/files").collect()}
    assert got == {("007", "a"), ("7", "b"), ("1e3", "c")}


def test_decimal_numbers_and_control_characters(spark):
    texts = spark.createDataFrame([(t,) for t in ("21.5\x7f", "\x85 -3 ", "Infinity", "-Infinity", "1e3")], "t string")
    got = [r[0] for r in texts.select(decimal_number(strip_control(texts.t))).collect()]
    assert got == [21.5, -3.0, None, None, 1000.0]
