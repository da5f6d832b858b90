"""Console and JDBC writers.

No database is available to the tests, so the JDBC test replaces the writer
with one that records what it would have written.
"""

from __future__ import annotations

from eventide.sinks import console, jdbc


def test_print_rows_labels_every_row(spark, capsys):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, cnt long")
    console.print_rows(df, label="counts")
    out = capsys.readouterr().out
    assert "label" in out.splitlines()[1]
    assert out.count("counts") == 2


def test_print_rows_prints_them_all(spark, capsys):
    console.print_rows(spark.range(25), label="row")
    assert capsys.readouterr().out.count("row") == 25


def test_jdbc_batch_writer_keeps_the_columns_of_the_table(spark, monkeypatch):
    seen = []

    def record(df, url, table, properties, mode, connections):
        seen.append((sorted(tuple(r) for r in df.collect()), url, table, mode, connections))

    monkeypatch.setattr(jdbc, "write_jdbc", record)
    # The URL and user are made up for the test; nothing connects to them.
    write = jdbc.jdbc_batch_writer("jdbc:example://db/test", "sensor_temp", {"user": "u"}, connections=2)
    write(spark.createDataFrame([("s1", 1.5)], "id string, temp double"), 7)
    assert seen == [([("s1", 1.5)], "jdbc:example://db/test", "sensor_temp", "append", 2)]
