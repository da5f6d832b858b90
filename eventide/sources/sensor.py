"""Typed sensor readings from raw text lines, CSV records and topic messages.

Three ingestion rules, all plain column expressions (no per-row Python):

- *line rule* (``parse_lines``): split at every comma; at least three fields;
  field 2 a whole number and field 3 a decimal number (``NaN`` allowed), both
  read after stripping surrounding whitespace and control characters; further
  fields are ignored; the id is field 1 exactly as written.
- *CSV record rule* (``csv_records``): a headerless CSV record with exactly
  three fields (quotes removed); an empty ts or temperature gives null;
  empty lines are skipped.
- *message rule* (``decode_messages``): a topic message whose body is valid
  UTF-8 text passing the line rule.

Each parser returns every input row with a ``reason`` column: null for
accepted rows, otherwise why the row was set aside. ``accepted`` and
``rejected`` split the two, so a job can write readings and a quarantine
table from one read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import csv_fields, decimal_number, strip_control, whole_number

READING_COLUMNS = ["line_no", "id", "ts", "temperature"]


def _line_rule(text: Column) -> tuple[Column, Column, Column, Column]:
    """(id, ts, temperature, reason) for one text line under the line rule."""
    fields = F.split(text, ",", -1)
    ts_text = strip_control(F.get(fields, 1))
    temp_text = strip_control(F.get(fields, 2))
    ts = whole_number(ts_text)
    temperature = decimal_number(temp_text)
    reason = (F.when(text == "", F.lit("empty line"))
               .when(F.size(fields) < 3, F.lit("fewer than three fields"))
               .when(ts.isNull(), F.lit("ts is not a whole number"))
               .when(temperature.isNull(), F.lit("temperature is not a decimal number")))
    return F.get(fields, 0), ts, temperature, reason


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Apply the line rule; adds ``id``, ``ts``, ``temperature`` and ``reason``."""
    rid, ts, temperature, reason = _line_rule(F.col(line_col))
    return lines.select("*", reason.alias("reason"), rid.alias("id"), ts.alias("ts"),
                        temperature.alias("temperature"))


def csv_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Apply the CSV record rule for the table ``(id STRING, ts BIGINT, temperature DOUBLE)``.

    Empty lines are skipped, as a CSV reader skips them. A record needs exactly
    three fields; ts and temperature are stripped of surrounding whitespace
    and control characters, an empty one reads as null.
    """
    text = F.col(line_col)
    fields = csv_fields(text)
    ts_text = strip_control(F.get(fields, 1))
    temp_text = strip_control(F.get(fields, 2))
    ts = F.when(ts_text != "", whole_number(ts_text))
    temperature = F.when(temp_text != "", decimal_number(temp_text))
    reason = (F.when(F.size(fields) != 3, F.lit("not exactly three fields"))
               .when((ts_text != "") & ts.isNull(), F.lit("ts is not a whole number"))
               .when((temp_text != "") & temperature.isNull(), F.lit("temperature is not a decimal number")))
    return (lines.filter(text != "")
                 .select("*", reason.alias("reason"), F.get(fields, 0).alias("id"),
                         F.when(reason.isNull(), ts).alias("ts"),
                         F.when(reason.isNull(), temperature).alias("temperature")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Apply the message rule to topic messages (Kafka source schema).

    Adds ``id``, ``ts``, ``temperature`` and ``reason``. ``ts`` is kept as
    written, whatever its unit.
    """
    text = F.col("value").cast("string")
    valid = F.expr("is_valid_utf8(cast(value as string))")
    rid, ts, temperature, line_reason = _line_rule(text)
    reason = (F.when(F.col("value").isNull(), F.lit("null body"))
               .when(~valid, F.lit("body is not valid UTF-8"))
               .otherwise(line_reason))
    return messages.select("*", reason.alias("reason"), rid.alias("id"), ts.alias("ts"),
                           temperature.alias("temperature"))


def accepted(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that passed their rule, as typed readings."""
    return parsed.filter(F.col("reason").isNull()).select(*(columns or READING_COLUMNS))


def rejected(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that failed their rule, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*columns, "reason")


def readings(lines: DataFrame) -> DataFrame:
    """Accepted readings (line_no, id, ts, temperature) of sensor lines under the line rule."""
    return accepted(parse_lines(lines.select("line_no", "line")))
