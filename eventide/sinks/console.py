"""Printing results for a person to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LABEL = "label"
ALL_ROWS = 2**31 - 16  # the most that Spark prints


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """``df`` with a leading constant ``label`` column when a label is given."""
    if label is None:
        return df
    return df.select(F.lit(label).alias(LABEL), *df.columns)


def print_rows(df: DataFrame, label: str | None = None, rows: int = ALL_ROWS) -> None:
    """Print a table, or its first ``rows`` rows, optionally labelled."""
    labelled(df, label).show(rows, truncate=False)


def print_stream(df: DataFrame, checkpoint: str, label: str | None = None,
                 output_mode: str = "append") -> StreamingQuery:
    """Print each micro-batch of a stream to the driver's standard output.

    Meant for watching a job; every batch is sent to the driver, so use it on
    small results (aggregates, samples), never on the full input.
    """
    return (labelled(df, label).writeStream.format("console").option("truncate", "false").option("numRows", ALL_ROWS)
              .outputMode(output_mode).option("checkpointLocation", checkpoint).start())
