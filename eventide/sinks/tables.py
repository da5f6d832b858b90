"""Writing results as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_run_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    Spark writes through a commit protocol: task output goes to attempt
    folders and is committed only when the job succeeds, so a failed or
    retried task never leaves partial rows behind.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back.

    Used where a job's result is a table that dashboards and later jobs read;
    reading it back also cuts the lineage of the returned DataFrame.
    """
    path = new_run_dir(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)
