"""Upserting keyed rows into a table that has no declared key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import shared_dir


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str,
                   values: Sequence[str]) -> DataFrame:
    """Each key's ``values`` on its row with the largest ``order``.

    ``max_by`` combines map-side, so a key with very many rows costs one
    partial row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def merge_replacing(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with every row of an updated key replaced by that key's update row.

    Rows of keys without an update stay exactly as they were, repeated keys
    included. The anti join lets AQE pick a broadcast when the updates turn
    out small at run time and a shuffle join otherwise; nothing is broadcast
    on a guess.
    """
    kept = current.join(updates.select(*keys).distinct(), on=list(keys), how="left_anti")
    return kept.unionByName(updates.select(*current.columns))


def declare_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Declare an external Parquet table ``name`` at ``location`` if it does not exist."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


@contextmanager
def declared_for_now(spark: SparkSession, name: str, schema: StructType, location: str) -> Iterator[str]:
    """A table over ``location`` under a name of its own, forgotten afterwards.

    Only the catalog entry goes: the table is external, so all files stay.
    """
    unique = f"{name}_{uuid.uuid4().hex[:12]}"
    declare_table(spark, unique, schema, location)
    try:
        yield unique
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {unique}")


def contents(spark: SparkSession, snapshot: str, schema: StructType) -> DataFrame:
    """The rows of a snapshot that ``replace_table_contents`` has written."""
    return spark.read.schema(schema).parquet(snapshot)


def replace_table_contents(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Make ``rows`` the new contents of external table ``name``.

    The rows are written to a new snapshot folder under the shared folder;
    only when that write has committed is the table pointed at it, a single
    catalog update. A failed run therefore leaves the old contents, and a
    reader never sees a half-written table. Returns the snapshot location.
    """
    snapshot = f"{shared_dir(spark)}/eventide/tables/{name.replace('.', '/')}/snapshot-{uuid.uuid4().hex}"
    rows.write.parquet(snapshot)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
    spark.sql(f"REFRESH TABLE {name}")
    return snapshot


def table_location(spark: SparkSession, name: str) -> str:
    """Where the files of external table ``name`` are now."""
    return spark.sql(f"DESCRIBE FORMATTED {name}").filter("col_name = 'Location'").first()["data_type"]


def remove_snapshot(spark: SparkSession, snapshot: str) -> None:
    """Delete a snapshot that ``replace_table_contents`` returned in this run and a newer one has replaced."""
    path = spark._jvm.org.apache.hadoop.fs.Path(snapshot)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def upsert_table(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` (one row per key) into table ``name``; returns the new table."""
    merged = merge_replacing(spark.table(name), updates, keys)
    replace_table_contents(spark, name, merged)
    return spark.table(name)
