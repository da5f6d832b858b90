"""Spark session settings and shared output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Streaming state (window counts, per-key state) grows with the data. RocksDB
# keeps it on local disk with a bounded memory footprint, and changelog
# checkpointing uploads only each batch's changes instead of whole snapshots.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # would look up every key before writing it
}

# Settings every job relies on: UTC so that epoch-second times render the same
# on every machine, AQE so that shuffle partitions coalesce and skewed joins
# split at run time.
SESSION_DEFAULTS = {
    **STREAMING_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings that results depend on (time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_streaming_defaults(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose another one.

    Only the built-in default is replaced, so a provider set on purpose
    stays. A query restarted from a checkpoint keeps the provider recorded
    there.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        for k, v in STREAMING_DEFAULTS.items():
            spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    never fall back to a machine-local temporary folder: a cluster must name a
    shared folder, and tests set one explicitly.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs (for example with SparkContext.setCheckpointDir)")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def ship_code_with_tasks() -> None:
    """Send this package's Python functions to executors by value.

    State functions and partition writers run in Python workers on the
    executors. Registering the package with cloudpickle makes Spark ship
    their code inside each task, so executors need no copy of the package
    installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["eventide"])
