"""Running streaming jobs and their exactly-once batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.upsert import merge_replacing
from eventide.session import apply_streaming_defaults

BATCH_COL = "batch_id"


class OrderError(ValueError):
    """A key's rows arrived with an order value that does not rise past its earlier rows."""


class BatchTable:
    """A table written once per micro-batch, one folder per batch id.

    A batch writes its rows to ``<path>/batch_id=<id>`` with overwrite, so a
    batch that is replayed after a failure replaces its own earlier output
    instead of adding to it: together with the query checkpoint, every batch
    lands exactly once. Readers see all batches through the ``batch_id``
    partition column.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, {BATCH_COL} BIGINT")
        return reader.parquet(self.path)

    def rows(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All rows of all batches, without the batch column."""
        return self.read(spark, schema).drop(BATCH_COL)

    def latest(self, spark: SparkSession, keys: list[str], schema: str | None = None) -> DataFrame:
        """Per key, the row written by the latest batch (an upserted view of the log)."""
        df = self.read(spark, schema)
        w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
        return (df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                  .drop("_r", BATCH_COL))


def run_available_now(stream: DataFrame, checkpoint: str,
                      each_batch: Callable[[DataFrame, int], None] | None = None,
                      output_mode: str = "append", query_name: str | None = None, by_clock: bool = False) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Starting again with the same checkpoint resumes after the last committed
    batch, so a stopped job neither loses nor repeats input. ``by_clock`` says that the
    job keeps state for a time by the clock.
    """
    apply_streaming_defaults(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode)
                    .option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if each_batch is not None:
        writer = writer.foreachBatch(each_batch)
    # Such state always asks for one more batch, so the query would never stop.
    more = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = stream.sparkSession.conf.get(more)
    stream.sparkSession.conf.set(more, "false" if by_clock else before)
    try:
        query = writer.start()
    finally:
        stream.sparkSession.conf.set(more, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")
    return query


END_OF_TIME = 253_370_764_800  # the year 9999 in epoch seconds


def closable(stream: DataFrame, folder: str) -> DataFrame:
    """The stream, which ``close_stream`` can end with a last row.

    Event time stands still when finite input ends, and what it has not passed
    would never be emitted. A last row far in the future lets it pass everything.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(f"{folder}/closing/open")
    return stream.unionByName(spark.readStream.schema(stream.schema).parquet(f"{folder}/closing/*"))


def close_stream(stream: DataFrame, folder: str, **last: object) -> None:
    """Add the last row to a ``closable`` stream; the next run of its job reads it. Columns not named are null."""
    row = tuple(last.get(c) for c in stream.columns)
    stream.sparkSession.createDataFrame([row], stream.schema).write.mode("overwrite").parquet(f"{folder}/closing/end")


class KeyedStateTable:
    """Per-key state carried from one micro-batch to the next, as a small table.

    Batch ``b`` reads the state written by batch ``b - 1`` and writes its own.
    The two live versions go to alternating folders (``<path>/0``, ``<path>/1``),
    each stamped with the batch that wrote it. A batch replayed after a
    failure therefore still finds its predecessor's state intact, and writes
    the same new state again. The table holds one row per key (or a few), not
    the key's history.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % 2}"

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state left by batch ``batch_id - 1`` (empty before the first batch).

        Missing state after the first batch is an error: going on without it
        would silently restart every key.
        """
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        prev = spark.read.schema(f"{self.schema}, {BATCH_COL} BIGINT").parquet(self._folder(batch_id - 1))
        stamps = [r[0] for r in prev.select(BATCH_COL).distinct().limit(2).collect()]
        if stamps and stamps != [batch_id - 1]:
            raise RuntimeError(f"state for batch {batch_id} expected from batch {batch_id - 1}, found {stamps}")
        return prev.drop(BATCH_COL)

    def newest_batch(self, spark: SparkSession) -> int:
        """The batch that wrote last (the table must not have become empty)."""
        stamps = spark.read.schema(f"{BATCH_COL} BIGINT").option("recursiveFileLookup", "true").parquet(self.path)
        newest = stamps.agg(F.max(BATCH_COL)).first()[0]
        return -1 if newest is None else newest

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as the last batch left it."""
        return self.read(spark, self.newest_batch(spark) + 1)

    def upsert(self, updates: DataFrame, keys: list[str], batch_id: int) -> None:
        """Replace the rows of the keys in ``updates``; a replayed batch does the same again."""
        self.write(merge_replacing(self.read(updates.sparkSession, batch_id), updates, keys), batch_id)

    def write(self, state: DataFrame, batch_id: int) -> None:
        state.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            self._folder(batch_id))


def persisted(each_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function so that the batch is read and parsed once.

    Functions that run several actions over a batch would otherwise read it
    from the source again for each one. The cache spills to disk when a
    batch does not fit in memory, and it is released after the batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            each_batch(batch, batch_id)
        finally:
            batch.unpersist()
    return run
