"""Writing results to a relational database over JDBC.

Rows are written by the executors, each partition over its own connection,
so ``connections`` bounds how many the database sees at once. The JDBC
driver of the database must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "append", connections: int = 8, batch_size: int = 1000) -> None:
    """Write ``df`` into ``table``.

    ``mode="append"`` adds rows; ``mode="overwrite"`` replaces the contents
    (with ``truncate`` so the table's definition and grants stay).
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
                .option("numPartitions", str(connections)).option("batchsize", str(batch_size))
                .option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_batch_writer(url: str, table: str, properties: Mapping[str, str] | None = None,
                      connections: int = 8) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to ``table``.

    The rows keep exactly the batch's columns, which must be those of the
    table. A batch replayed after a failure is appended again, so the table
    needs a unique key, or readers that drop repeated rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(batch, url, table,
                   properties, mode="append", connections=connections)
    return write
