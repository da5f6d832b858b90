"""Search-index sink: one JSON document per id, upserted.

Documents are written as bulk actions of the Elasticsearch-compatible
``_bulk`` API: an ``update`` action naming the index and the document id,
followed by ``{"doc": ..., "doc_as_upsert": true}``. Upserting by id makes a
retried or replayed write leave one document per id.

Payloads are built with Spark expressions and sent from the executors, one
request per slice of a partition, so nothing passes through the driver.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_code_with_tasks

ship_code_with_tasks()


def documents(rows: DataFrame, id_col: str, fields: list[str]) -> DataFrame:
    """Add ``doc``: the JSON object of ``fields`` (in that order)."""
    return rows.withColumn("doc", F.to_json(F.struct(*[F.col(f) for f in fields])))


def bulk_lines(docs: DataFrame, index: str, id_col: str, doc_col: str = "doc") -> DataFrame:
    """One ``action`` line and one ``source`` line per document, as a column pair."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).cast("string").alias("_id")).alias("update")))
    source = F.concat(F.lit('{"doc":'), F.col(doc_col), F.lit(',"doc_as_upsert":true}'))
    return docs.select(action.alias("action"), source.alias("source"))


def _post(url: str, body: bytes, timeout: float = 30.0) -> None:
    request = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if response.status >= 300:
            raise RuntimeError(f"bulk request failed with status {response.status}")


def send_bulk(docs: DataFrame, base_url: str, index: str, id_col: str, batch_size: int = 500,
              transport: Callable[[str, bytes], None] | None = None) -> None:
    """Send documents to ``{base_url}/_bulk`` from the executors.

    ``transport(url, body)`` performs one request; the default posts over
    HTTP. A failed request fails the task, and Spark's retry re-sends the same
    upserts, which is harmless.
    """
    url = base_url.rstrip("/") + "/_bulk"
    send = transport or _post

    def per_partition(rows: Iterable) -> None:
        chunk: list[str] = []
        for row in rows:
            chunk.append(row["action"])
            chunk.append(row["source"])
            if len(chunk) >= 2 * batch_size:
                send(url, ("\n".join(chunk) + "\n").encode("utf-8"))
                chunk = []
        if chunk:
            send(url, ("\n".join(chunk) + "\n").encode("utf-8"))

    bulk_lines(docs, index, id_col).foreachPartition(per_partition)
