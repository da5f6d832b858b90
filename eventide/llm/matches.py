"""Finding equal keys across documents, packed for the shuffle.

Operators that compare documents reduce them to 64-bit keys (hashes of word
sequences, byte strings or lines). One row per key would make the shuffle
mostly row headers, so a block of documents sends each key bucket a single row
holding arrays. A key that several documents of a block share is answered
within the block, which sends one of its occurrences on. A key that a third of
all documents hold therefore costs its bucket one entry per block, not one per
document.

The flow of an operator is:

    texts --mapInArrow--> requests --bucket--> replies --home--> texts again

``home`` is the document's own bucket: replies and texts meet there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = "bucket int, known boolean, docs binary, keys binary, marks binary"
REQUEST_ARROW = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("docs", pa.binary()), ("keys", pa.binary()), ("marks", pa.binary())])
REPLY = "home int, docs binary, marks binary"
BUCKET_TEXT = 16_000_000


def bucket_count(docs: DataFrame) -> int:
    """How many buckets keys and documents are dealt to.

    One per shuffle partition, rounded up to a prime so that regular ids spread
    evenly. Every bucket may reply to every home, so more buckets would
    mean many more and smaller replies. At least 128 keep a bucket small where
    few partitions hold much text each. A task holds a whole bucket in memory, so
    there are more where a bucket would get over ``BUCKET_TEXT`` bytes of text.
    """
    text = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(128, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text // BUCKET_TEXT))
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def with_home(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents that have an id, with the bucket where replies about them arrive."""
    return docs.where(F.col("doc_id").isNotNull()).withColumn("home", F.pmod("doc_id", F.lit(buckets)).cast("int"))


def _pack(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _rows(by: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets in the sorted ``by`` and where each one's values start and end."""
    edges = np.searchsorted(by, np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(edges))
    return used, np.append(edges[used], len(by))


def key_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of a key, from its upper half; sorted keys give sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def key_type(anyone: bool) -> type:
    """Keys travel whole where they decide, and by their lower half where they only find candidates."""
    return np.uint32 if anyone else np.uint64


def request(docs: np.ndarray, keys: np.ndarray, marks: np.ndarray | None, buckets: int) -> pa.RecordBatch | None:
    """Ask which of a block's (document, key) entries other documents have too.

    marks: 32-bit values that the reply returns for the entries found, which are
    those whose key a document with a smaller id has. Without marks, entries are
    found if any other document has the key, and the lower half of the key
    returns.
    """
    anyone = marks is None
    if not len(keys):
        return None
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    marks = (keys if anyone else marks[order]).astype(np.uint32)
    group = np.cumsum(np.append(True, keys[1:] != keys[:-1])) - 1
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    lowest, highest = docs[starts][group], docs[np.append(starts[1:], len(docs)) - 1][group]
    known = lowest != highest if anyone else docs > lowest
    ask = np.zeros(len(docs), bool)
    ask[starts] = True
    # Entries of the lowest document that are not the first of their key still need the answer.
    ask |= (docs == lowest) & ~known
    spots = key_bucket(keys, buckets)
    columns: list[list] = [[], [], [], [], []]
    for take, flag in ((ask, False), (known, True)):
        used, cuts = _rows(spots[take], buckets)
        columns[0] += used.tolist()
        columns[1] += [flag] * len(used)
        columns[2] += _pack(docs[take], cuts)
        columns[3] += _pack(keys[take].astype(key_type(anyone)), cuts) if not flag else [b""] * len(used)
        columns[4] += _pack(marks[take], cuts) if flag or not anyone else [b""] * len(used)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REQUEST_ARROW, strict=True)], schema=REQUEST_ARROW)


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The arrays packed in a binary column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def reply(docs: np.ndarray, marks: np.ndarray, buckets: int) -> pa.Table:
    """Send marks to the homes of their documents."""
    home = np.mod(docs, buckets)
    order = np.argsort(home, kind="stable")
    used, cuts = _rows(home[order], buckets)
    return pa.table({"home": pa.array(used, pa.int32()), "docs": pa.array(_pack(docs[order], cuts), pa.binary()),
                     "marks": pa.array(_pack(marks[order], cuts), pa.binary())})


def answer(requests: DataFrame, buckets: int, anyone: bool) -> DataFrame:
    """Reply to the requests of all blocks, bucket by bucket."""
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table["known"])
        found = [(joined(known["docs"], np.int64), joined(known["marks"], np.uint32))]
        asked = table.filter(pc.invert(table["known"]))
        docs, keys = joined(asked["docs"], np.int64), joined(asked["keys"], key_type(anyone))
        marks = keys if anyone else joined(asked["marks"], np.uint32)
        if len(docs):
            order = np.lexsort((docs, keys))
            docs, keys, marks = docs[order], keys[order], marks[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            lowest, highest = np.repeat(docs[starts], sizes), np.repeat(docs[starts + sizes - 1], sizes)
            hit = lowest != highest if anyone else docs > lowest
            found.append((docs[hit], marks[hit]))
        return reply(np.concatenate([d for d, _ in found]), np.concatenate([m for _, m in found]), buckets)

    return requests.groupBy("bucket").applyInArrow(run, REPLY)


def with_replies(texts: DataFrame, replies: DataFrame, run: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
                 schema: str, block: int = 4_000_000) -> DataFrame:
    """Bring replies to their documents: ``run`` gets documents, and the ids and marks of their replies.

    A home's documents are handed over in blocks of about ``block`` bytes, sorted
    by id and text. All rows of an id come in one block, so that a place counted
    from the first row of an id means the same each time.
    """

    def one(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        docs, marks = joined(right["docs"], np.int64), joined(right["marks"], np.uint32)
        order = np.argsort(docs, kind="stable")
        docs, marks = docs[order], marks[order]
        ids = left["doc_id"].to_numpy()
        ends = np.cumsum(pc.fill_null(pc.binary_length(left["text"]), 0).to_numpy().astype(np.int64))
        part = ends[np.searchsorted(ids, ids)] // block if len(ids) else ids
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(ids)) if len(ids) else [0, 0]
        done = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = (np.searchsorted(docs, ids[start]), np.searchsorted(docs, ids[end - 1], "right")) if end else (0, 0)
            done.append(run(left.slice(start, end - start), docs[low:high], marks[low:high]))
        return pa.concat_tables(done)

    return texts.groupBy("home").cogroup(replies.groupBy("home")).applyInArrow(one, schema)


def origins(ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every row: the number of the first piece that its id owns, in pieces sorted by row."""
    return np.searchsorted(owner, np.searchsorted(ids, ids))
