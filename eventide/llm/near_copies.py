"""Finding groups of near-copies by bottom-k sketches.

One hash function orders the word shingles of all documents, and a document
keeps its smallest ones as its sketch. Documents that keep a common value meet
in that value's inverted list. There the merged sketches estimate the overlap,
and pairs that may be similar enough are confirmed on their full shingle sets.
Confirmed links join documents into groups.

Documents with equal shingle sets are one node throughout, so thousands of
copies cost no more than one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.matches import bucket_count, joined
from eventide.llm.spans import Texts, distinct, in_blocks, in_one, mix, range_hash, running
from eventide.session import new_run_dir, ship_code_with_tasks, table_path

SHINGLE = 5
SKETCH = 64  # values in a sketch
MISSED = 3e-7  # chance, at most, that a pair just similar enough has no inverted list in common
TOGETHER = 2000  # documents of one inverted list that a task compares with as many others
BLOCK = 500_000  # bytes of text hashed at once; the arrays for more would not fit into a processor's cache


def shingle_sets(column) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, text by text in rising order, and where each text's start.

    A text of fewer words than a shingle has one hash, of all its words.
    """
    texts = Texts(column)
    starts, ends, owner = texts.words()
    words = running(range_hash(running(texts.byte_codes(lower=True)), starts, ends))
    at = np.flatnonzero(in_one(owner, SHINGLE))
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    owner, values = distinct(np.append(owner[at], short), np.append(range_hash(words, at, at + SHINGLE), range_hash(words, first[short], first[short + 1])))
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def _contents(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, equal for equal sets."""
    return mix(np.diff(np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5))))[bounds])).view(np.int64)


def _sketches(batches, lists: int):
    for block in in_blocks(batches, ["doc_id", "text"], BLOCK):
        values, bounds = shingle_sets(block.column("text"))
        rows = [values[a: min(b, a + SKETCH)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        listed = [r[:lists].view(np.int64) for r in rows]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(bounds)), pa.array(_contents(values, bounds)),
             pa.array(listed, pa.list_(pa.int64())), pa.array([r.tobytes() for r in rows], pa.binary())],
            ["doc_id", "n_shingles", "content", "lists", "sketch"])


def _overlaps(values: np.ndarray, bounds: np.ndarray, group: np.ndarray | None = None, until: np.ndarray | None = None):
    """For every set: how many values each later set shares with it.

    Only the later sets before the set's ``until`` are looked at, if that is given.
    Sets whose later sets are all in their own ``group`` by then are passed over.
    """
    _, codes = np.unique(values, return_inverse=True)
    member = np.zeros(len(values) + 1, bool)
    for i in range(len(bounds) - 2):
        end = len(bounds) - 1 if until is None else until[i]
        if end <= i + 1 or group is not None and (group[i + 1: end] == group[i]).all():
            continue
        own = codes[bounds[i]: bounds[i + 1]]
        member[own] = True
        later = np.append(0, np.cumsum(member[codes[bounds[i + 1]: bounds[end]]]))[bounds[i + 1: end + 1] - bounds[i + 1]]
        yield i, np.diff(later)
        member[own] = False


def _by_list(table: pa.Table):
    """Cut a bucket's rows into the comparisons they belong to, each sorted by the size of the sets."""
    table = table.sort_by([("list", "ascending"), ("low", "ascending"), ("high", "ascending"), ("n_shingles", "ascending"), ("content", "ascending")])
    keys = np.stack([table[c].to_numpy() for c in ("list", "low", "high")])
    cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    for a, b in zip(cuts, np.append(cuts[1:], table.num_rows), strict=True):
        if b - a > 1:
            yield table.slice(a, b - a)


def _apart(rows: pa.Table) -> np.ndarray:
    """A number per row; this comparison pairs rows that differ in it: those of different parts, if it has two."""
    return rows["part"].to_numpy() if rows["low"][0].as_py() != rows["high"][0].as_py() else np.arange(rows.num_rows)


def _too_large(size: np.ndarray, percent: int) -> np.ndarray:
    """For sets sorted by size: the first one that is too large to be ``percent`` similar to each."""
    return np.searchsorted(percent * size, 100 * size, "right")


def _lists_to_compare(listed: DataFrame) -> DataFrame:
    """The inverted lists that hold pairs of their own, and into how many parts each is cut.

    Near-copies mostly share several lists. Lists of the same documents hold the same
    pairs, which are all left to the first of these lists, so the others are passed over.
    """
    members = (F.count("*").alias("n"), F.bit_xor("content").alias("contents"), F.bit_xor(F.xxhash64("content")).alias("hashes"))
    first = F.min(F.struct(F.col("list") < 0, "list")).alias("first")  # the values are unsigned: negative ones come last
    return (listed.groupBy("list").agg(*members).where("n > 1").groupBy("n", "contents", "hashes").agg(first)
            .select("first.list", F.ceil(F.col("n") / TOGETHER).alias("parts")))


def find_near_copies(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A-Z count as a-z.
    Documents of fewer than five words have one shingle, all their words. Groups
    follow links: two documents of a group may differ more if others lie between.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (whether that is the row's own id). Null and empty texts
    have no shingles and are groups of their own. Rows that repeat an id are
    compared each by its own text. Rows without a ``doc_id`` are left out.
    """
    ship_code_with_tasks()
    spark, buckets = docs.sparkSession, bucket_count(docs)
    folder, percent = new_run_dir(spark, "near-copies"), round(100 * similarity)
    # How many of its smallest values a document is listed under; a similar pair differs in each with a chance of 1 - similarity at most.
    lists = math.ceil(math.log(MISSED) / math.log(max(1 - similarity, MISSED)))
    slack = 5 * math.sqrt(similarity * (1 - similarity) / SKETCH)  # five standard errors of an estimate
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    (texts.mapInArrow(lambda batches: _sketches(batches, lists), "doc_id long, n_shingles long, content long, lists array<long>, sketch binary")
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")

    nodes = (sketches.where("n_shingles > 0").groupBy("content")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("lists").alias("lists")))
    listed = nodes.select("content", F.explode("lists").alias("list"))
    # A long list is cut into parts, and every pair of parts is compared in its own right.
    tasks = (listed.join(_lists_to_compare(listed), "list").withColumn("part", F.pmod(F.xxhash64("content"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("content", "list", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .withColumn("bucket", F.pmod(F.xxhash64("list", "low", "high"), F.lit(buckets))))
    one_each = sketches.where("n_shingles > 0").select("content", "doc_id", "n_shingles", "sketch").join(
        nodes.select("content", "doc_id"), ["content", "doc_id"]).dropDuplicates(["content"])
    task_columns = "bucket long, content long, list long, part long, low long, high long, doc_id long"

    def estimate(table: pa.Table) -> pa.Table:
        chosen = []
        for rows in _by_list(table):
            size = rows["n_shingles"].to_numpy()
            values = joined(rows["sketch"], np.uint64)
            bounds = np.append(0, np.cumsum(np.minimum(size, SKETCH)))
            held = np.diff(bounds)
            grid = np.full((len(size), SKETCH), np.uint64(2**64 - 1))  # a sketch per row
            grid[np.arange(SKETCH) < held[:, None]] = values
            # A sketch knows nothing above its largest value, unless it holds the whole set.
            reach = np.where(size > SKETCH, values[bounds[1:] - 1], np.uint64(2**64 - 1))
            own = rows["list"][0].as_py() % 2**64
            near, side = np.zeros(len(size), bool), _apart(rows)
            for i, shared in _overlaps(values, bounds, until=_too_large(size, percent)):
                fits = np.flatnonzero((shared > 0) & (side[i + 1: i + 1 + len(shared)] != side[i]))
                if not len(fits):
                    continue
                later, shared = fits + i + 1, shared[fits]
                limit = np.minimum(reach[i], reach[later])
                mine = np.searchsorted(values[bounds[i]: bounds[i + 1]], limit, "right")
                theirs, further = held[later], reach[later] > reach[i]
                theirs[further] = (grid[later[further]] <= reach[i]).sum(axis=1)
                hit = later[shared >= (similarity - slack) * (mine + theirs - shared)]
                # A pair of several common lists is left to the first.
                below = grid[i, :lists]
                below = below[below < own]
                hit = hit[~(grid[hit, :lists, None] == below).any(axis=(1, 2))]
                near[hit] = True
                near[i] |= len(hit) > 0
            chosen.append(rows.filter(pa.array(near)).select([c.split()[0] for c in task_columns.split(", ")]))
        return pa.concat_tables(chosen) if chosen else table.slice(0, 0).select([c.split()[0] for c in task_columns.split(", ")])

    likely = tasks.join(one_each, "content").groupBy("bucket").applyInArrow(estimate, task_columns)
    wanted = likely.groupBy("doc_id").agg(F.collect_set(F.struct("bucket", "content", "list", "part", "low", "high")).alias("tasks"))

    def full_sets(batches):
        for block in in_blocks(batches, ["text", "tasks"], BLOCK):
            values, bounds = shingle_sets(block.column("text"))
            contents = _contents(values, bounds)
            rows = [(*t.values(), bounds[i + 1] - bounds[i], values[bounds[i]: bounds[i + 1]].tobytes())
                    for i, row in enumerate(block.column("tasks").to_pylist()) for t in row if t["content"] == contents[i]]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if k == 7 else pa.int64()) for k, x in enumerate(zip(*rows, strict=True))],
                    ["bucket", "content", "list", "part", "low", "high", "n_shingles", "shingles"])

    def confirm(table: pa.Table) -> pa.Table:
        links = []
        for rows in _by_list(table):
            values, node = joined(rows["shingles"], np.uint64), rows["content"].to_numpy()
            bounds = np.append(0, np.cumsum([len(x) // 8 for x in rows["shingles"].to_pylist()]))
            size, group, side = np.diff(bounds), np.arange(len(node)), _apart(rows)
            for i, shared in _overlaps(values, bounds, group, _too_large(size, percent)):
                later = slice(i + 1, i + 1 + len(shared))
                union = size[i] + size[later] - shared
                for j in np.flatnonzero((100 * shared >= percent * union) & (side[later] != side[i]) & (group[later] != group[i])) + i + 1:
                    if group[i] != group[j]:  # links inside a group add nothing to it
                        group[group == group[j]] = group[i]
                        links.append((node[i], node[j]))
        left, right = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    (texts.join(wanted, "doc_id").select("text", "tasks")
     .mapInArrow(full_sets, "bucket long, content long, list long, part long, low long, high long, n_shingles long, shingles binary")
     .dropDuplicates(["bucket", "content", "list", "low", "high"])
     .groupBy("bucket").applyInArrow(confirm, "a long, b long").distinct().write.parquet(f"{folder}/links"))
    groups = _smallest_reachable(nodes.select("content", "doc_id"), spark.read.parquet(f"{folder}/links"), folder)
    firsts = nodes.select("content", F.col("doc_id").alias("first"))
    return (sketches.select("doc_id", "n_shingles", "content").join(firsts, "content", "left").join(groups, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "first")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _smallest_reachable(nodes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """For every linked node, the smallest document id that links lead to.

    Each round takes over the smallest label next door, and is stored in the
    shared folder, so that later rounds start from there.
    """
    spark = nodes.sparkSession
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    (both.select(F.col("a").alias("content")).distinct().join(nodes, "content")
     .select("content", F.col("doc_id").alias("label"), F.lit(True).alias("changed")).write.parquet(f"{folder}/labels-0"))
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        if labels.where("changed").isEmpty():
            return labels.select("content", "label")
        offered = (both.join(labels.where("changed").select(F.col("content").alias("b"), "label"), "b")
                   .groupBy(F.col("a").alias("content")).agg(F.min("label").alias("offer")))
        turn += 1
        (labels.drop("changed").join(offered, "content", "left")
         .select("content", F.least("label", "offer").alias("label"), F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"))
         .write.parquet(f"{folder}/labels-{turn}"))


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document, and whether it is the one to keep."""
    return find_near_copies(spark.read.parquet(table_path(base_dir, "documents")))
