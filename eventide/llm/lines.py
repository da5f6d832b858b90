"""Removing lines that nearly equal an earlier line anywhere in the corpus.

Two lines within one word edit become equal when the right word is deleted, so
lines are joined on hashes of their deletion variants. As most lines have no
partner, only lines that share their first or last half with another line emit
variants: one edit leaves one half as it was. The place of the deleted word
travels along and tells one edit from two. Short lines, of which one edit would
leave little, are joined on the hash of all their words alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import matches
from eventide.llm.spans import Texts, distinct, gapped_hash, in_blocks, mix, packed, range_hash, running, runs
from eventide.session import ship_code_with_tasks, table_path

VARIANT = "bucket int, docs binary, lines binary, keys binary, gaps binary"
VARIANT_ARROW = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("docs", "lines", "keys", "gaps"))])
WHOLE = -1  # the gap of a line without a deleted word
FIRST, LAST, ALL = range(3)  # the part of a line by which it finds its partners


class _Lines:
    """The lines of a block of texts, with the range of words of each."""

    def __init__(self, column):
        self.texts = texts = Texts(column)
        starts, ends, _ = texts.words()
        self.words = running(range_hash(running(texts.byte_codes()), starts, ends))
        breaks = np.flatnonzero(texts.data == 10) + 1
        # A text of n line feeds has n + 1 lines, the last of which may be empty.
        count = np.diff(np.append(0, np.cumsum(texts.data == 10))[texts.bounds]) + 1
        self.owner = np.repeat(np.arange(len(texts)), count)
        first = np.cumsum(count) - count
        self.starts = np.empty(len(self.owner), np.int64)
        self.starts[first] = texts.bounds[:-1]
        rest = np.ones(len(self.owner), bool)
        rest[first] = False
        self.starts[rest] = breaks
        self.ends = np.append(self.starts[1:], len(texts.data))
        self.first = np.searchsorted(starts, self.starts)
        self.size = np.searchsorted(starts, self.ends) - self.first


def _parts(lines: _Lines, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, part and key of the parts by which a line can find its partners.

    A pair is compared by the length of its longer line, so every line takes
    part under its own length and under the next. Lines of fewer than
    ``min_words`` words only have partners that equal them.
    """
    line = np.flatnonzero((lines.size > 0) & (lines.size < min_words))
    out = [(line, np.full(len(line), ALL), ~range_hash(lines.words, lines.first[line], lines.first[line] + lines.size[line]))]
    line = np.flatnonzero(lines.size >= min_words)
    for longer in (0, 1):
        length = lines.size[line] + longer
        head = length // 2
        start, end = lines.first[line], lines.first[line] + lines.size[line]
        for part, a, b in ((FIRST, start, start + head), (LAST, end - (length - head), end)):
            out.append((line, np.full(len(line), part), range_hash(lines.words, a, b) ^ mix((length * 2 + part).astype(np.uint64))))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _variants(lines: _Lines, line: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, gap and key of the lines and of their variants with a word deleted outside the shared part."""
    size = lines.size[line]
    low, n = np.where(part == FIRST, size // 2, 0), np.choose(part, [size - size // 2, size // 2, 0])
    gap = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
    whole, at = np.unique(line, return_index=True)
    start, end = lines.first[whole], lines.first[whole] + lines.size[whole]
    key = range_hash(lines.words, start, end)
    key = np.where(part[at] == ALL, ~key, key)  # a short line must not meet the variants of longer ones
    line = np.repeat(line, n)
    first, last = lines.first[line], lines.first[line] + lines.size[line]
    return (np.append(line, whole), np.append(gap, np.full(len(whole), WHOLE)),
            np.append(gapped_hash(lines.words, first, first + gap, last), key))


def _earlier(docs: np.ndarray, lines: np.ndarray, keys: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines of a bucket that are within one word edit of an earlier line.

    Equal keys mean one edit if both lines lost the word at the same place (a
    changed word) or if one of them lost none (an added word, or no edit).
    """
    order = np.lexsort((lines, docs, keys))
    docs, lines, keys, gaps = docs[order], lines[order], keys[order], gaps[order]
    key, n = runs(keys, keys)
    rank = np.cumsum(np.append(True, (docs[1:] != docs[:-1]) | (lines[1:] != lines[:-1]) | (keys[1:] != keys[:-1])))
    whole = np.repeat(np.minimum.reduceat(np.where(gaps == WHOLE, rank, len(rank) + 1), key), n)
    hit = (whole < rank) | (gaps == WHOLE) & (np.repeat(rank[key], n) < rank)
    order = np.lexsort((rank, gaps, keys))
    same, n = runs(gaps[order], keys[order])
    hit[order] |= np.repeat(rank[order][same], n) < rank[order]
    return docs[hit], lines[hit]


def remove_repeated_lines(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Remove every line within one word edit of an earlier line, in any document.

    An edit changes, adds or deletes one word; white space doesn't count. Earlier
    means a smaller ``doc_id``, or a place further up in the same document. Lines
    of fewer than ``min_words`` words go only if an earlier line has the same
    words, and lines without a word always stay. Lines are judged on the texts as
    given, so the first of a chain of similar lines removes only its own
    neighbours.

    Returns per document ``doc_id``, ``n_lines``, ``n_removed``, ``kept`` (the other
    lines, joined by line feeds) and ``row``, a struct of the document's other
    columns. A null text has one empty line, as an empty one has. Rows that
    repeat an id count as one document. Rows without a ``doc_id`` are left out.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    ship_code_with_tasks()
    buckets = matches.bucket_count(docs)
    texts = matches.with_home(docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row")), buckets)

    def find_parts(batches):
        for block in in_blocks(batches, ["doc_id", "text"]):
            lines = _Lines(block.column("text"))
            line, _, key = _parts(lines, min_words)
            doc, key = distinct(lines.owner[line], key)
            if (asked := matches.request(block.column("doc_id").to_numpy()[doc], key, None, buckets)) is not None:
                yield asked

    def vary(table: pa.Table, _, shared: np.ndarray) -> pa.Table:
        lines, ids = _Lines(table["text"]), table["doc_id"].to_numpy()
        place = np.arange(len(lines.owner)) - matches.origins(ids, lines.owner)[lines.owner]
        # Of equal lines in this block, which are common, only the first looks for others.
        worded = np.flatnonzero(lines.size)
        content = range_hash(lines.words, lines.first[worded], lines.first[worded] + lines.size[worded])
        order = np.lexsort((place[worded], ids[lines.owner[worded]], content))
        first, _ = runs(content[order], content[order])
        again = np.ones(len(lines.owner), bool)
        again[worded[order[first]]] = False
        line, part, key = _parts(lines, min_words)
        line, part, key = (x[~again[line]] for x in (line, part, key))
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        take = (count[which] > 1) | np.isin(key.astype(np.uint32), shared)
        chosen = np.unique(line[take] * 3 + part[take])
        line, gap, key = _variants(lines, chosen // 3, chosen % 3)
        order = np.argsort(key)
        line, gap, key = line[order], gap[order], key[order]
        repeats = np.intersect1d(np.flatnonzero(again), worded)
        spot = np.append(matches.key_bucket(key, buckets), np.full(len(repeats), buckets))
        line = np.append(line, repeats)
        cuts = np.append(np.flatnonzero(np.append(True, spot[1:] != spot[:-1])), len(spot)) if len(spot) else np.zeros(1, int)
        doc, place = ids[lines.owner[line]], place[line].astype(np.uint32)
        # Lines already known to repeat travel without a key, in a bucket of this block's choice.
        spot = np.where(spot == buckets, ids[0] % buckets if len(ids) else 0, spot)
        return pa.table([pa.array(spot[cuts[:-1]], pa.int32()), *(
            pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
            for x in (doc, place, key, gap.astype(np.int32)))], schema=VARIANT_ARROW)

    def compare(table: pa.Table) -> pa.Table:
        known = pc.and_(pc.equal(pc.binary_length(table["keys"]), 0), pc.greater(pc.binary_length(table["docs"]), 0))
        asked, known = table.filter(pc.invert(known)), table.filter(known)
        found = [(matches.joined(known["docs"], np.int64), matches.joined(known["lines"], np.uint32))]
        if asked.num_rows:
            found.append(_earlier(*(matches.joined(asked[c], kind) for c, kind in (
                ("docs", np.int64), ("lines", np.uint32), ("keys", np.uint64), ("gaps", np.int32)))))
        return matches.reply(*(np.concatenate(x) for x in zip(*found, strict=True)), buckets)

    def remove(table: pa.Table, found: np.ndarray, place: np.ndarray) -> pa.Table:
        lines, ids = _Lines(table["text"]), table["doc_id"].to_numpy()
        texts = lines.texts
        gone = np.zeros(len(lines.owner), bool)
        gone[matches.origins(ids, lines.owner)[np.searchsorted(ids, found)] + place] = True
        left = np.flatnonzero(~gone)
        last = left[np.append(lines.owner[left][1:] != lines.owner[left][:-1], True)[: len(left)]]
        keep = np.repeat(~gone, lines.ends - lines.starts)
        final = np.append(lines.owner[1:] != lines.owner[:-1], True)
        keep[lines.ends[last[~final[last]]] - 1] = False  # no line feed after a text's last line
        edges = np.arange(len(texts) + 1)
        first = np.searchsorted(lines.owner, edges)
        return pa.table({
            "doc_id": table["doc_id"], "n_lines": np.diff(first), "n_removed": np.diff(np.append(0, np.cumsum(gone))[first]),
            "kept": packed(texts.data[keep], np.append(0, np.cumsum(keep))[texts.bounds], pa.string()), "row": table["row"]})

    parts = matches.answer(texts.mapInArrow(find_parts, matches.REQUEST), buckets, anyone=True)
    variants = matches.with_replies(texts, parts, vary, VARIANT)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()), texts.schema["row"]])
    return matches.with_replies(texts, variants.groupBy("bucket").applyInArrow(compare, matches.REPLY), remove, schema)


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of table ``documents`` without its repeated lines, and how many it had."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))
