"""Removing byte strings that repeat across documents, keeping the first copy.

A suffix array of all texts would not fit one task, so documents first meet on
anchors (winnowed byte shingles: any repeated string of the wanted length
shares one with its earlier copy). Every bucket of anchors then sorts the
suffixes of the fragments around its shared anchors. In suffix order, the
previous and next suffixes from a smaller document hold a suffix's longest
earlier match, and matches of at least the wanted length are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import matches
from eventide.llm.spans import Texts, covered, distinct, in_blocks, packed, range_hash, runs, running, winnowed
from eventide.session import ship_code_with_tasks, table_path

FRAGMENT = "bucket int, known boolean, docs binary, starts binary, bounds binary, anchors binary, data binary"
FRAGMENT_ARROW = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((c, pa.binary()) for c in ("docs", "starts", "bounds", "anchors", "data"))])
BLOCK = 700_000  # bytes of text handled at once; every byte takes some hundred bytes of memory
SORTED_AT_ONCE = 200_000  # suffixes, more only if one anchor has more


def _anchors(texts: Texts, length: int):
    """For every string of ``length`` bytes inside one text: its start, its text and its anchor."""
    width = (length + 1) // 2 - 1  # bytes of an anchor
    sums = running(texts.byte_codes())
    at = np.arange(max(0, len(texts.data) - width + 1))
    smallest = winnowed(range_hash(sums, at, at + width), length - width + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[: len(smallest)]
    inside = np.flatnonzero(np.arange(len(smallest)) + length <= texts.bounds[owner + 1])
    return sums, inside, owner[inside], smallest[inside]


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after another, and the bounds of the ranges there."""
    bounds = np.append(0, np.cumsum(ends - starts))
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)], bounds


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For every value, the place of the nearest smaller value before it, or -1."""
    padded = np.append(values, np.iinfo(values.dtype).min)  # place -1 is smaller than all
    near = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(padded[near] >= values)
    while len(open_):
        near[open_] = near[near[open_]]
        open_ = open_[padded[near[open_]] >= values[open_]]
    return near


def earlier_matches(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with a suffix of a smaller document.

    Sorts the suffixes by those bytes. Of all suffixes of smaller documents, the
    previous and the next one in this order match a suffix longest.
    """
    words = []
    for offset in range(0, length, 8):
        word = np.zeros(len(starts), np.uint64)
        for i in range(offset, min(offset + 8, length)):
            word = word << np.uint64(8) | data[starts + i]
        words.append(word)
    order = np.lexsort(words[::-1])
    differs = np.zeros(max(0, len(order) - 1), bool)
    for word in words:
        differs |= word[order][1:] != word[order][:-1]
    match = np.append(0, np.cumsum(differs))[: len(order)]  # equal numbers: equal first bytes
    ranked = docs[order]
    before = nearest_smaller(ranked)
    after = len(order) - 1 - nearest_smaller(ranked[::-1])[::-1]
    hit = np.zeros(len(order), bool)
    hit[order] = (before >= 0) & (match[before] == match) | (after < len(order)) & (match[np.minimum(after, len(order) - 1)] == match)
    return hit


def _contents(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Hashes of fragments that stand one after another in ``data``."""
    bounds = np.append(0, np.cumsum(sizes))
    return range_hash(running(Texts.codes(np.frombuffer(data, np.uint8))), bounds[:-1], bounds[1:])


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> pa.Table:
    """Removed ranges as replies: the marks of a document alternate between starts and ends."""
    return matches.reply(np.repeat(docs, 2), np.stack([starts, ends], 1).ravel().astype(np.uint32), buckets)


def remove_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte that lies in ``length`` consecutive bytes which an earlier document has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    compared as UTF-8 bytes, and matches never cross documents. Earlier means a
    smaller ``doc_id``; repeats inside one document, and between rows of one id,
    stay. Repeats are judged on the texts as given.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``repeats`` (an array
    of the removed byte ranges, each ``start`` and ``end``) and ``kept``, the
    remaining bytes. They are binary, as a cut may split a character. Null and
    empty texts have no bytes. Rows without a ``doc_id`` are left out.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    ship_code_with_tasks()
    buckets = matches.bucket_count(docs)
    texts = matches.with_home(docs.select("doc_id", "text"), buckets)

    def find_anchors(batches):
        for block in in_blocks(batches, ["doc_id", "text"], BLOCK):
            _, _, owner, anchor = _anchors(Texts(block.column("text")), length)
            first, _ = runs(anchor, owner)
            doc, anchor = distinct(owner[first], anchor[first])
            if (asked := matches.request(block.column("doc_id").to_numpy()[doc], anchor, None, buckets)) is not None:
                yield asked

    def cut_out(table: pa.Table, _, shared: np.ndarray) -> pa.Table:
        texts, ids = Texts(table["text"]), table["doc_id"].to_numpy()
        sums, at, owner, anchor = _anchors(texts, length)
        first, size = runs(anchor, owner)
        take = np.isin(anchor[first].astype(np.uint32), shared)
        first, size = first[take], size[take]
        starts, owner, anchor = at[first], owner[first], anchor[first]
        ends = starts + size - 1 + length
        docs, places = ids[owner], starts - texts.bounds[np.searchsorted(ids, ids)][owner]
        # Of equal fragments in this block only the first document's needs comparing.
        content = range_hash(sums, starts, ends)
        order = np.lexsort((docs, content))
        docs, places, starts, ends, anchor, content = (x[order] for x in (docs, places, starts, ends, anchor, content))
        group, counts = runs(content, content)
        later = docs > np.repeat(docs[group], counts)
        rows = [[] for _ in FRAGMENT_ARROW]
        for known in (False, True):
            pick = np.flatnonzero(later == known)
            spot = matches.key_bucket(anchor[pick], buckets)
            pick, spot = pick[np.argsort(spot, kind="stable")], np.sort(spot)
            edges = np.append(np.flatnonzero(np.append(True, spot[1:] != spot[:-1])), len(spot)) if len(spot) else []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = pick[a:b]
                # Fragments are most of what is shuffled, so they are packed tighter than the shuffle would.
                data = b"" if known else pa.compress(_gather(texts.data, starts[part], ends[part])[0].tobytes(), "zstd", asbytes=True)
                for column, value in zip(rows, (int(spot[a]), known, docs[part].tobytes(), places[part].astype(np.uint32).tobytes(),
                                                (ends - starts)[part].astype(np.uint32).tobytes(),
                                                b"" if known else anchor[part].astype(np.uint32).tobytes(), data), strict=True):
                    column.append(value)
        return pa.table([pa.array(c, f.type) for c, f in zip(rows, FRAGMENT_ARROW, strict=True)], schema=FRAGMENT_ARROW)

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(table["known"])
        known_starts = matches.joined(known["starts"], np.uint32).astype(np.int64)
        found = [(matches.joined(known["docs"], np.int64), known_starts, known_starts + matches.joined(known["bounds"], np.uint32))]
        asked = table.filter(pc.invert(table["known"]))
        docs, anchor = matches.joined(asked["docs"], np.int64), matches.joined(asked["anchors"], np.uint32)
        places, sizes = (matches.joined(asked[c], np.uint32).astype(np.int64) for c in ("starts", "bounds"))
        if len(docs):
            rows = [np.frombuffer(x, np.uint32).astype(np.int64) for x in asked["bounds"].to_pylist()]
            blobs = [pa.decompress(x, int(n.sum()), "zstd", asbytes=True) for x, n in zip(asked["data"].to_pylist(), rows, strict=True)]
            data = np.frombuffer(b"".join(blobs), np.uint8)
            bounds = np.append(0, np.cumsum(sizes))
            content = np.concatenate([_contents(*row) for row in zip(blobs, rows, strict=True)])
            order = np.lexsort((docs, content, anchor))
            docs, places, sizes, anchor, content, begins = (x[order] for x in (docs, places, sizes, anchor, content, bounds[:-1]))
            group, counts = runs(content, anchor)
            later = docs > np.repeat(docs[group], counts)
            found.append((docs[later], places[later], places[later] + sizes[later]))
            # What is left of an anchor matters only if it stands in different surroundings.
            own, n = runs(anchor, anchor)
            contexts = np.diff(np.searchsorted(group, np.append(own, len(anchor))))
            left = np.flatnonzero(~later & np.repeat(contexts > 1, n))
            # Equal strings have equal anchors, so the suffixes of a few anchors at a time are sorted.
            windows = np.cumsum(sizes[left] - length + 1)
            part = windows[np.searchsorted(anchor[left], anchor[left])] // SORTED_AT_ONCE
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(left) else []
            for some in np.split(left, cuts[1:]) if len(left) else []:
                fragment = np.repeat(some, sizes[some] - length + 1)
                first, n = runs(fragment, fragment)
                offset = np.arange(len(fragment)) - np.repeat(first, n)
                hit = earlier_matches(data, begins[fragment] + offset, docs[fragment], length)
                place = places[fragment] + offset
                first, n = runs(np.where(hit, -1, np.arange(len(hit))), fragment)
                first, n = first[hit[first]], n[hit[first]]
                found.append((docs[fragment[first]], place[first], place[first] + n - 1 + length))
        return _spans(*(np.concatenate(x) for x in zip(*found, strict=True)), buckets)

    def remove(table: pa.Table, found: np.ndarray, marks: np.ndarray) -> pa.Table:
        texts, ids = Texts(table["text"]), table["doc_id"].to_numpy()
        base = texts.bounds[np.searchsorted(ids, found[::2])]
        depth = np.bincount(base + marks[::2], minlength=len(texts.data) + 1) - np.bincount(base + marks[1::2], minlength=len(texts.data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        edges = np.append(0, np.cumsum(gone))[texts.bounds]
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
        first, size = runs(gone, owner)
        first, size = first[gone[first]], size[gone[first]]
        start = first - texts.bounds[owner[first]]
        ranges = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(start + size, pa.int32())], ["start", "end"])
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": np.diff(texts.bounds), "n_removed": np.diff(edges),
            "repeats": pa.ListArray.from_arrays(pa.array(np.searchsorted(first, texts.bounds), pa.int32()), ranges),
            "kept": packed(texts.data[~gone], texts.bounds - edges)})

    anchors = matches.answer(texts.mapInArrow(find_anchors, matches.REQUEST), buckets, anyone=True)
    fragments = matches.with_replies(texts, anchors, cut_out, FRAGMENT, BLOCK)
    spans = fragments.groupBy("bucket").applyInArrow(compare, matches.REPLY)
    return matches.with_replies(texts, spans, remove,
                                "doc_id long, n_bytes long, n_removed long, repeats array<struct<start:int,end:int>>, kept binary", BLOCK)


def substring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of table ``documents``: its bytes, how many repeat an earlier document in how many places, and a digest of the rest."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
