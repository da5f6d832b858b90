"""Removing word passages that repeat across documents, keeping the first copy.

Seed and extend: every document is winnowed to a few anchors (five-word
shingles with the smallest hash nearby), so that any repeated passage shares an
anchor with its earlier copy. Documents meet on anchors. Around each shared
anchor the match is extended to both sides, window by window, against all
earlier documents at once, and adjoining windows merge into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import matches
from eventide.llm.spans import Texts, covered, distinct, in_blocks, in_one, packed, range_hash, runs, running, winnowed
from eventide.session import ship_code_with_tasks, table_path

ANCHOR_WORDS = 5


def _word_hashes(texts: Texts):
    starts, ends, owner = texts.words()
    return running(range_hash(running(texts.byte_codes()), starts, ends)), starts, ends, owner


def _anchors(sums: np.ndarray, owner: np.ndarray, length: int):
    """For every window of ``length`` words: its first word and its anchor, the smallest shingle hash in it."""
    at = np.arange(max(0, len(owner) - ANCHOR_WORDS + 1))
    smallest = winnowed(range_hash(sums, at, at + ANCHOR_WORDS), length - ANCHOR_WORDS + 1)
    inside = np.flatnonzero(in_one(owner, length))
    return inside, smallest[inside]


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word that lies in ``length`` consecutive words which an earlier document has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of bytes other than ASCII white space. Earlier means a smaller
    ``doc_id``; repeats inside one document, and between rows of one id, stay.
    Whether a passage repeats is judged on the texts as given, so removing one
    passage never hides another.

    Returns per document ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (an array of
    the removed word ranges, each ``start`` and ``end``) and ``kept``, the
    remaining words joined by single spaces. Null and empty texts have no words
    and an empty ``kept``. Rows without a ``doc_id`` have no place in the order
    and are left out.
    """
    if length < ANCHOR_WORDS:
        raise ValueError(f"length must be at least {ANCHOR_WORDS}")
    ship_code_with_tasks()
    buckets = matches.bucket_count(docs)
    texts = matches.with_home(docs.select("doc_id", "text"), buckets)

    def find_anchors(batches):
        for block in in_blocks(batches, ["doc_id", "text"]):
            sums, _, _, owner = _word_hashes(Texts(block.column("text")))
            at, anchor = _anchors(sums, owner, length)
            first, _ = runs(anchor, owner[at])
            doc, anchor = distinct(owner[at[first]], anchor[first])
            if (asked := matches.request(block.column("doc_id").to_numpy()[doc], anchor, None, buckets)) is not None:
                yield asked

    def extend(table: pa.Table, _, shared: np.ndarray) -> pa.Table:
        sums, _, _, owner = _word_hashes(Texts(table["text"]))
        at, anchor = _anchors(sums, owner, length)
        first, size = runs(anchor, owner[at])
        at = at[np.repeat(np.isin(anchor[first].astype(np.uint32), shared), size)]
        ids = table["doc_id"].to_numpy()
        asked = matches.request(ids[owner[at]], range_hash(sums, at, at + length),
                                at - matches.origins(ids, owner)[owner[at]], buckets)
        return pa.Table.from_batches([asked] if asked is not None else [], matches.REQUEST_ARROW)

    def remove(table: pa.Table, found: np.ndarray, at: np.ndarray) -> pa.Table:
        texts = Texts(table["text"])
        starts, ends, owner = texts.words()
        ids = table["doc_id"].to_numpy()
        gone = covered(matches.origins(ids, owner)[np.searchsorted(ids, found)] + at, length, len(starts))
        first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
        removed = np.append(0, np.cumsum(gone))[first_word]
        first, size = runs(gone, owner)
        first, size = first[gone[first]], size[gone[first]]
        ranges = pa.StructArray.from_arrays([pa.array(first - first_word[owner[first]], pa.int32()),
                                             pa.array(first + size - first_word[owner[first]], pa.int32())], ["start", "end"])
        return pa.table({
            "doc_id": table["doc_id"], "n_words": np.diff(first_word), "n_removed": np.diff(removed),
            "repeats": pa.ListArray.from_arrays(pa.array(np.searchsorted(first, first_word), pa.int32()), ranges),
            "kept": _joined_words(texts, starts[~gone], ends[~gone], owner[~gone])})

    anchors = matches.answer(texts.mapInArrow(find_anchors, matches.REQUEST), buckets, anyone=True)
    windows = matches.with_replies(texts, anchors, extend, matches.REQUEST)
    return matches.with_replies(texts, matches.answer(windows, buckets, anyone=False), remove,
                                "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, kept string")


def _joined_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> pa.Array:
    """The given words of every text, joined by single spaces."""
    step = np.zeros(len(texts.data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    keep = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    between = ends[:-1][owner[1:] == owner[:-1]]  # the separator after every word but a text's last
    keep[between], data[between] = True, 32
    return packed(data[keep], np.append(0, np.cumsum(keep))[texts.bounds], pa.string())


def passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of table ``documents``: its words, how many of them repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
