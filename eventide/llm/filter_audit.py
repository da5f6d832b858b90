"""How document filters work together: what each one removes, wherever it stands in the order.

One pass over the bytes of a text counts all that the filters need. Whether a
document fails a filter doesn't depend on the others, so documents with the same
failures are counted together, and every order is worked out from these counts.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.spans import Texts, in_blocks, mix, range_hash, running
from eventide.session import ship_code_with_tasks, table_path

# Classes of bytes: separators, capitals, symbols, UTF-8 continuation bytes, all others.
SEPARATOR, CAPITAL, SYMBOL, CONTINUES, OTHER = range(5)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[list(b" \t\n\v\f\r")] = SEPARATOR
CLASSES[65:91] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[128:192] = CONTINUES
# The state after a byte of each class: 0 between words, 1 inside a word.
NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
# What a byte adds, by state before it and class: a word begun, a capital, a symbol, a code point.
WORD, IS_CAPITAL, IS_SYMBOL, POINT = 1, 2, 4, 8
OUTPUT = np.array([[POINT, WORD | IS_CAPITAL | POINT, WORD | IS_SYMBOL | POINT, WORD, WORD | POINT],
                   [POINT, IS_CAPITAL | POINT, IS_SYMBOL | POINT, 0, POINT]], np.uint8)


def same_bytes(data: np.ndarray, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from each start equal those from the other start, over ``sizes`` (none zero)."""
    if not len(sizes):
        return np.zeros(0, bool)
    first = np.cumsum(sizes) - sizes
    step = np.arange(first[-1] + sizes[-1])
    equal = data[step + np.repeat(starts - first, sizes)] == data[step + np.repeat(others - first, sizes)]
    return np.logical_and.reduceat(equal, first)


def first_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which spans are the first of their content within their text.

    All spans are put into one hash table together: a span takes its slot if
    that is free, is dropped if the span there has the same text and bytes, and
    tries the next slot otherwise. Equal spans try the same slots, so they meet.
    """
    keys = range_hash(running(Texts.codes(data)), starts, ends) ^ mix(owner.astype(np.uint64))
    mask = np.uint64((1 << max(1, (2 * len(keys)).bit_length())) - 1)
    table = np.full(int(mask) + 1, -1, np.int64)
    first = np.zeros(len(keys), bool)
    left, slots = np.arange(len(keys)), keys & mask
    while len(left):
        free = table[slots] < 0
        table[slots[free][::-1]] = left[free][::-1]  # of several, the earliest stays
        holder = table[slots]
        first[left[holder == left]] = True
        alike = (keys[holder] == keys[left]) & (owner[holder] == owner[left]) & (ends[holder] - starts[holder] == ends[left] - starts[left])
        at = np.flatnonzero(alike & (holder != left))
        sure = same_bytes(data, starts[left[at]], starts[holder[at]], (ends - starts)[left[at]])
        done = holder == left
        done[at[sure]] = True
        left, slots = left[~done], (slots[~done] + np.uint64(1)) & mask
    return first


def scan_texts(texts: Texts) -> tuple[np.ndarray, ...]:
    """Per text: words, distinct words, capitals A-Z, code points and symbols.

    A byte's class alone sets the state after it, so all bytes take their
    transition at once.
    """
    classes = CLASSES[texts.data]
    after = NEXT[classes]
    before = np.append(np.uint8(0), after)[: len(after)]
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    before[filled] = 0  # every text begins between words
    output = OUTPUT[before, classes]

    def count(flag: int) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum((output & flag) > 0))[texts.bounds])

    following = np.append(after[1:], np.uint8(0))[: len(after)]
    following[filled[1:] - 1] = 0
    starts, ends = np.flatnonzero(output & WORD), np.flatnonzero((after == 1) & (following == 0)) + 1
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    distinct = np.bincount(owner[first_spans(texts.data, starts, ends, owner)], minlength=len(texts))
    return count(WORD), distinct, count(IS_CAPITAL), count(POINT), count(IS_SYMBOL)


def measure_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``n_distinct``, ``n_capitals``, ``n_chars`` and ``n_symbols``; ``keep`` names other columns to keep.

    A null text counts as an empty one. Words are maximal runs of bytes other than
    space, tab, line feed, vertical tab, form feed and carriage return.
    """
    ship_code_with_tasks()
    names = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

    def measure(batches):
        for block in in_blocks(batches, [*keep, "text"], 1_000_000):
            counts = scan_texts(Texts(block.column("text")))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), *map(pa.array, counts)], [*keep, *names])

    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{n} long" for n in names)])
    return docs.select(*keep, "text").mapInArrow(measure, schema)


def audit_orders(groups: DataFrame, filters: str) -> DataFrame:
    """Work out every order of the filters from counts of documents with the same failures.

    ``groups`` has ``part``, ``fails`` (bit i set: the documents fail filter i), ``n``, ``good`` and
    ``toxic`` (numbers of documents); ``filters`` has a letter for each filter. Returns
    one row per part, ``filter_order`` and ``step``, with the columns that ``audit_filters`` describes.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": 1 << filters.index(f), "earlier": sum(1 << filters.index(x) for x in order[:i])}
             for order in permutations(filters) for i, f in enumerate(order)]
    plan = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, earlier: int>>")
    rows = groups.select("*", F.inline(plan))
    fails, out = F.col("fails").bitwiseAND(F.col("bit")) > 0, F.col("fails").bitwiseAND(F.col("earlier")) > 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    counted = rows.groupBy("part", "filter_order", "step", "bit").agg(
        total("n", ~fails & ~out).alias("kept"), total("n", fails & ~out).alias("removed"), total("n", fails & out).alias("redundant"),
        total("n", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~out).alias("good_lost"), total("toxic", fails & ~out).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def audit_filters(docs: DataFrame, labels: DataFrame, min_words: int = 100, distinct_percent: int = 80, capital_percent: int = 10) -> DataFrame:
    """Apply five filters to documents in all 120 orders and count what each step does, per language.

    The filters reject a document that A: has under ``min_words`` words; B: has distinct
    words under ``distinct_percent`` of its words; C: has capitals A-Z over
    ``capital_percent`` of its code points; D: holds one of ``#$%&*|``; E: has the text of a document
    with a smaller ``doc_id``, whether that one is removed or not.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A null text is
    empty, and a null language is the part ``''``. Of rows that share both text and
    smallest ``doc_id``, one counts as the first; so does one row where no ``doc_id`` is
    known. Without documents there are no rows.

    Returns per ``part``, ``filter_order`` and ``step`` the numbers of documents that are ``kept``
    after it, ``removed`` by it, ``redundant`` (rejected, but removed before) and ``unique_fails``
    (rejected by no other filter); of those removed, ``good_lost`` with quality 1 and ``toxic_lost``
    with toxic 1; and ``shapley``, what the filter removes, summed over all orders.
    """
    # Texts are compared by their SHA-256 digests.
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    measured = measure_texts(texts, ["doc_id", "part", "digest"])
    conditions = [F.col("n_words") < min_words, 100 * F.col("n_distinct") < distinct_percent * F.col("n_words"),
                  100 * F.col("n_capitals") > capital_percent * F.col("n_chars"), F.col("n_symbols") > 0]
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    known = measured.select("doc_id", "part", "digest", fails.alias("fails")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # A text's copies are merged before they meet, so a text that very many documents share makes few rows.
    copies = known.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    split = copies.withColumn("firsts", (F.row_number().over(order) == 1).cast("long"))
    repeat = 1 << len(conditions)
    groups = split.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("fails"), F.col("firsts").alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(repeat)).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")))))
    counts = groups.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    return audit_orders(counts, "ABCDE")


def filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of the standard filters over table ``documents``."""
    return audit_filters(*(spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels")))
