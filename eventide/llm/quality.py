"""Scoring documents by how much they read like trusted text of their language.

Two multinomials over hashed byte trigrams are counted for each language, one
over its trusted documents and one over all of them. A document's score is the
mean log ratio of its trigrams under the two, so neither its length nor the
language's share in the corpus matters. Simple counts (symbols, repeated lines
and words) fail documents before that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.spans import Texts, covered, in_blocks, in_one, mix, range_hash, running
from eventide.session import ship_code_with_tasks, table_path

SYMBOLS = b"#*$%&|<>"
NGRAM = 3
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS  # shared by the multinomials of all languages, at any size of the corpus


def _slots(texts: Texts, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every trigram inside one text, under the text's language, and the first trigram of every text."""
    data = texts.data.astype(np.uint64)
    n = max(0, len(data) - NGRAM + 1)
    code = data[:n] | data[1: n + 1] << np.uint64(8) | data[2: n + 2] << np.uint64(16)
    code ^= np.repeat(mix(language.astype(np.uint64)), np.diff(texts.bounds))[:n] << np.uint64(24)
    slot = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    inside = np.ones(n, bool)
    for back in range(1, NGRAM):
        cross = texts.bounds[1:-1] - back
        inside[cross[(cross >= 0) & (cross < n)]] = False
    return slot[inside], np.append(0, np.cumsum(inside))[np.minimum(texts.bounds, n)]


def with_language(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a number for the language; without a column ``lang`` all texts share one."""
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    return docs.select("doc_id", "text", F.xxhash64(lang).alias("language"))


def ngram_log_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of every slot's share in its language's trusted documents to its share in all documents of that language.

    ``docs`` comes from ``with_language``; ``trusted`` holds the ``doc_id`` of trusted documents.
    Every document counts whole. The result has a fixed number of slots, so it fits
    the driver and every task.
    """
    ship_code_with_tasks()

    def count(batches):
        counts, spoken = np.zeros((2, SLOTS), np.int64), np.zeros(SLOTS, np.int64)
        for block in in_blocks(batches, ["text", "trusted", "language"], 4_000_000):
            language = block.column("language").to_numpy()
            slot, first = _slots(Texts(block.column("text")), language)
            good = np.repeat(block.column("trusted").to_numpy(zero_copy_only=False), np.diff(first))
            counts[0] += np.bincount(slot, minlength=SLOTS)
            counts[1] += np.bincount(slot[good], minlength=SLOTS)
            spoken[slot] = np.repeat(language, np.diff(first))
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in (*counts, spoken))], ["slot", "n", "n_trusted", "language"])

    # Merged at every size: the list of trusted documents grows with the corpus.
    listed = trusted.where("doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("trusted")).distinct().hint("merge")
    marked = docs.join(listed, "doc_id", "left").select("text", "language", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    # Where languages meet in a slot, which is rare, it belongs to the one with more text there.
    counts = marked.mapInArrow(count, "slot long, n long, n_trusted long, language long").groupBy("slot").agg(
        F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"), F.max_by("language", F.struct("n", "language")).alias("language"))
    totals = counts.groupBy("language").agg((F.sum("n_trusted") / F.sum("n")).alias("part")).where("part > 0")
    # Smoothed by one more occurrence, trusted as often as its language is, so that an unseen trigram scores 0.
    ratio = F.ln((F.col("n_trusted") + F.col("part")) / (F.col("part") * (F.col("n") + 1)))
    rows = counts.join(totals, "language").select("slot", ratio.alias("ratio")).toArrow()
    ratios = np.zeros(SLOTS)
    ratios[rows["slot"].to_numpy()] = rows["ratio"].to_numpy()
    return ratios


def _measures(block: pa.RecordBatch, ratio: np.ndarray) -> pa.RecordBatch:
    texts = Texts(block.column("text"))
    starts, ends, owner = texts.words()
    edges = np.arange(len(texts) + 1)
    first_word = np.searchsorted(owner, edges)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[texts.bounds])

    sums = running(texts.byte_codes())
    words = running(range_hash(sums, starts, ends))
    at = np.flatnonzero(in_one(owner, 8))
    _, which, count = np.unique(range_hash(words, at, at + 8) ^ mix(owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = covered(at[count[which] > 1], 8, len(starts))

    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))[: len(line_starts)]
    line_ends = line_ends - (texts.data[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(texts.bounds, line_starts, "right") - 1
    _, first_line = np.unique(range_hash(sums, line_starts, line_ends) ^ mix(line_owner.astype(np.uint64)), return_index=True)

    slot, first = _slots(texts, block.column("language").to_numpy())
    total = np.diff(np.append(0, np.cumsum(ratio[slot]))[first])
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    blank = np.isin(texts.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    return pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, (
        np.diff(first_word), per_text((texts.data & 0xC0 != 0x80) & ~blank), per_text(symbols[texts.data]),
        np.bincount(line_owner, minlength=len(texts)) - np.bincount(line_owner[first_line], minlength=len(texts)),
        np.diff(np.append(0, np.cumsum(repeated))[first_word]), total / np.maximum(np.diff(first), 1)))],
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])


def quality_verdicts(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``, and ``lang`` where there are several languages;
    ``trusted`` lists the ``doc_id`` of trusted documents. A document fails the base rules with fewer than 20 words, or if
    over 30% of its words lie in eight-word sequences that it repeats. Of the
    others, those with a mean log ratio of at least ``threshold`` are kept.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``score``, ``base_failed`` and ``kept``. Null and empty texts have
    no words, score 0 and fail. Documents of a language without any trusted one score 0.
    Rows without a ``doc_id`` are judged too, as untrusted text.
    """
    texts = with_language(docs)
    ratio = ngram_log_ratio(texts, trusted)

    def measure(batches):
        for block in in_blocks(batches, ["doc_id", "text", "language"], 1_000_000):
            yield _measures(block, ratio)

    measured = texts.mapInArrow(
        measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document, trusting those that ``labels`` marks as good."""
    docs, labels = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels"))
    return quality_verdicts(docs, labels.where("quality = 1"))
