"""Cutting the tokens of all documents, one after another, into full training sequences.

The documents form one stream of tokens. Every task counts its own tokens, the
running sum of these totals tells where each task's part of the stream begins,
and with that every document knows its place without being moved. Sequences are
windows of fixed size over the stream, so documents are cut where a window ends.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.spans import in_blocks
from eventide.session import new_run_dir, ship_code_with_tasks, table_path

END = 2  # the token after every document
BLOCK = 16_000_000  # bytes of text whose distinct words are tokenised together
END_OF_WORD = b"\x7f"
SIMPLE = regex.compile(r"[\x21-\x7e\xa1-\u024f]+")  # these letters have one form each, in lower case too
# How word_bpe_49k splits words before merging bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokens:
    """The tokens of single words under a tokenizer file that drops white space and marks the ends of words.

    Words of Latin letters, digits and signs, which are most of a corpus, are
    lower-cased, split and merged many at a time by ``tiktoken``, from the merges in the
    same file. All other words, and those that hold a mark used for this, go to
    ``tokenizers``, which needs far longer for each. Marks such as ``<|endoftext|>`` are ordinary text.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import tiktoken
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # The file writes bytes as letters: printable ones as themselves, the others as those from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in word.removesuffix("</w>")) + (END_OF_WORD if word.endswith("</w>") else b""): i
                 for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if word not in special}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x7f\n]+\x7f|\n", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b"\n"]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and where each word begins there."""
        # One word a line. A line break is a token of its own here, as no word holds one.
        simple = [w if SIMPLE.fullmatch(w) else "" for w in words]
        marked = PIECES.sub("\\g<0>\x7f", "\n".join(simple).lower())
        tokens = self.merges.encode_to_numpy(marked + "\n")
        ends = np.flatnonzero(tokens == self.between)
        sizes = np.diff(ends, prepend=-1) - 1
        others = [i for i, w in enumerate(simple) if not w and words[i]]
        if others:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
            tokens = np.insert(tokens, np.repeat(ends[others], list(map(len, ids))), [i for word in ids for i in word])
            sizes[others] = list(map(len, ids))
        first = np.cumsum(sizes + 1) - sizes - 1
        return tokens, np.append(first, len(tokens))


def word_tokens(texts: pa.Array, tokenizer: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in one array, and where each text begins there.

    White space has no tokens, so a word has the same ones wherever it stands, and
    every distinct word is tokenised once.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    which = coded.indices.to_numpy()
    flat, first = tokenizer.encode(coded.dictionary.to_pylist())
    sizes = np.diff(first)[which] - 1  # without the break after the word
    ends = np.append(0, np.cumsum(sizes))
    tokens = flat[np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], sizes)]
    return tokens, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


def token_stream(docs: DataFrame, vocabulary: str | None = None, end: int = END) -> DataFrame:
    """The tokens of every document, and how many its task has seen before it.

    ``vocabulary`` is a file for ``tokenizers``, by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names; its tokenizer must
    drop white space. Every document ends with the token ``end``, which is all that
    an empty or null text has.

    Returns ``doc_id``, ``part`` (the task), ``before``, ``n`` (tokens) and ``ids``, the tokens
    as little-endian unsigned 32-bit numbers. The result must be stored before it
    is used twice, as another run may deal the documents to other tasks.
    """
    ship_code_with_tasks()
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def tokenise(batches):
        tokenizer, part, before = WordTokens(path), TaskContext.get().partitionId(), 0
        for block in in_blocks(batches, ["doc_id", "text"], BLOCK):
            tokens, bounds = word_tokens(block.column("text"), tokenizer)
            sizes = np.diff(bounds) + 1
            with_end = np.insert(tokens, bounds[1:], end).astype("<u4")
            edges = np.append(0, np.cumsum(sizes))
            for low in range(0, len(sizes), 1000):  # rows of some megabytes at a time
                high = min(low + 1000, len(sizes))
                data = with_end[edges[low]: edges[high]]
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [
                    None, pa.py_buffer(4 * (edges[low: high + 1] - edges[low])), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id")[low:high], pa.array(np.full(high - low, part)), pa.array(before + edges[low:high]),
                     pa.array(sizes[low:high]), ids.cast(pa.binary())], ["doc_id", "part", "before", "n", "ids"])
            before += int(edges[-1])

    return docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id long, part long, before long, n long, ids binary")


def window_starts(total: int, capacity: int) -> np.ndarray:
    """Where the sequences after the last full one begin.

    What is left of the stream is cut at the powers of two that it consists of,
    as sequences of such a length need no padding.
    """
    full, rest = divmod(total, capacity)
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return full * capacity + np.cumsum([0, *sizes])


def cut_stream(stream: DataFrame, capacity: int = 4096) -> DataFrame:
    """Cut a stored ``token_stream`` into sequences of ``capacity`` tokens.

    A document that crosses the end of a sequence goes on in the next one. Only the
    last sequences, at most one for every bit of ``capacity``, are shorter.

    Returns per piece ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. Rows of a repeated or null
    ``doc_id`` are documents of their own.
    """
    ship_code_with_tasks()
    totals = stream.groupBy("part").agg(F.sum("n").alias("n")).toArrow().sort_by("part")  # one row per task
    parts, sizes = totals["part"].to_numpy(), totals["n"].to_numpy()
    base = np.cumsum(sizes) - sizes
    rest = window_starts(int(sizes.sum()), capacity)

    def pieces(batches):
        for batch in batches:
            starts = base[np.searchsorted(parts, batch.column("part").to_numpy())] + batch.column("before").to_numpy()
            rows = []
            for doc, start, ids in zip(batch.column("doc_id").to_pylist(), starts.tolist(), batch.column("ids"), strict=True):
                ids = memoryview(ids.as_buffer())
                end = start + len(ids) // 4
                cuts = [*range(start // capacity * capacity + capacity, min(end, int(rest[0]) + 1), capacity), *rest[(rest > max(start, rest[0])) & (rest < end)].tolist()]
                for low, high in zip([start, *cuts], [*cuts, end], strict=True):
                    tail = int(np.searchsorted(rest, low, "right")) - 1
                    sequence, first = (low // capacity, low // capacity * capacity) if tail < 0 else (int(rest[0]) // capacity + tail, int(rest[tail]))
                    rows.append((doc, low - start, high - low, zlib.crc32(ids[4 * (low - start): 4 * (high - start)]), end - start, sequence, low - first))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return stream.select("doc_id", "part", "before", "ids").mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def concatenate_and_cut(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenise documents once, store their tokens in the shared folder, and cut them into sequences."""
    spark = docs.sparkSession
    stored = new_run_dir(spark, "tokens")
    token_stream(docs, vocabulary).write.option("compression", "zstd").parquet(stored)
    return cut_stream(spark.read.parquet(stored), capacity)


def token_stream_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of table ``documents`` in sequences of 4096 tokens."""
    return concatenate_and_cut(spark.read.parquet(table_path(base_dir, "documents")))
