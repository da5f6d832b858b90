"""Packing tokenised documents into full training sequences.

How many pieces have each length is all that packing depends on, and there are
at most as many lengths as a sequence has tokens. So the filling of sequences is
planned on that histogram by bin completion, and the pieces then look up their
places by their rank among those of equal length.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import new_run_dir, ship_code_with_tasks, table_path

# How byte_bpe_50k splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0  # the token after every document
SEARCH_STEPS = 5000  # of the search for one filling; the best filling found by then is used


# White space, too much of which in one run is more than the pattern above can search.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class ByteTokens:
    """The byte-pair encoding of a file of base64 tokens and their ranks."""

    def __init__(self, vocabulary: str):
        import base64

        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.texts = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        A run of white space is one piece, without its last character where a word
        follows. Long runs are cut out there and merged on their own.
        """
        parts, at = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            parts += [self.texts.encode_to_numpy(text[at: gap.start()]), self.gaps.encode_to_numpy(text[gap.start(): end])]
            at = end
        return np.concatenate([*parts, self.texts.encode_to_numpy(text[at:])])


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise every document and cut those of over ``capacity`` tokens.

    ``vocabulary`` is a token rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names; every executor
    needs it. A document is its tokens and an end token, so an empty or null
    text is the end token alone. Only the first piece of a document may be
    shorter than ``capacity`` when it is cut.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids``, the tokens as little-endian unsigned 32-bit numbers. A
    null ``doc_id`` stays null.
    """
    ship_code_with_tasks()
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches):
        encoding = ByteTokens(path)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(low, 500)
                for doc, text in zip(some.column("doc_id").to_pylist(), some.column("text"), strict=True):
                    ids = np.append(encoding.encode(text.as_py() or ""), END).astype("<u4")
                    end, piece = (len(ids) - 1) % capacity + 1, 0
                    start = 0
                    while start < len(ids):
                        rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                        start, end, piece = end, end + capacity, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _complete(room: int, counts: np.ndarray) -> list[int]:
    """The filling of ``room`` that wastes least, larger pieces first.

    Depth-first over undominated fillings: a single piece that fills the rest
    beats any set of smaller ones. The first filling tried is the best fit, and
    it stands until one with less waste is found. A branch ends when all pieces
    that it may still use can't bring the waste below that.
    """
    best: tuple[int, list[int]] = (room + 1, [])
    steps = 0
    sizes = np.flatnonzero(counts)
    supply = np.cumsum(sizes * counts[sizes])  # tokens in all pieces up to each size

    def search(left: int, largest: int, picked: list[int]) -> bool:
        nonlocal best, steps
        if left and left <= largest and counts[left] > picked.count(left):
            best = (0, [*picked, left])
            return True
        if left < best[0]:
            best = (left, picked)
        if not left or steps > SEARCH_STEPS:
            return not left
        for at in range(int(np.searchsorted(sizes, min(left, largest), "right")) - 1, -1, -1):
            size = int(sizes[at])
            steps += 1
            if steps > SEARCH_STEPS or left - supply[at] >= best[0]:
                return False
            if counts[size] > picked.count(size) and search(left - size, size, [*picked, size]):
                return True
        return False

    search(room, room, [])
    return best[1]


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Fill sequences of len(counts) - 1 tokens with counts[n] pieces of every length n.

    Returns rows (length, first rank, first sequence, offset), sorted: the pieces
    of a length, from that rank on, take consecutive sequences at that offset.
    A filling is repeated as often as its pieces last, so there are few rows
    however many pieces there are.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while counts.any():
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        picked = [largest, *(_complete(capacity - largest, counts) if largest < capacity else [])]
        counts[largest] += 1
        need = np.bincount(picked, minlength=capacity + 1)
        times = int((counts[need > 0] // need[need > 0]).min())
        offset = 0
        for size in picked:
            rows.append((size, used[size], sequence, offset))
            used[size] += times
            offset += size
        counts -= need * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece its sequence and its offset there, with as few sequences as the search finds.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and should be a
    stored table, as it is read twice. All its columns are kept, and
    ``sequence_id`` and ``offset`` are added. Offsets leave no gap.
    """
    ship_code_with_tasks()
    spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_spread", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    counted = dealt.groupBy("length", "_spread").agg(F.count("*").alias("_n"))
    lengths = counted.groupBy("length").agg(F.sum("_n").alias("n")).toArrow()  # at most one row per token of a sequence
    counts = np.zeros(capacity + 1, np.int64)
    counts[lengths["length"].to_numpy()] = lengths["n"].to_numpy()
    places = plan_sequences(counts)

    before = counted.select("length", "_spread", (F.sum("_n").over(Window.partitionBy("length").orderBy("_spread")) - F.col("_n")).alias("_before"))
    ranked = dealt.join(before, ["length", "_spread"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("length", "_spread").orderBy("doc_id", "piece")) - 1)

    columns = pieces.columns

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            row = np.empty(len(rank), np.int64)
            for size in np.unique(length):
                low, high = np.searchsorted(places[:, 0], [size, size + 1])
                mine = length == size
                row[mine] = low + np.searchsorted(places[low:high, 1], rank[mine], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(places[row, 2] + rank - places[row, 1]), pa.array(places[row, 3])],
                [*columns, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack documents, keeping a checksum of every piece's tokens instead of the tokens.

    The pieces are stored once in the shared folder, so that planning and placing
    don't tokenise again.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "pieces")
    (token_pieces(docs, vocabulary, capacity)
     .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(stored))
    return pack_pieces(spark.read.parquet(stored), capacity)


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of table ``documents`` in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")))
