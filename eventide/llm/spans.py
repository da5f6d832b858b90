"""Whole-column text arithmetic: words, lines and hashes of many texts at once.

A batch of texts is kept as Arrow holds it: one byte array and the offsets of
the texts in it. Words, lines, shingles and byte strings are then index ranges
of that array, and their hashes come from running sums, so no Python object is
made per text or word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SEPARATORS)] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of a number modulo 2 ** 64, computed as far as they are needed.

    They travel to executors empty: the table is as long as the longest block hashed.
    """

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, np.uint64)

    def __reduce__(self):
        return type(self), (self.base,)

    def first(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), 2**64))
            self.table = np.concatenate([self.table, self.table * step])
        return self.table[:n]


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys evenly (a one-to-one mapping)."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def running(codes: np.ndarray) -> np.ndarray:
    """Running sums from which range_hash takes the hash of any range of ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWERS.first(len(codes)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the codes in [start, end) for every pair of bounds."""
    return mix((sums[ends] - sums[starts]) * _INVERSE_POWERS.first(len(sums))[starts])


def gapped_hash(sums: np.ndarray, starts: np.ndarray, gaps: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """range_hash of the codes in [start, end) if the one at ``gap`` weren't there."""
    around = sums[gaps] - sums[starts] + (sums[ends] - sums[gaps + 1]) * np.uint64(_BASE_INVERSE)
    return mix(around * _INVERSE_POWERS.first(len(sums))[starts])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values; width - 1 fewer results than values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have * 2 <= width:
        out = pick(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def winnowed(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes, mixed again.

    The smallest of many hashes is nearly always small itself. Dealt as they are,
    such keys would fill the first few buckets and leave the others empty.
    """
    return mix(sliding(hashes, width))


class Texts:
    """A batch of texts as one byte array.

    data: the bytes of all texts; bounds: text i is data[bounds[i]:bounds[i + 1]].
    A null text counts as an empty one.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = whole[bounds[0]: bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @staticmethod
    def codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit code for every byte; with ``lower``, A-Z count as a-z."""
        codes = _BYTE_CODES
        if lower:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        return codes[data]

    def byte_codes(self, lower: bool = False) -> np.ndarray:
        return self.codes(self.data, lower)

    def pieces(self, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the maximal runs of bytes that don't separate."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(separates[self.data], out=inside[1:-1])
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        first[edges] = inside[1:-1][edges]
        last[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.bounds, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of all words."""
        return self.pieces(_IS_SPACE)


def in_one(owner: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive pieces: whether one text holds them all."""
    return owner[width - 1:] == owner[: max(0, len(owner) - width + 1)]


def in_blocks(batches, columns: list[str], size: int = 4_000_000):
    """Cut Arrow batches into blocks of about ``size`` bytes of text, never inside a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(block)) + 1 if len(block) else []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.select(columns).slice(start, end - start)


def runs(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal neighbours that one text owns."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])))
    return starts, np.diff(np.append(starts, len(values)))


def distinct(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (text, key) entry once, sorted by text and key.

    Entries mostly come text by text. Bringing the few others to their text and then
    sorting each text's keys is much cheaper than sorting all entries by both.
    """
    order = np.argsort(owner, kind="stable")
    owner, keys = owner[order], keys[order]
    firsts, sizes = runs(owner, owner)
    for first, size in zip(firsts[sizes > 1], sizes[sizes > 1], strict=True):
        keys[first: first + size].sort()
    starts, _ = runs(keys, owner)
    return owner[starts], keys[starts]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a stretch of ``width`` places from one of ``starts``."""
    depth = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + width, n), minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def packed(data: np.ndarray, bounds: np.ndarray, kind=None) -> pa.Array:
    """An Arrow array of the byte strings data[bounds[i]:bounds[i + 1]]."""
    return pa.Array.from_buffers(kind or pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
