"""The string hash and bitmap slots against a plain Python fold."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_slot, decimal_slot, string_hash32


def _fold(text: str, seed: int) -> int:
    units = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * seed + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
    return h


def test_text_hash_matches_a_utf16_fold(spark):
    texts = ["", "a", "sensor_1", "naïve", "日本語", "😀 emoji", "x" * 40]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", string_hash32(F.col("t"), 31).alias("h"),
                    bitmap_slot(F.col("t"), 61, 1 << 29).alias("s")).collect()
    for t, h, s in got:
        u = _fold(t, 31)
        assert h == (u - (1 << 32) if u >= 1 << 31 else u)
        assert s == _fold(t, 61) & ((1 << 29) - 1)
    assert string_hash32(F.lit("hello"), 31) is not None


def test_decimal_slot_equals_the_text_slot(spark):
    numbers = [0, 7, -5, 543462, 123456789012, -(1 << 63), (1 << 63) - 1, None]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    rows = df.select(decimal_slot(F.col("n"), 61, 1 << 29).alias("a"),
                     bitmap_slot(F.col("n").cast("string"), 61, 1 << 29).alias("b")).collect()
    assert all(a == b for a, b in rows)
    assert [a for a, _ in rows][-1] is None
