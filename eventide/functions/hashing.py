"""String hashing for bitmap visitor counting.

The hash is the classic 31-style polynomial string hash with a configurable
multiplier: ``h = h * seed + u`` over the UTF-16 code units ``u`` of the text,
starting from 0 and wrapping at 32 bits. A value's slot in a bitmap of ``cap``
bits (a power of two) is ``(cap - 1) AND h`` with ``h`` sign-extended, which
equals the low bits of ``h`` read as an unsigned number.

Everything is a built-in expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32


def utf16_units(text: Column) -> Column:
    """ARRAY<BIGINT> of the UTF-16 code units of ``text``, in order."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1)
    return F.transform(hex_units, lambda h: F.conv(h, 16, 10).cast("bigint"))


def string_hash_unsigned(text: Column, seed: int) -> Column:
    """The wrapped 32-bit hash of ``text`` as an unsigned BIGINT in [0, 2^32)."""
    return _fold(utf16_units(text), seed)


def string_hash32(text: Column, seed: int) -> Column:
    """The same hash as a signed 32-bit value (the JVM ``int`` result)."""
    u = string_hash_unsigned(text, seed)
    return F.when(u >= F.lit(1 << 31), u - F.lit(_TWO_32)).otherwise(u).cast("int")


def bitmap_slot(text: Column, seed: int, cap: int) -> Column:
    """Slot of ``text`` in a bitmap of ``cap`` bits: ``(cap - 1) AND h``."""
    if cap <= 0 or cap & (cap - 1) or cap > _TWO_32:
        raise ValueError(f"cap must be a power of two no larger than 2^32, got {cap}")
    return string_hash_unsigned(text, seed).bitwiseAND(F.lit(cap - 1))


def _fold(units: Column, seed: int) -> Column:
    return F.aggregate(units, F.lit(0).cast("bigint"),
                       lambda h, u: F.pmod(h * F.lit(seed) + u, F.lit(_TWO_32)))


def decimal_slot(number: Column, seed: int, cap: int) -> Column:
    """Slot of a whole number written in plain decimal.

    Decimal digits and the minus sign are single ASCII code units, so the hash
    folds the characters' codes directly, without the UTF-16 encoding that
    arbitrary text needs.
    """
    if cap <= 0 or cap & (cap - 1) or cap > _TWO_32:
        raise ValueError(f"cap must be a power of two no larger than 2^32, got {cap}")
    chars = F.split(number.cast("string"), "", -1)
    return _fold(F.transform(chars, F.ascii), seed).bitwiseAND(F.lit(cap - 1))
