"""Column expressions for reading typed fields out of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing whitespace and control characters (U+0000 to U+0020
# and U+007F to U+009F).
_EDGE_CONTROL = r"^[\x00-\x20\x7F-\x9F]+|[\x00-\x20\x7F-\x9F]+$"

# A whole number: optional sign, then digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent; or NaN.
DECIMAL_NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def strip_control(col: Column) -> Column:
    """Remove surrounding whitespace and control characters."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def whole_number(text: Column) -> Column:
    """``text`` (already stripped) as BIGINT, or null when it is not a whole number."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """``text`` (already stripped) as DOUBLE, or null when it is not a decimal number."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


# A field in double quotes, where a doubled quote stands for one. The quantifiers never
# step back, so that the length of a line doesn't matter.
_QUOTED = r'"(?:[^"]++|"")*+"'


def csv_fields(line: Column) -> Column:
    """Split a CSV record at commas outside quoted fields.

    Quoted fields lose their surrounding quotes and doubled quotes inside them
    become one quote, as in RFC 4180. A quote elsewhere in a field is an ordinary
    character.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(f"^{_QUOTED}$"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f))
