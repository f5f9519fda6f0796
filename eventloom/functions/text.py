"""Delimited-text helpers with the splitting and number rules of the input formats.

All helpers return JVM-side column expressions, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Integers in the logs: an optional sign followed by ASCII digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(sep: str) -> str:
    """Pattern for the separator itself. For one character in this form, a text is split without compiling a pattern for each row."""
    if len(sep) == 1:
        return sep if sep.isalnum() else "\\" + sep
    return r"\Q" + sep + r"\E"


def split_fields(c: ColumnOrName, sep: str) -> Column:
    """Split on a one-character separator and drop trailing empty fields.

    An empty text gives one empty field, a text of separators only gives none,
    leading and inner empty fields are kept: ``" a  b  "`` split on a space gives
    ``["", "a", "", "b"]``.
    """
    s = _col(c)
    q = _quote(sep)
    stripped = F.rtrim(s, F.lit(sep))
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def field(arr: ColumnOrName, position: int) -> Column:
    """1-based field of a split result; null when the line is shorter."""
    return F.get(_col(arr), position - 1)


def is_strict_int(c: ColumnOrName) -> Column:
    return _col(c).rlike(STRICT_INT_PATTERN)


def strict_int(c: ColumnOrName) -> Column:
    """32-bit integer of an optional sign and digits; null for anything else or overflow."""
    s = _col(c)
    return F.when(is_strict_int(s), s.try_cast("int"))


def strict_long(c: ColumnOrName) -> Column:
    """64-bit integer of an optional sign and digits; null for anything else or overflow."""
    s = _col(c)
    return F.when(is_strict_int(s), s.try_cast("bigint"))


def to_double(c: ColumnOrName) -> Column:
    """Decimal number, ``NaN`` included; null when the text is not a number."""
    return _col(c).try_cast("double")


def java_trim(c: ColumnOrName) -> Column:
    """Strip leading and trailing control characters and spaces (code points up to U+0020)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
