"""Column expressions for raw text: line ends, strict integers, fields, tuple text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# An optional sign then ASCII digits, anchored at the very end of the text.
# ``\z`` is used instead of ``$`` because ``$`` also matches before a final
# carriage return or newline, which would let "12\r" pass as an integer.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of the text, if present."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def is_strict_int32(c: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within 32-bit range.

    Surrounding spaces, decimals, other minus signs and empty text are rejected
    (Spark's own cast would trim spaces).  Never null: a null input is invalid.
    """
    text = _col(c)
    as_long = text.try_cast("bigint")
    ok = (text.rlike(STRICT_INTEGER_PATTERN)
          & as_long.isNotNull()
          & as_long.between(F.lit(INT32_MIN), F.lit(INT32_MAX)))
    return F.coalesce(ok, F.lit(False))


def strict_int32(c: Column | str) -> Column:
    """The text as an INT when :func:`is_strict_int32` holds, else null."""
    text = _col(c)
    return F.when(is_strict_int32(text), text.try_cast("bigint").cast("int"))


def fields(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, keeping empty and trailing fields (limit -1)."""
    return F.split(_col(c), _escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is too short."""
    return F.get(parts, index)


def _escape(sep: str) -> str:
    special = set(".^$|?*+()[]{}\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def _as_text(c: Column) -> Column:
    # Tuples print a missing value as the word null, the way a JVM tuple does.
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_text(*cols: Column | str) -> Column:
    """Format values as ``(a,b,c)``, the text form of a tuple."""
    parts = [_as_text(_col(c)) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def delimited_text(*cols: Column | str, sep: str = ",") -> Column:
    """Join values with ``sep`` as they are, no quoting (nulls as empty fields)."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)
