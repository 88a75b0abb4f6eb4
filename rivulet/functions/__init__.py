"""Scalar column expressions used by the operators and jobs."""

from rivulet.functions.parse import parse_fields
from rivulet.functions.text import (INT32_MAX, INT32_MIN, delimited_text, field, fields,
                                    is_strict_int32, strict_int32, strip_one_trailing_cr,
                                    tuple_text)

__all__ = [
    "INT32_MAX", "INT32_MIN", "delimited_text", "field", "fields", "is_strict_int32",
    "parse_fields", "strict_int32", "strip_one_trailing_cr", "tuple_text",
]
