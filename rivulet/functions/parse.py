"""Raw delimited lines to typed columns, picking fields by position.

A field spec is ``(name, index, type)``: the zero-based field number after
splitting at every separator, and the Spark SQL type to read it as.  Integer
types use the strict rule of :func:`rivulet.functions.text.is_strict_int32`
for ``int`` and an optional sign plus ASCII digits for ``bigint``; strings
are kept as written.  With ``strict=True`` a missing field or a bad number
fails the query (ANSI casts); otherwise such lines are marked invalid.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import field, fields, is_strict_int32

FieldSpec = tuple[str, int, str]

_DIGITS = r"^[+-]?[0-9]+\z"


def _valid(text: Column, type_name: str) -> Column:
    if type_name in ("int", "integer"):
        return is_strict_int32(text)
    if type_name in ("bigint", "long"):
        return F.coalesce(text.rlike(_DIGITS) & text.try_cast("bigint").isNotNull(),
                          F.lit(False))
    return text.isNotNull()


def parse_fields(df: DataFrame, specs: Sequence[FieldSpec], column: str = "value",
                 sep: str = ",", keep: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """``(*keep, *names)`` typed from the fields of ``column``.

    ``strict=True``: a short line or a field that is not a valid number raises
    an error when the query runs.  ``strict=False``: adds a boolean ``valid``
    column and leaves the typed values of invalid lines null.
    """
    parts = fields(column, sep)
    staged = df.select(*keep, parts.alias("__parts"))
    p = F.col("__parts")
    ok = F.lit(True)
    for _, index, type_name in specs:
        ok = ok & (F.size(p) > index) & _valid(field(p, index), type_name)
    cols = []
    for name, index, type_name in specs:
        raw = field(p, index)
        if strict:
            checked = F.when(ok, raw).otherwise(
                F.raise_error(F.concat(F.lit("malformed line: "), F.concat_ws(sep, p))))
            cols.append(checked.cast(type_name).alias(name))
        else:
            cols.append(F.when(ok, raw.try_cast(type_name)).alias(name))
    out = staged.select(*keep, *cols, *([] if strict else [ok.alias("valid")]))
    return out
