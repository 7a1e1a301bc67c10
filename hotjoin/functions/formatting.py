"""The nested-tuple text format of joined rows.

A joined row is written as ``(key,((left fields),(right fields)))`` with no
spaces added: integers plain, floats as their shortest decimal with ``.0``
when whole, null as ``null`` and text as stored (a comma inside a text field
is not escaped).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def float_text(c: Column) -> Column:
    """Shortest decimal text of a FLOAT, positional, ``.0`` when whole.

    Spark renders floats with the shortest digits that read back as the same
    FLOAT, switching to exponent notation outside [1e-3, 1e7). Those are
    written out from the same digits.
    """
    s = c.cast("string")
    written_out = F.call_function("format_number", s.cast("double"), F.lit("0.0" + "#" * 60))
    return F.when(F.contains(s, F.lit("E")), written_out).otherwise(s)


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Text of one value in the tuple format; null prints as ``null``."""
    if isinstance(data_type, T.FloatType):
        text = float_text(c)
    elif isinstance(data_type, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def tuple_text(cols: list[tuple[Column, T.DataType]]) -> Column:
    """Comma-joined values in parentheses."""
    parts = [F.lit("(")]
    for i, (c, t) in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(value_text(c, t))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def join_line(df, key: str, left_cols: list[str], right_cols: list[str]) -> Column:
    """``(key,((left...),(right...)))`` for one joined row of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    left = tuple_text([(F.col(c), types[c]) for c in left_cols])
    right = tuple_text([(F.col(c), types[c]) for c in right_cols])
    return F.concat(
        F.lit("("), value_text(F.col(key), types[key]), F.lit(",("), left, F.lit(","), right, F.lit("))")
    )
