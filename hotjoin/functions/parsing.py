"""Column expressions for the strict reading of comma-separated export lines.

The rules are those of the project's text format:

* a line is split on every comma; trailing empty fields are dropped, extra
  fields are ignored, and a line with too few fields is rejected;
* integer fields are stripped of characters with codes 0-32 at both ends and
  must then be an optional sign followed by ASCII digits, within the range
  of the column type;
* the salary field is a stripped decimal number with optional sign, fraction
  and exponent;
* text fields are kept exactly as written, spaces and quotes included.

Everything is a built-in expression, so parsing runs inside whole-stage
code generation with no Python in the loop. Invalid values become null and a
separate flag records validity, so a caller can both keep the good rows and
explain the bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with codes 0-32, stripped from both ends of a number field.
_CONTROL_CHARS = "".join(chr(i) for i in range(33))
# An optionally signed run of ASCII digits.
_INTEGER = r"^[+-]?[0-9]+\z"
# An optionally signed decimal with optional fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split on every comma, dropping trailing empty fields."""
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based), or null when the line is shorter."""
    return F.get(fields, F.lit(i))


def strip_control(c: Column) -> Column:
    """Remove characters of code 0-32 from both ends (a character-set trim)."""
    return F.btrim(c, F.lit(_CONTROL_CHARS))


def strict_integer(c: Column, sql_type: str = "bigint") -> Column:
    """Parse a strict integer field, or null when it is not one.

    ``try_cast`` returns null for values outside the type's range.
    """
    s = strip_control(c)
    return F.when(s.rlike(_INTEGER), s.try_cast(sql_type))


def strict_decimal_float(c: Column) -> Column:
    """Parse a strict decimal field as FLOAT, or null when it is not one."""
    s = strip_control(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("float"))


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # "bigint", "int", "float" or "text"


# Field layout of a purchase export line.
PURCHASE_LINE = (
    FieldSpec("cust_id", "bigint"),
    FieldSpec("trans_id", "bigint"),
    FieldSpec("num_items", "int"),
    FieldSpec("description", "text"),
    FieldSpec("total", "int"),
)

# Field layout of a shopper export line.
SHOPPER_LINE = (
    FieldSpec("cust_id", "bigint"),
    FieldSpec("name", "text"),
    FieldSpec("age", "int"),
    FieldSpec("gender", "text"),
    FieldSpec("country_code", "int"),
    FieldSpec("salary", "float"),
)


def parsed_value(fields: Column, i: int, spec: FieldSpec) -> Column:
    raw = field(fields, i)
    if spec.kind == "text":
        return raw
    if spec.kind == "float":
        return strict_decimal_float(raw)
    return strict_integer(raw, spec.kind)


def reason_from_values(n_fields: Column, layout=PURCHASE_LINE) -> Column:
    """The rejection reason from already parsed value columns.

    A numeric column is null exactly when its field is missing or invalid,
    so the reason needs no second parse.
    """
    reason = F.when(n_fields < F.lit(len(layout)), F.lit("too_few_fields"))
    for spec in layout:
        if spec.kind != "text":
            reason = reason.when(F.col(spec.name).isNull(), F.lit(f"bad_{spec.name}"))
    return reason
