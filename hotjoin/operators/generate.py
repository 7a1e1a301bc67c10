"""Reproducible generated tables, computed by Spark over ``spark.range``.

Every random value is a pure function of (seed, column tag, row id), taken
from a 64-bit xxHash of those values. So a table is the same whatever the
cluster size, partition count or task retries, different seeds give different
tables, and any row can be recomputed on its own. Generation is fully distributed: each
task computes its own slice of ids, nothing is built on the driver.

Column kinds (``ColumnSpec.kind``):

* ``int``: uniform integer on [lo, hi], both ends included;
* ``float``: uniform FLOAT on [lo, hi);
* ``string``: uniform length on [lo, hi] over the 62 ASCII letters and digits;
* ``choice``: one of ``values``, equally likely;
* ``gaussian``: normal with mean ``lo`` and standard deviation ``hi``,
  truncated toward zero to an INT (Box-Muller on two uniform draws).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Transactions generated per customer by the dataset generator.
TRANSACTIONS_PER_CUSTOMER = 2.643

# Keeps 62 bits of a hash: a non-negative long.
_DRAW_MASK = (1 << 62) - 1
# Resolution of uniform draws in [0, 1).
_UNIT_STEPS = 1 << 24


def _hash(seed: int, tag: str, ident: Column) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{tag}"), ident)


def draw(seed: int, tag: str, ident: Column) -> Column:
    """A non-negative 62-bit integer drawn from (seed, tag, id)."""
    return _hash(seed, tag, ident).bitwiseAND(F.lit(_DRAW_MASK))


def unit(seed: int, tag: str, ident: Column) -> Column:
    """A uniform double in [0, 1) drawn from (seed, tag, id)."""
    return F.pmod(draw(seed, tag, ident), F.lit(_UNIT_STEPS)).cast("double") / F.lit(float(_UNIT_STEPS))


def alnum(seed: int, tag: str, ident: Column, min_chars: int) -> Column:
    """Uniform letters and digits from (seed, tag, id), at least ``min_chars`` long.

    The bytes of several 64-bit hashes, base64-encoded with ``+``, ``/`` and
    ``=`` deleted, are uniform over the 62 ASCII letters and digits. Each
    hash gives about 10.7 of them; enough hashes are taken that falling short
    of ``min_chars`` has negligible probability.
    """
    words = max(2, math.ceil((min_chars + 20) * 3 / 32))
    raw = F.concat(
        *[F.unhex(F.lpad(F.hex(_hash(seed, f"{tag}:{w}", ident)), 16, "0")) for w in range(words)]
    )
    return F.translate(F.base64(raw), "+/=", "")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    lo: float = 0
    hi: float = 0
    values: tuple = field(default=())


def column(spec: ColumnSpec, seed: int, ident: Column) -> Column:
    t = spec.name
    if spec.kind == "int":
        span = int(spec.hi) - int(spec.lo) + 1
        return (F.lit(int(spec.lo)) + F.pmod(draw(seed, t, ident), F.lit(span))).cast("int")
    if spec.kind == "float":
        return (F.lit(float(spec.lo)) + F.lit(float(spec.hi - spec.lo)) * unit(seed, t, ident)).cast("float")
    if spec.kind == "string":
        lo, hi = int(spec.lo), int(spec.hi)
        length = F.lit(lo) + F.pmod(draw(seed, t, ident), F.lit(hi - lo + 1))
        return F.substring(alnum(seed, t, ident, hi), F.lit(1), length.cast("int"))
    if spec.kind == "choice":
        k = len(spec.values)
        idx = F.pmod(draw(seed, t, ident), F.lit(k)).cast("int")
        return F.element_at(F.array(*[F.lit(v) for v in spec.values]), idx + 1)
    if spec.kind == "gaussian":
        u1 = unit(seed, t + "1", ident)
        u2 = unit(seed, t + "2", ident)
        z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return (F.lit(float(spec.lo)) + F.lit(float(spec.hi)) * z).cast("int")
    raise ValueError(f"unknown column kind {spec.kind!r}")


def generate_table(
    spark: SparkSession, n: int, columns: list[ColumnSpec], seed: int, start: int = 0, id_name: str = "id"
) -> DataFrame:
    """``n`` rows with ids ``start``..``start+n-1`` and the given random columns."""
    if n < 0:
        raise ValueError("n must be >= 0")
    ids = spark.range(start, start + n).withColumnRenamed("id", id_name)
    ident = F.col(id_name)
    return ids.select(ident, *[column(c, seed, ident).alias(c.name) for c in columns])


# Column specifications of the generated tables.
SAMPLE_COLUMNS = [
    ColumnSpec("i", "int", 1, 10),
    ColumnSpec("f", "float", 100, 10000),
    ColumnSpec("s", "string", 10, 20),
    ColumnSpec("c", "choice", values=("female", "male")),
    ColumnSpec("g", "gaussian", 50, 30),
]

CUSTOMER_COLUMNS = [
    ColumnSpec("name", "string", 10, 20),
    ColumnSpec("age", "int", 10, 70),
    ColumnSpec("gender", "choice", values=("female", "male")),
    ColumnSpec("country_code", "int", 1, 10),
    ColumnSpec("salary", "float", 100, 10000),
]

TRANSACTION_COLUMNS = [
    ColumnSpec("num_items", "int", 1, 10),
    ColumnSpec("description", "string", 20, 50),
    ColumnSpec("total", "int", 10, 1000),
]


def generate_customers(spark: SparkSession, customers: int, seed: int) -> DataFrame:
    """Customers with keys 1..C and random attributes."""
    return generate_table(spark, customers, CUSTOMER_COLUMNS, seed, start=1, id_name="cust_id")


def hot_row_count(rows: int, skew) -> int:
    """``ceil(skew * rows)`` in exact decimal arithmetic."""
    return int((Decimal(str(skew)) * rows).to_integral_value(rounding=ROUND_CEILING))


def generate_transactions(
    spark: SparkSession, rows: int, skew, hot_keys: int, seed: int, key_range: int | None = None
) -> DataFrame:
    """``rows`` transactions; the first ``ceil(skew * rows)`` fall on keys 1..K.

    The other rows take keys uniform on K..``key_range`` (default ``rows``),
    so hot key K also receives ordinary rows and keys beyond the customer
    count have no customer.
    """
    validate(rows, skew, hot_keys)
    top = rows if key_range is None else key_range
    hot = hot_row_count(rows, skew)
    ids = spark.range(0, rows).withColumnRenamed("id", "trans_id")
    ident = F.col("trans_id")
    key_draw = draw(seed, "cust_id", ident)
    cust = F.when(
        ident < F.lit(hot), F.lit(1) + F.pmod(key_draw, F.lit(hot_keys))
    ).otherwise(F.lit(hot_keys) + F.pmod(key_draw, F.lit(top - hot_keys + 1)))
    return ids.select(
        cust.cast("long").alias("cust_id"),
        ident,
        *[column(c, seed, ident).alias(c.name) for c in TRANSACTION_COLUMNS],
    )


def validate(rows: int, skew, hot_keys: int) -> None:
    """Require 0 <= skew <= 1 and 1 <= hot_keys <= rows."""
    s = Decimal(str(skew))
    if not Decimal(0) <= s <= Decimal(1):
        raise ValueError("skew must be in [0, 1]")
    if not 1 <= hot_keys <= max(rows, 1):
        raise ValueError("the number of hot keys must be in [1, number of transactions]")


def dataset_sizes(customers: int) -> tuple[int, int]:
    """(customers, transactions) with transactions = int(customers * 2.643)."""
    return customers, int(customers * TRANSACTIONS_PER_CUSTOMER)


def generate_dataset(
    spark: SparkSession, customers: int, skew, hot_keys: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """(transactions, customers) of the skewed dataset for ``customers`` customers."""
    c, t = dataset_sizes(customers)
    validate(t, skew, hot_keys)
    tx = generate_transactions(spark, t, skew, hot_keys, seed, key_range=t)
    return tx, generate_customers(spark, c, seed)
