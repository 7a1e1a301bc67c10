"""Compare two results that should hold the same rows, each in the same number of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = ["first_copies", "second_copies"]


def _print(columns: list[str]) -> list[Column]:
    """Two hashes that tell rows apart, nulls and their places included."""
    values = [x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"__print{seed}") for seed in (1, 2)]


def _copies(first: DataFrame, second: DataFrame, by: list[str]) -> DataFrame:
    """What the results hold in different numbers, with the number of copies in each."""
    sides = [df.select(*[f"`{c}`" for c in by], F.lit(n).alias("__side")) for n, df in enumerate((first, second))]
    counts = [F.count_if(F.col("__side") == n).alias(name) for n, name in enumerate(COPIES)]
    return sides[0].unionByName(sides[1]).groupBy(*[f"`{c}`" for c in by]).agg(*counts).where("first_copies != second_copies")


def differing_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every distinct row that two results hold in different numbers, with its copies in each.

    Null equals null, and the order of rows and columns doesn't matter. Hashes of
    the rows are counted first. Only rows whose hash differs in number are
    counted themselves, so results that are nearly equal cost little more than
    reading them twice.
    """
    columns = first.columns
    if sorted(columns) != sorted(second.columns):
        raise ValueError("the results have different columns")
    printed = [df.select(*[f"`{c}`" for c in columns], *_print(columns)) for df in (first, second)]
    prints = ["__print1", "__print2"]
    suspects = _copies(*printed, prints).select(prints)
    found = [df.join(suspects, prints, "left_semi") for df in printed]
    return _copies(*found, columns)


def differences_by_key(differing: DataFrame, key: str) -> DataFrame:
    """How many copies the second result lacks, and has too many, for each key that differs."""
    more = F.col("first_copies") - F.col("second_copies")
    sums = [F.sum(F.greatest(x, F.lit(0))).alias(name) for x, name in ((more, "missing"), (-more, "extra"))]
    return differing.groupBy(key).agg(*sums)
