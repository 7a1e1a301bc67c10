"""Where rows are put, so that filters on either of two columns open few files."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Quantiles that are taken per piece of a slab, so that pieces come out even.
_STEPS = 16


def grid(df: DataFrame, across: str, along: str, n: int, cell: str) -> DataFrame:
    """``df`` with the number of the ``cell`` of each row, about ``n`` cells of equal size.

    The table is cut into slabs by ``across``, and each slab into pieces by
    ``along``. A cell so has a narrow range of both columns, and a filter on one of
    them concerns about the square root of ``n`` cells. A value of ``across`` that
    is too frequent for one slab is spread over several. Rows with a null are in
    the first slab or piece. What is collected and broadcast depends on ``n`` alone.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    slabs = round(sqrt(n))
    accuracy = max(10_000, 100 * slabs)
    shares = [i / slabs for i in range(1, slabs)]
    ends = shares and df.agg(F.percentile_approx(across, shares, accuracy)).first()[0] or []

    def below(ends: Column, value: Column, too: bool = False) -> Column:
        return F.size(F.filter(ends, lambda end: end <= value if too else end < value))

    slab = F.lit(0)
    if ends:
        low, high = (below(F.lit(ends), F.col(across), too) for too in (False, True))
        slab = F.when(F.col(across).isNull(), 0).otherwise(low + F.pmod(F.xxhash64(along), high - low + 1).cast("int"))
    rows = df.withColumn("__slab", slab)

    steps = _STEPS * slabs
    quantiles = F.percentile_approx(along, [i / steps for i in range(1, steps)], accuracy).alias("__quantiles")
    sizes = rows.groupBy("__slab").agg(F.count(F.lit(1)).alias("__n"), quantiles)
    share = F.col("__n") * n / F.sum("__n").over(Window.partitionBy())
    pieces = F.greatest(F.lit(1), F.least(F.lit(steps), F.round(share))).cast("int")
    # The quantiles at which one piece ends and the next begins.
    cuts = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(steps)), lambda i: i < F.col("__pieces")),
        lambda i: F.get("__quantiles", F.round(i * steps / F.col("__pieces")).cast("int") - 1),
    )
    cuts = sizes.withColumn("__pieces", pieces).select("__slab", cuts.alias("__cuts"))
    piece = F.greatest(F.lit(0), below(F.col("__cuts"), F.col(along)))
    return rows.join(F.broadcast(cuts), "__slab").select(*df.columns, (F.col("__slab") * steps + piece).alias(cell))
