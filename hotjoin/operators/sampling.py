"""Per-key capped sampling, first-arrival de-duplication and even repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def capped_sample(df: DataFrame, key: str, m: int, seed: int = 7) -> DataFrame:
    """At most ``m`` rows per key, each row of a larger group equally likely.

    A row's priority is a hash of the seed, its values and, among exact copies,
    its number, so the same seed picks the same rows however the table is
    stored. Each key keeps its ``m`` smallest. Spark plans the
    ``row_number <= m`` filter with a partial window group limit before the
    shuffle: each map task forwards at most ``m`` rows per key, so a hot key
    reaches its reducer as m rows per map task, never as all its rows. Groups
    of at most ``m`` rows are kept whole. The null key is one group.
    """
    if m < 0:
        raise ValueError("m must be >= 0")
    cols = df.columns
    w = Window.partitionBy(key).orderBy("__priority", "__copy")
    copies = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        copies.select(*[f"`{c}`" for c in cols], F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("__copy"))
        .withColumn("__priority", F.xxhash64(F.lit(seed), "__copy", *[F.col(f"`{c}`") for c in cols]))
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= m)
        .select(*cols)
    )


def first_arrivals(df: DataFrame, ident: str = "trans_id", arrival: str = "loaded_ts") -> DataFrame:
    """One row per ``ident``: the row with the earliest ``arrival``.

    ``row_number`` over each ident ordered by arrival, keeping the first.
    Spark plans the ``<= 1`` filter with a partial window group limit before
    the shuffle, so each map task forwards one row per ident: a group of
    copies holding a third of all rows arrives at its reducer as one row per
    map task. Rows tied on (ident, arrival) must be identical copies.
    """
    w = Window.partitionBy(ident).orderBy(F.col(arrival).asc_nulls_last())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 1).drop("__rn")


def partition_offsets(tagged: DataFrame, pid: str = "__pid") -> DataFrame:
    """Rows before each input partition: (pid, offset), one row per partition.

    A running sum over the per-partition row counts. The table has one row
    per input partition, so it is small enough to broadcast back.
    """
    sizes = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("__c"))
    running = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(pid, F.coalesce(F.sum("__c").over(running), F.lit(0)).alias("__offset"))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly the rows of ``df`` dealt evenly over ``n`` partitions, whatever their keys."""
    if n < 1:
        raise ValueError("n must be >= 1")
    return df.repartition(n)
