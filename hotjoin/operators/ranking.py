"""Positions and running totals in one global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotjoin.session import checkpoint_root

# Rows that one row of a count table becomes at a time.
BLOCK_ROWS = 100_000


def rank_rows(df: DataFrame, order: list[Column], rank: str, totals: dict[str, str]) -> DataFrame:
    """``df`` with each row's ``rank`` (from 1) in ``order`` and totals of the rows before it.

    ``totals`` maps a column to the name of the sum of its values in all
    earlier rows. ``order`` must leave no ties. Spark sorts the rows by range
    and the sorted table is checkpointed, so that every later step sees the same
    partitions; sums then run within partitions and over one row per partition.
    """
    checkpoint_root(df.sparkSession)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = (
        df.orderBy(*order).withColumn("__part", F.spark_partition_id()).withColumn("__at", position).checkpoint()
    )
    parts = tagged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__sum_{c}") for c in totals]
    )
    earlier_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "__part",
        F.coalesce(F.sum("__n").over(earlier_parts), F.lit(0)).alias("__start"),
        *[F.coalesce(F.sum(f"__sum_{c}").over(earlier_parts), F.lit(0)).alias(f"__start_{c}") for c in totals],
    )
    earlier = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__sum_{c}") for c in totals])
    return within.join(starts, "__part").select(
        *df.columns,
        (F.col("__start") + F.col("__at") + 1).alias(rank),
        *[(F.col(f"__start_{c}") + F.col(f"__sum_{c}")).alias(name) for c, name in totals.items()],
    )


def repeat_rows(df: DataFrame, count: str, number: str) -> DataFrame:
    """Each row ``count`` times, with ``number`` from 0; a row with a huge count is spread over many tasks."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    last = F.col(count) - 1
    blocks = df.where(F.col(count) > 0).withColumn(
        "__block", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(BLOCK_ROWS).cast("long")))
    )
    end = F.least(F.col("__block") + BLOCK_ROWS - 1, last)
    return (
        blocks.repartition(parts, *blocks.columns)
        .withColumn(number, F.explode(F.sequence(F.col("__block"), end)))
        .drop("__block")
    )
