"""Approximate key statistics with fixed-size summaries.

At very large scale an exact count per key means shuffling one partial count
per (map task, key). These operators keep memory per task independent of the
number of distinct keys:

* ``heavy_hitters``: a frequent-items sketch (``approx_top_k``), one pass;
* ``count_min``: a count-min sketch built as a grouped count over
  ``depth x width`` cells, queried per key with broadcast joins;
* ``distinct_estimate``: HyperLogLog++ (``approx_count_distinct``);
* ``sampled_shares``: key shares from a Bernoulli sample of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame,
    key: str = "cust_id",
    report_share: float = 0.02,
    max_tracked: int = 10_000,
) -> DataFrame:
    """Keys whose estimated count reaches the reporting level, with estimates.

    One aggregation pass computes the row count and a frequent-items sketch
    that tracks at most ``max_tracked`` items; its count error is about
    3.5 / max_tracked of the rows. A key is reported when its estimate
    reaches 3/4 of ``report_share`` of all rows (null keys included in the
    denominator), so every key above the share is found and keys below half
    of it are not. Columns: key, ``est_count``.
    """
    if not 0 < report_share <= 1:
        raise ValueError("report_share must be in (0, 1]")
    top = int(1 / (report_share / 2)) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col(key), F.lit(top), F.lit(max_tracked)).alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias(key), F.col("t.count").cast("long").alias("est_count")
    )
    level = F.lit(0.75 * report_share) * F.col("n")
    return items.where(F.col(key).isNotNull() & (F.col("est_count") >= level)).select(key, "est_count")


def count_min_cells(df: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    """The cells of a count-min sketch of ``key``: (row, bucket, cell).

    Each row of ``df`` adds one to one bucket in each of the ``depth`` sketch
    rows. Spark's partial aggregation keeps at most depth x width groups per
    task, whatever the number of keys.
    """
    return (
        _key_cells(df.where(F.col(key).isNotNull()).select(key), key, depth, width)
        .groupBy("row", "bucket")
        .agg(F.count(F.lit(1)).alias("cell"))
    )


def _key_cells(df: DataFrame, key: str, depth: int, width: int) -> DataFrame:
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    exploded = df.select(F.col(key), F.explode(rows).alias("row"))
    bucket = F.pmod(F.xxhash64(F.col(key), F.col("row")), F.lit(width)).cast("int")
    return exploded.select(key, "row", bucket.alias("bucket"))


def count_min(df: DataFrame, key: str = "cust_id", depth: int = 4, width: int = 1 << 15) -> DataFrame:
    """Per distinct non-null key, its count-min estimate ``est_count``.

    The estimate never falls below the true count. With width w the excess
    exceeds 2/w of the rows in a row with probability at most 1/2, and the
    minimum over ``depth`` independent rows makes that rare. The sketch is
    built once (depth x width cells, a fixed size) and broadcast. Each
    distinct key expands to its ``depth`` cells, looks them up map-side and
    takes the minimum; the keys keep the partitioning of the distinct step,
    so the minimum needs no further shuffle.
    """
    cells = F.broadcast(count_min_cells(df, key, depth, width))
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    probes = _key_cells(keys, key, depth, width).join(cells, ["row", "bucket"], "left")
    return probes.groupBy(key).agg(F.min(F.coalesce("cell", F.lit(0))).cast("long").alias("est_count"))


def distinct_estimate(df: DataFrame, key: str = "cust_id", rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct non-null keys."""
    return df.select(F.approx_count_distinct(key, rsd).cast("long").alias("est_keys"))


def sampled_shares(
    df: DataFrame,
    key: str = "cust_id",
    threshold: float = 0.05,
    sample_rows: int = 200_000,
    seed: int = 17,
) -> DataFrame:
    """Keys whose share in a Bernoulli sample reaches ``threshold``.

    The sample fraction is chosen so the sample holds about ``sample_rows``
    rows whatever the table size (the whole table when it is smaller). The
    share's standard error is then at most 0.5 / sqrt(sample_rows). The
    denominator is the sample's row count, null keys included.
    """
    n = df.count()
    fraction = 1.0 if n <= sample_rows else sample_rows / n
    sample = df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = sample.select(key)
    size = sample.select(F.count(F.lit(1))).scalar()
    counts = sample.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return (
        counts.select(key, (F.col("c") / size).alias("est_share"))
        .where(F.col("est_share") >= F.lit(threshold))
    )


def join_size(left: DataFrame, right: DataFrame, key: str = "cust_id") -> DataFrame:
    """One row: the row count of the inner join, from per-key counts.

    Both sides are reduced to (key, count) with partial aggregation and the
    products of matching counts are summed. Only per-key counts are
    shuffled, never payloads, and no joined row is built.
    """
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("l"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("r"))
    return lc.join(rc, key).select(
        F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("long").alias("est_rows")
    )
