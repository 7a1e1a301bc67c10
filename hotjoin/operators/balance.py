"""Greedy largest-first assignment of keys to buckets, computed distributed.

The rule: take keys by count descending, then key ascending, and give each to
the bucket with the smallest total so far (ties to the lowest bucket number).
Done one key at a time this is a sequential loop over all keys. It is
computed here without such a loop:

* Keys with the same count form a *level*. Within a level every key adds the
  same weight c, so bucket j receives keys at totals T_j, T_j + c, T_j + 2c,
  ... and the greedy simply merges these sequences. Writing
  T_j = base + c * a_j + r_j (0 <= r_j < c), the picks come in rounds: round n
  serves every bucket with a_j <= n, in order of (r_j, j). The bucket of the
  i-th key of a level is therefore a closed-form function of i and of the
  level's starting totals.
* The driver walks the levels (one row per distinct count, at most
  sqrt(2 * rows) of them) to get each level's starting totals.
* Each key's position within its level comes from a global sort: the rank is
  the partition's offset (a running sum over per-partition counts, joined
  back by broadcast) plus the row's index within its partition. The sorted
  table is checkpointed so both passes see the same partitions.
* The buckets are then computed per key in Arrow batches.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotjoin.operators import keys as K
from hotjoin.operators.sampling import partition_offsets
from hotjoin.session import checkpoint_root

# The per-batch bucket computation runs in Python workers. Shipping this
# module's functions by value means executors need numpy and pandas only,
# not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _round_of(a: np.ndarray, i: np.ndarray) -> np.ndarray:
    """For each row, the round n with P(n) <= i < P(n + 1).

    ``a`` has one row of b integers per query; P(n) = sum_j max(0, n - a_j)
    counts the picks made before round n.
    """
    lo = np.zeros(len(i), dtype=np.int64)
    hi = a.max(axis=1) + i + 1
    while np.any(lo < hi):
        mid = (lo + hi + 1) // 2
        picks = np.maximum(0, mid[:, None] - a).sum(axis=1)
        ok = picks <= i
        lo = np.where(ok, mid, lo)
        hi = np.where(ok, hi, mid - 1)
    return lo


def locate(a: np.ndarray, r: np.ndarray, i: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Round, position in the round and bucket of the i-th pick of a level."""
    b = a.shape[1]
    n = _round_of(a, i)
    before = np.maximum(0, n[:, None] - a).sum(axis=1)
    pos = i - before
    order_key = np.where(a <= n[:, None], r * b + np.arange(b)[None, :], np.iinfo(np.int64).max)
    order = np.argsort(order_key, axis=1, kind="stable")
    bucket = order[np.arange(len(i)), pos]
    return n, pos, bucket


def level_parameters(levels: list[tuple[int, int]], b: int) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """Starting state of each level: (a, r, first global rank), by count.

    ``levels`` are (count, number of keys) pairs in count-descending order.
    """
    totals = np.zeros(b, dtype=np.int64)
    params = {}
    start = 0
    for c, nkeys in levels:
        base = totals.min()
        a = (totals - base) // c
        r = (totals - base) % c
        params[c] = (a.copy(), r.copy(), start)
        n, pos, _ = locate(a[None, :], r[None, :], np.array([nkeys - 1], dtype=np.int64))
        n, pos = int(n[0]), int(pos[0])
        picks = np.maximum(0, n - a)
        order_key = np.where(a <= n, r * b + np.arange(b), np.iinfo(np.int64).max)
        served = np.argsort(order_key, kind="stable")[: pos + 1]
        picks[served] += 1
        totals = totals + c * picks
        start += nkeys
    return params


def greedy_buckets(df: DataFrame, key: str = "cust_id", b: int = 16) -> DataFrame:
    """Each non-null key with its row count and its greedy largest-first bucket."""
    if b < 1:
        raise ValueError("b must be >= 1")
    spark = df.sparkSession
    checkpoint_root(spark)
    counts = K.row_counts(df, key, "count")
    levels = [
        (r["count"], r["n"])
        for r in counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("count").desc()).collect()
    ]
    schema = T.StructType(
        [T.StructField(key, df.schema[key].dataType), T.StructField("count", T.LongType()), T.StructField("bucket", T.IntegerType())]
    )
    if not levels:
        return spark.createDataFrame([], schema)
    params = level_parameters(levels, b)

    ordered = counts.orderBy(F.col("count").desc(), F.col(key).asc())
    tagged = ordered.select(
        key,
        "count",
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("idx"),
    ).checkpoint(eager=True)
    ranked = tagged.join(F.broadcast(partition_offsets(tagged, "pid")), "pid").select(
        key, "count", (F.col("__offset") + F.col("idx")).alias("rank")
    )

    level_of = {c: n for n, c in enumerate(params)}
    a_all = np.stack([params[c][0] for c in params])
    r_all = np.stack([params[c][1] for c in params])
    first_all = np.array([params[c][2] for c in params], dtype=np.int64)

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf["rank"].to_numpy(dtype=np.int64)
            cnt = pdf["count"].to_numpy(dtype=np.int64)
            li = pdf["count"].map(level_of).to_numpy(dtype=np.int64)
            _, _, bucket = locate(a_all[li], r_all[li], g - first_all[li])
            yield pd.DataFrame({key: pdf[key], "count": cnt, "bucket": bucket.astype(np.int32)})

    return ranked.mapInPandas(assign, schema)
