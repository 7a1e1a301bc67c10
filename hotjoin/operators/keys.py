"""Key statistics: counts per key, hot-key lists and skew summaries.

Every statistic starts from one grouped count per key. Spark computes it with
a partial aggregate in each map task before the shuffle, so a key holding a
third of all rows reaches the reducer as one partial count per map task, not
as a third of the rows. Anything that has to reach the driver (a hot-key
list) is bounded by a parameter; a longer list stays a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Hot keys up to this number become an ``IN`` predicate that Spark pushes into
# the Parquet scan. A longer list stays a table and is joined.
LITERAL_KEYS = 1_000


def key_counts(df: DataFrame, key: str = "cust_id", name: str = "count") -> DataFrame:
    """Rows per key, the null key included as one group counting 0.

    ``count(key)`` counts non-null values, so the null group has count 0, as
    ``COUNT(column) ... GROUP BY column`` does in SQL.
    """
    return df.groupBy(key).agg(F.count(key).alias(name))


def row_counts(df: DataFrame, key: str = "cust_id", name: str = "rows") -> DataFrame:
    """Rows per non-null key, repeats included."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_keys(df: DataFrame, key: str = "cust_id", k: int = 3) -> DataFrame:
    """The ``k`` groups with most rows, ties by smaller key, null key last.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own k best groups and the final merge sees at most k per task.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    counts = key_counts(df, key)
    return counts.orderBy(F.col("count").desc(), F.col(key).asc_nulls_last()).limit(k)


def busiest_keys(df: DataFrame, key: str = "cust_id", k: int = 3) -> list:
    """The ``k`` non-null keys with most rows as a Python list, ties by smaller key.

    Only ``k`` values reach the driver.
    """
    counts = row_counts(df, key, "rows")
    rows = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k).collect()
    return [r[key] for r in rows]


def hot_key_candidates(
    df: DataFrame, key: str = "cust_id", k: int = 3, max_tracked: int = 10_000
) -> list:
    """The ``k`` busiest non-null keys, found without counting every key.

    A frequent-items sketch (``approx_top_k``, bounded memory per task, no
    shuffle of per-key counts) proposes a few times ``k`` candidates; their
    exact counts come from a second pass that only aggregates rows whose key
    is a candidate (the ``IN`` filter is pushed into the scan). On skewed
    data the result is the exact top ``k``; on flat data it is some of the
    busiest keys, which is all a join needs, since its hot list only
    affects speed.
    """
    if k == 0:
        return []
    wanted = max(4 * k, 32)
    sketch = df.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(wanted), F.lit(max_tracked)).alias("top")
    ).first()
    candidates = [t["item"] for t in (sketch["top"] or []) if t["item"] is not None]
    if not candidates:
        return []
    counts = row_counts(df.where(F.col(key).isin(candidates)), key, "rows")
    rows = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k).collect()
    return [r[key] for r in rows]


def clean_key_list(keys) -> list | DataFrame:
    """Drop nulls and repeats from a hot-key list, keeping first-seen order.

    A null in an ``IN`` list would make ``NOT IN`` reject every row, so it
    must never reach a predicate. A one-column table of keys stays a table.
    """
    if isinstance(keys, DataFrame):
        return keys.where(F.col(keys.columns[0]).isNotNull()).distinct()
    return list(dict.fromkeys(k for k in keys if k is not None))


def on_list(df: DataFrame, key: str, hot: list | DataFrame) -> DataFrame:
    """Rows whose key is on a clean list."""
    if isinstance(hot, DataFrame):
        return df.join(hot.toDF(key), key, "left_semi")
    return df.where(F.col(key).isin(hot)) if hot else df.where(F.lit(False))


def off_list(df: DataFrame, key: str, hot: list | DataFrame) -> DataFrame:
    """Rows whose key is not on a clean list, null keys included."""
    if isinstance(hot, DataFrame):
        return df.join(hot.toDF(key), key, "left_anti")
    return df.where(F.col(key).isNull() | ~F.col(key).isin(hot)) if hot else df


def with_branch(df: DataFrame, key: str, hot: list | DataFrame) -> DataFrame:
    """Add ``branch``: hot if the key is on a clean list, else cold."""
    if isinstance(hot, DataFrame):
        df = df.join(hot.select(F.col(hot.columns[0]).alias(key), F.lit("hot").alias("branch")), key, "left")
        return df.withColumn("branch", F.coalesce("branch", F.lit("cold")))
    return df.withColumn("branch", F.when(F.col(key).isin(hot), "hot").otherwise("cold") if hot else F.lit("cold"))


def hint_table(hints: DataFrame) -> DataFrame:
    """One row per distinct (table_name, key_value) of a hint table.

    ``hints`` counts the hint rows of the pair and ``last_noted_at`` is the
    latest time it was noted. Rows without a key are dropped.
    """
    return (
        hints.where(F.col("key_value").isNotNull())
        .groupBy("table_name", "key_value")
        .agg(F.count(F.lit(1)).alias("hints"), F.max("noted_at").alias("last_noted_at"))
    )


def hinted_keys(hints: DataFrame, table_name: str) -> list | DataFrame:
    """The distinct non-null hinted keys of one table.

    A sorted list if there are at most ``LITERAL_KEYS``, else a table of them.
    """
    wanted = hints.where((F.col("table_name") == F.lit(table_name)) & F.col("key_value").isNotNull())
    wanted = wanted.select("key_value").distinct()
    rows = wanted.limit(LITERAL_KEYS + 1).collect()
    return wanted if len(rows) > LITERAL_KEYS else sorted(r["key_value"] for r in rows)


def hot_keys_by_share(df: DataFrame, key: str = "cust_id", theta: float = 0.01) -> DataFrame:
    """Every non-null key holding at least ``theta`` of all rows.

    The denominator counts all rows, null keys included. It is a scalar
    subquery, so the plan stays one lazy query.
    """
    if not 0 < theta <= 1:
        raise ValueError("theta must be in (0, 1]")
    total = df.select(F.count(F.lit(1))).scalar()
    counts = row_counts(df, key, "rows")
    return (
        counts.withColumn("share", F.col("rows") / total)
        .where(F.col("share") >= F.lit(theta))
        .select(key, "rows", "share")
    )


def median_rule_hot_keys(df: DataFrame, key: str = "cust_id", factor: float = 5.0) -> DataFrame:
    """Keys whose row count is strictly above ``factor`` times the median count.

    The median is exact: ``median`` keeps a map from count value to
    frequency, and the number of distinct count values is small (their sum
    cannot exceed the row count), so the buffer stays small at any scale.
    """
    counts = row_counts(df, key, "count")
    med = counts.select(F.median(F.col("count").cast("double"))).scalar()
    return (
        counts.withColumn("median_count", med)
        .where(F.col("count") > F.lit(factor) * F.col("median_count"))
        .select(key, "count", "median_count")
    )


def skew_profile(df: DataFrame, key: str = "cust_id") -> DataFrame:
    """One-row summary of how skewed ``key`` is.

    Two aggregations: a grouped count per key (partially aggregated before
    its shuffle), then a global aggregate over the per-key counts.
    """
    totals = df.select(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
    )
    counts = row_counts(df, key, "rows")
    summary = counts.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max("rows").alias("max_key_rows"),
        F.min_by(F.col(key), F.struct(-F.col("rows"), F.col(key))).alias("top_key"),
        F.sum("rows").alias("keyed_rows"),
        F.median(F.col("rows").cast("double")).alias("median_key_rows"),
    )
    total_rows = totals.select("total_rows").scalar()
    null_rows = totals.select("null_key_rows").scalar()
    return summary.select(
        total_rows.alias("total_rows"),
        null_rows.alias("null_key_rows"),
        F.col("distinct_keys"),
        F.col("max_key_rows"),
        F.col("top_key"),
        (F.col("max_key_rows") / total_rows).alias("top_share"),
        (F.col("keyed_rows") / F.col("distinct_keys")).alias("mean_key_rows"),
        F.col("median_key_rows"),
    )


def floor_log2(c: Column) -> Column:
    """Exact ``floor(log2(c))`` for a positive integer column.

    The length of the binary representation minus one avoids the rounding of
    a floating-point logarithm at exact powers of two.
    """
    return (F.length(F.bin(c)) - 1).cast("int")


def count_histogram(df: DataFrame, key: str = "cust_id") -> DataFrame:
    """Keys and rows per power-of-two bucket of the per-key row count."""
    counts = row_counts(df, key, "count")
    return (
        counts.withColumn("bucket", floor_log2(F.col("count")))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("keys"), F.sum("count").alias("rows"))
    )


def salt_plan(df: DataFrame, key: str = "cust_id", pieces: int = 200) -> DataFrame:
    """Into how many pieces each oversized key must be split.

    ``target`` is ``ceil(all rows / pieces)``; a key with more rows than the
    target gets ``splits = ceil(count / target)`` so no piece exceeds it.
    """
    if pieces < 1:
        raise ValueError("pieces must be >= 1")
    total = df.select(F.count(F.lit(1))).scalar()
    target = F.ceil(total / F.lit(pieces)).cast("long")
    counts = row_counts(df, key, "count")
    return (
        counts.withColumn("target", target)
        .where(F.col("count") > F.col("target"))
        .withColumn("splits", F.ceil(F.col("count") / F.col("target")).cast("int"))
        .select(key, "count", "target", "splits")
    )


def peel_hot_keys(
    df: DataFrame, key: str = "cust_id", threshold: float = 0.05, batch: int = 64
) -> list[tuple[int, object, int, float]]:
    """Repeatedly take the busiest key while it holds ``threshold`` of the rest.

    The keys taken are always a prefix of the keys ordered by count
    descending, key ascending, so only that prefix reaches the driver. It is
    fetched ``batch`` keys at a time (doubling) until the rule stops.
    Returns ``(round, key, rows, share)`` tuples.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    counts = row_counts(df, key, "rows")
    remaining = df.count()
    ordered = counts.orderBy(F.col("rows").desc(), F.col(key).asc())
    out: list[tuple[int, object, int, float]] = []
    fetched = batch
    while True:
        prefix = ordered.limit(fetched).collect()
        out.clear()
        left = remaining
        stopped = False
        for i, r in enumerate(prefix):
            rows = r["rows"]
            if left <= 0 or rows / left < threshold:
                stopped = True
                break
            out.append((i + 1, r[key], rows, rows / left))
            left -= rows
        if stopped or len(prefix) < fetched:
            return out
        fetched *= 2


def top_keys_per_group(
    df: DataFrame, group: Column | str, key: str = "cust_id", k: int = 3, group_name: str = "day"
) -> DataFrame:
    """The ``k`` busiest non-null keys of each group, ranked 1..k.

    Spark plans the ``rank <= k`` filter over ``row_number`` with a partial
    window group limit before the shuffle, so each map task sends at most k
    keys per group.
    """
    g = F.col(group) if isinstance(group, str) else group
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(g.alias(group_name), F.col(key))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy(group_name).orderBy(F.col("count").desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group_name, "rank", key, "count")
    )
