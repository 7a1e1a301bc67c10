"""Inner equi-joins that stay fast when a few keys hold most of the left rows.

``shuffle_join`` is the plain join: both sides are hash-partitioned on the key,
so all rows of a hot key meet in one task. ``skew_join`` splits the work:

* hot keys: the left rows stay where they are and are joined map-side
  against a broadcast of the right rows of those keys. The broadcast is only
  built after its size has been measured; when it is too large the hot rows
  are joined by a salted shuffle join instead, which spreads each hot key
  over many tasks.
* cold keys: both sides, with the hot keys filtered out, are joined by a
  sort-merge join. The ``IN``/``NOT IN`` filters on a literal list are pushed
  into the Parquet scans.

The two results are concatenated. Every right row of a hot key is kept, so the
output is exactly the bag of rows of the plain inner join, whatever the list:
an empty list, keys absent from either side or keys repeated on the right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotjoin.operators import keys as K

# Broadcast size used when the session's own threshold is disabled or smaller.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Bytes per value of fixed-width types; other types count 16.
_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


@dataclass(frozen=True)
class SideSize:
    rows: int
    bytes: int


def estimated_row_bytes(df: DataFrame) -> Column:
    """A per-row size estimate: string and binary lengths plus fixed widths."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(_FIXED_WIDTH.get(type(f.dataType), 16)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def measure(df: DataFrame) -> SideSize:
    """Row count and estimated bytes of ``df``, in one small job."""
    r = df.select(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(estimated_row_bytes(df)), F.lit(0)).alias("bytes"),
    ).first()
    return SideSize(int(r["rows"]), int(r["bytes"]))


def broadcast_limit(spark) -> int:
    """Largest side, in estimated bytes, that ``skew_join`` will broadcast."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    try:
        session = int(str(raw).lower().rstrip("b"))
    except ValueError:
        session = -1
    return max(session, DEFAULT_BROADCAST_BYTES)


def _require_key(left: DataFrame, right: DataFrame, key: str) -> None:
    lt = left.schema[key].dataType
    rt = right.schema[key].dataType
    if lt != rt:
        raise TypeError(f"join key {key!r} has type {lt} on the left and {rt} on the right")
    clash = (set(left.columns) & set(right.columns)) - {key}
    if clash:
        raise ValueError(
            f"columns {sorted(clash)} exist on both sides; rename them or nest each side first"
        )


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str = "cust_id", num_partitions: int | None = None
) -> DataFrame:
    """Plain inner equi-join that hash-partitions both sides on the key.

    The ``merge`` hint keeps Spark from broadcasting a small side, so this is
    the sort-merge "repartition join". With ``num_partitions`` both sides are
    first hash-partitioned into that many partitions on the key (which also
    stops adaptive execution from splitting skewed partitions).
    """
    _require_key(left, right, key)
    if num_partitions:
        left = left.repartition(num_partitions, key)
        right = right.repartition(num_partitions, key)
    return left.join(right.hint("merge"), key, "inner")


def filter_hot_keys(df: DataFrame, key: str, hot_keys) -> DataFrame:
    """Rows whose key is on the hot list; null keys never qualify."""
    return K.on_list(df, key, K.clean_key_list(hot_keys))


def filter_cold_keys(df: DataFrame, key: str, hot_keys) -> DataFrame:
    """Rows whose key is not on the hot list, null keys included."""
    return K.off_list(df, key, K.clean_key_list(hot_keys))


def filter_cold_rows(left: DataFrame, right: DataFrame, key: str, hot_keys) -> DataFrame:
    """Left rows with no match among the right rows of the hot keys.

    A listed key without any right row counts as cold, and null keys stay.
    The right side is reduced to the distinct hot keys it holds, at most the
    length of the list. A short list is broadcast for the anti-join; with a
    long one, Spark decides by its size.
    """
    hot = K.clean_key_list(hot_keys)
    present = K.on_list(right, key, hot).select(key).distinct()
    return left.join(present if isinstance(hot, DataFrame) else F.broadcast(present), key, "left_anti")


def row_hash(df: DataFrame) -> Column:
    """A hash of all values of a row."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salts: int
) -> DataFrame:
    """Inner join that spreads every key over ``salts`` tasks.

    Left rows are dealt over the salts by a hash of their values, which is the
    same when a task is retried, in whatever order it then sees its rows; each
    right row is copied once per salt. Used for hot keys whose right rows are
    too large to broadcast.
    """
    salts = max(1, int(salts))
    salted_left = left.withColumn("__salt", F.pmod(row_hash(left), F.lit(salts)))
    salted_right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    joined = salted_left.join(salted_right.hint("merge"), [key, "__salt"], "inner")
    return joined.drop("__salt")


def hot_broadcast_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "cust_id",
    hot_keys=(),
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Inner join restricted to the hot keys, with no shuffle of the left rows.

    The right rows of the hot keys (all of them, not one per key) are
    measured first. Within the limit they are broadcast and the left's hot
    rows are joined map-side. Beyond it the hot rows are joined by
    ``salted_join`` so no single task receives a whole hot key.
    """
    _require_key(left, right, key)
    hot = K.clean_key_list(hot_keys)
    hot_left = filter_hot_keys(left, key, hot)
    hot_right = filter_hot_keys(right, key, hot)
    if not hot:
        return hot_left.join(hot_right, key, "inner")
    limit = max_broadcast_bytes or broadcast_limit(left.sparkSession)
    size = measure(hot_right)
    if size.bytes <= limit:
        return hot_left.join(F.broadcast(hot_right), key, "inner")
    # Too large to broadcast: split the left's hot rows into pieces about as
    # large as the right's hot rows, so each task gets a comparable share and
    # the right rows are copied no more often than that balance needs.
    spark = left.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if left.isStreaming:
        # A stream cannot be counted up front; each micro-batch is small, so a
        # modest fixed split is enough.
        salts = min(parts, 16)
    else:
        left_rows = hot_left.count()
        salts = min(parts, max(2, -(-left_rows // max(size.rows, 1))))
    return salted_join(hot_left, hot_right, key, salts)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "cust_id",
    hot_keys=(),
    num_partitions: int | None = None,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Inner join with the hot keys handled apart; rows equal ``shuffle_join``.

    The hot list affects speed only. Rows with a null key match nothing in
    an inner join, so they may fall out of both branches.
    """
    _require_key(left, right, key)
    hot = K.clean_key_list(hot_keys)
    if not hot:
        return shuffle_join(left, right, key, num_partitions)
    hot_part = hot_broadcast_join(left, right, key, hot, max_broadcast_bytes)
    cold_left = K.off_list(left.where(F.col(key).isNotNull()), key, hot)
    cold_right = K.off_list(right.where(F.col(key).isNotNull()), key, hot)
    cold_part = shuffle_join(cold_left, cold_right, key, num_partitions)
    return hot_part.unionByName(cold_part)


def auto_skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "cust_id",
    k: int = 3,
    num_partitions: int | None = None,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Find the ``k`` busiest left keys from the data, then run ``skew_join``.

    The keys come from ``hot_key_candidates``: a bounded-memory sketch pass
    and an exact count of a few candidates, instead of a full count per key.
    """
    hot = K.hot_key_candidates(left, key, k)
    return skew_join(left, right, key, hot, num_partitions, max_broadcast_bytes)


def salted_skew_join(
    left: DataFrame, right: DataFrame, key: str = "cust_id", pieces: int = 200
) -> DataFrame:
    """Inner join in which every oversized key is split into salted pieces.

    ``salt_plan`` gives, for each key with more than 1/``pieces`` of the left
    rows, how many pieces keep each piece under that target (at most
    ``pieces`` keys qualify, so the plan is small). Left rows of such a key
    are dealt over its pieces by a hash of their values; its right rows are copied once per
    piece; all other keys keep a single piece. The join on (key, piece) then
    gives no task more than about one target's worth of any key, with no
    broadcast at all, which suits hot keys that also have many right rows.
    """
    _require_key(left, right, key)
    plan = K.salt_plan(left, key, pieces).select(key, "splits").collect()
    if not plan:
        return shuffle_join(left, right, key)
    # Of the key's own type: a map of small numbers would cast each key looked up in it to INT, which long keys overflow.
    kind = left.schema[key].dataType
    pairs = []
    for r in plan:
        pairs += [F.lit(r[key]).cast(kind), F.lit(int(r["splits"]))]
    splits = F.coalesce(F.create_map(*pairs)[F.col(key)], F.lit(1))
    salted_left = left.withColumn("__piece", F.pmod(row_hash(left), splits.cast("long")))
    salted_right = right.withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), (splits - 1).cast("long"))))
    return salted_left.join(salted_right.hint("merge"), [key, "__piece"], "inner").drop("__piece")


def threshold_skew_join(
    left: DataFrame, right: DataFrame, key: str = "cust_id", share: float = 0.01
) -> DataFrame:
    """``skew_join`` whose hot list is every left key above ``share`` of the rows.

    The keys come from a frequent-items sketch in one bounded-memory pass, so
    the list adapts to the data: at most 1/``share`` keys, none when the key
    is flat.
    """
    from hotjoin.operators.sketches import heavy_hitters

    hot = [r[key] for r in heavy_hitters(left, key, report_share=share).select(key).collect()]
    return skew_join(left, right, key, hot)


def skew_anti_join(left: DataFrame, right: DataFrame, key: str, hot_keys) -> DataFrame:
    """Left rows whose key matches no right row, with hot keys handled apart.

    For the hot keys no join is needed: the few of them present on the right
    are fetched as a list (at most the list's length), and the left's hot
    rows are kept or dropped by a literal filter, in place. Null left keys
    match nothing and are kept in place too. Only the other left rows take
    part in the shuffled anti-join, against the right's distinct keys.
    """
    hot = K.clean_key_list(hot_keys)
    right_keys = right.where(F.col(key).isNotNull()).select(key).distinct()
    no_key, left = left.where(F.col(key).isNull()), left.where(F.col(key).isNotNull())
    if not hot:
        return no_key.unionByName(left.join(right_keys, key, "left_anti"))
    present = [r[key] for r in right_keys.where(F.col(key).isin(hot)).collect()]
    absent = [h for h in hot if h not in present]
    hot_rows = filter_hot_keys(left, key, absent) if absent else left.where(F.lit(False))
    cold_rows = filter_cold_keys(left, key, hot).join(
        right_keys.where(~F.col(key).isin(hot)), key, "left_anti"
    )
    return no_key.unionByName(hot_rows).unionByName(cold_rows)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate two results by column name, keeping duplicates."""
    return a.unionByName(b)
