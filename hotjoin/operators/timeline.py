"""Running figures and as-of lookups along the time line of each key.

A window over a key's whole time line would put all rows of a hot key into one
task. Here each time line is cut into hours. Rows are worked on within their
hour, and what earlier hours hand on comes from one summary row per key and
hour. So a task never has more of a key than one hour's rows, or its summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOUR_MICROS = 3_600_000_000
# The hour of rows without a time; they come first, as nulls do in a sort.
_NO_TIME = -(1 << 62)


def hour_of(ts: Column) -> Column:
    """Hours since 1970 in UTC; rows without a time are before all others."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)).cast("long"), F.lit(_NO_TIME))


def running_totals(df: DataFrame, key: str, order: list[str], value: str, number: str, total: str) -> DataFrame:
    """``df`` with each row's ``number`` (from 1) and running ``total`` of ``value`` within its key.

    Rows are ordered by ``order``, a timestamp column and then those that break
    its ties. A null value adds nothing. Rows with a null key are left out.
    """
    rows = df.where(F.col(key).isNotNull()).withColumn("__hour", hour_of(F.col(order[0])))
    amount = F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, "__hour")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__sum"))
        .select(
            key,
            "__hour",
            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__n_before"),
            F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum_before"),
        )
    )
    so_far = Window.partitionBy(key, "__hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("__n", F.count(F.lit(1)).over(so_far)).withColumn("__sum", F.sum(amount).over(so_far))
    return within.join(carried, [key, "__hour"]).select(
        *df.columns,
        (F.col("__n_before") + F.col("__n")).alias(number),
        (F.col("__sum_before") + F.col("__sum")).alias(total),
    )


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str) -> DataFrame:
    """Every left row once, with the right row of its key that was the latest at its time.

    That is the row with the greatest ``right_ts`` not after ``left_ts``; on a
    tie, the greatest by the other columns in their order, nulls lowest. All
    right columns but the key are added; they are null where the key is null or
    no such row exists. The work grows with the rows of both sides, not with
    their pairs.
    """
    added = [c for c in right.columns if c != key]
    version = F.struct(right_ts, *[c for c in added if c != right_ts])
    versions = right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        key, hour_of(F.col(right_ts)).alias("__hour"), F.col(right_ts).alias("__at"), version.alias("__version")
    )
    rows = left.withColumn("__hour", hour_of(F.col(left_ts))).withColumn("__at", F.col(left_ts)).withColumn("__row", F.lit(True))

    # The last version of an hour serves the hours after it.
    earlier = Window.partitionBy(key).orderBy("__hour").rangeBetween(Window.unboundedPreceding, -1)
    hours = rows.where(F.col(key).isNotNull()).select(key, "__hour").distinct().withColumn("__row", F.lit(True))
    last_of_hour = versions.groupBy(key, "__hour").agg(F.max("__version").alias("__version"))
    carried = (
        hours.unionByName(last_of_hour, allowMissingColumns=True)
        .withColumn("__carried", F.last("__version", ignorenulls=True).over(earlier))
        .where("__row")
        .select(key, "__hour", "__carried")
    )

    # At equal times, versions come before rows and the greatest version last.
    so_far = (
        Window.partitionBy(key, "__hour")
        .orderBy("__at", F.col("__row").asc_nulls_first(), "__version")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = (
        rows.unionByName(versions, allowMissingColumns=True)
        .withColumn("__version", F.last("__version", ignorenulls=True).over(so_far))
        .where("__row")
    )
    found = F.coalesce("__version", "__carried")
    return within.join(carried, [key, "__hour"], "left").select(
        *left.columns, *[found[c].alias(c) for c in added]
    )


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, value: str) -> DataFrame:
    """Each key's runs of rows in which no row follows the one before by more than the gap.

    Time is cut into pieces as long as the gap. Rows of a key within one piece
    are never further apart than that, so a piece is summed up into one row
    before the shuffle, and only these rows are put in order. Returns the key,
    ``session_no`` (from 1 in time order), ``started_at``, ``ended_at``, ``rows``
    and ``value_sum`` (null if all values are). Rows without a key or a time are
    left out.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    piece = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_seconds * 1_000_000))
    pieces = rows.groupBy(key, piece.alias("__piece")).agg(
        F.min(ts).alias("__from"), F.max(ts).alias("__to"), F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__sum")
    )
    in_time = Window.partitionBy(key).orderBy("__piece")
    before = F.lag("__to").over(in_time)
    apart = F.unix_micros("__from") - F.unix_micros(before) > gap_seconds * 1_000_000
    begins = F.when(before.isNull() | apart, 1).otherwise(0)
    numbered = pieces.withColumn("__begins", begins).withColumn("session_no", F.sum("__begins").over(in_time))
    return numbered.groupBy(key, "session_no").agg(
        F.min("__from").alias("started_at"),
        F.max("__to").alias("ended_at"),
        F.sum("__n").alias("rows"),
        F.sum("__sum").alias("value_sum"),
    )


def join_near(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, seconds: int) -> DataFrame:
    """Every pair of a left and a right row whose times differ by at most ``seconds``.

    Time is cut into bins of that length. A right row is in one bin; a left row
    visits its own and both neighbours, so each pair meets exactly once, in an
    equi-join. Take the side with fewer rows as the left one. No column may be on
    both sides. Rows without a time match nothing.
    """
    width = seconds * 1_000_000
    own = F.floor(F.unix_micros(F.col(left_ts)) / width)
    visits = left.where(F.col(left_ts).isNotNull()).withColumn("__bin", F.explode(F.array(own - 1, own, own + 1)))
    binned = right.withColumn("__bin", F.floor(F.unix_micros(F.col(right_ts)) / width))
    apart = F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts)))
    return visits.join(binned, "__bin").where(apart <= width).drop("__bin")
