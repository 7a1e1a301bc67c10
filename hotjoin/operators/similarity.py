"""Pairs of rows whose sets of values are nearly equal, and the groups that such pairs form."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotjoin.session import work_dir

# Makes up for rounding where a share of a size is rounded up.
_SLACK = 1e-9

# Values are counted in so many buckets.
_BUCKETS = 1 << 14
# Bits of a sketch for each value of an average set. With fewer, sets that differ look alike.
_SLOTS_PER_VALUE = 3
# Rows with one value that are compared in one go, and rows that a task gets at once.
_CELL_ROWS = 16_384
_PART_ROWS = 200_000
# Sketches compared in one step, few enough to stay in a processor's cache.
_AT_ONCE = 1 << 16


def _staged(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(text: Column, length: int = 3) -> Column:
    """The distinct runs of ``length`` characters in a text; none if it is shorter or null."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))
    return F.when(F.length(text) >= length, runs).otherwise(F.array().cast("array<string>"))


def _sketched(df: DataFrame, key: str, values: str) -> tuple[DataFrame, int]:
    """The rows that have values as (id, values, size, word0, ...), and the number of words.

    The values of a row are put in order, those that few rows hold first. They are
    counted by bucket, so the counts stay small however many values there are. The
    words are a sketch of the set: each bit tells if an odd number of values fall
    into its slot. Sketches never differ in more bits than the sets do in values.
    """

    def bucket(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(_BUCKETS)).cast("int")

    # Stored, so that Spark works the values out once, not again for each use.
    df = _staged(df.select(F.col(key).alias("id"), F.array_compact(values).alias("values")), "values")
    each = df.select(F.explode("values").alias("value"))
    counts = each.groupBy(bucket(F.col("value")).alias("bucket")).agg(F.count(F.lit(1)).alias("rows")).collect()
    rarity = bytearray(_BUCKETS)
    for r in counts:
        rarity[r["bucket"]] = min(255, int(6 * math.log2(r["rows"])))
    words = max(1, math.ceil(_SLOTS_PER_VALUE * sum(r["rows"] for r in counts) / max(1, df.count()) / 64))

    ranked = F.transform("values", lambda v: F.struct(F.substring(F.lit(rarity), bucket(v) + 1, F.lit(1)), v.alias("value")))
    sets = df.where(F.size("values") > 0).select("id", F.sort_array(ranked)["value"].alias("values"))
    slots = F.transform("values", lambda v: F.pmod(F.xxhash64(v, F.lit(1)), F.lit(64 * words)).cast("int"))
    sets = sets.select("id", "values", F.size("values").alias("size"), slots.alias("slots"))

    def word(n: int) -> Column:
        bits = F.transform(F.filter("slots", lambda s: F.floor(s / 64) == n), lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s % 64))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    return _staged(sets.select("id", "values", "size", *[word(n).alias(f"word{n}") for n in range(words)]), "value-sets"), words


def _near(least: float, words: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the pairs of a smaller and a larger set in one cell whose sketches are close enough."""

    def near(table: pa.Table) -> pa.Table:
        cell, size, smaller = (table[c].to_numpy() for c in ("cell", "size", "smaller"))
        sketches = [table[f"word{n}"].to_numpy().view(np.uint64) for n in range(words)]
        # Cells lie one after another, each in order of size.
        sizes = int(size.max()) + 1
        place = np.unique(cell, return_inverse=True)[1] * sizes + size
        order = np.argsort(place, kind="stable")
        small, large = order[smaller[order]], order[~smaller[order]]
        ours, theirs = [w[small] for w in sketches], [w[large] for w in sketches]
        places, starts, counts = np.unique(place[small], return_index=True, return_counts=True)
        own = places % sizes
        top = np.minimum(np.floor(own / least + _SLACK).astype(np.int64), sizes - 1)
        lows = np.searchsorted(place[large], places)
        highs = np.searchsorted(place[large], places - own + top, side="right")
        found = [(small[:0], large[:0])]
        for first, count, low, high, n in zip(starts, counts, lows, highs, own):
            if low == high:
                continue
            differ = np.floor((n + size[large[low:high]]) * ((1 - least) / (1 + least)) + _SLACK)
            in_word = np.minimum(differ, 64).astype(np.uint8)
            step = max(1, _AT_ONCE // (high - low))
            for a in range(first, first + count, step):
                b = min(a + step, first + count)
                close = np.bitwise_count(ours[0][a:b, None] ^ theirs[0][low:high]) <= in_word
                i, j = np.divmod(np.flatnonzero(close), high - low)
                bits = sum(np.bitwise_count(x[a + i] ^ y[low + j]).astype(np.int64) for x, y in zip(ours, theirs))
                kept = bits <= differ[j]
                found.append((small[a + i[kept]], large[low + j[kept]]))
        one, other = (np.concatenate(x) for x in zip(*found))
        return pa.table({"id": table["id"].take(pa.array(one)), "other_id": table["id"].take(pa.array(other))})

    return near


def _candidates(sets: DataFrame, words: int, least: float) -> DataFrame:
    """The pairs (id, other_id) that share a value near the front of both and have sketches close enough.

    A value at the front of very many rows is dealt out over several cells, in which
    each pair of its rows meets once.
    """

    def front(share: float, smaller: bool) -> DataFrame:
        first = F.slice("values", F.lit(1), (F.col("size") - F.ceil(F.col("size") * share - _SLACK) + 1).cast("int"))
        return sets.select("id", "size", F.lit(smaller).alias("smaller"), *[f"word{n}" for n in range(words)], F.explode(first).alias("value"))

    # The larger set of a pair has at least this share of its values in common with the other, the smaller one more.
    large, small = front(least, False), front(2 * least / (1 + least), True)
    frequent = large.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > _CELL_ROWS)
    frequent = frequent.select("value", F.ceil(F.col("rows") / _CELL_ROWS).alias("cuts"))
    fronts = large.unionByName(small).join(F.broadcast(frequent), "value", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1).cast("long")))
    fronts = fronts.withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    own = F.pmod(F.xxhash64("id"), F.col("cuts"))
    row, column = F.when(F.col("smaller"), own).otherwise(F.col("across")), F.when(F.col("smaller"), F.col("across")).otherwise(own)
    cells = fronts.select("id", "size", "smaller", *[f"word{n}" for n in range(words)], F.xxhash64("value", row, column).alias("cell"))

    held = sets.agg(F.sum(F.col("size") * (2 - least - 2 * least / (1 + least)) + 2)).first()[0] or 0
    parts = 1 + int(held) // _PART_ROWS
    cells = cells.withColumn("part", F.pmod("cell", F.lit(parts)).cast("int")).repartition(parts, "part")
    kind = sets.schema["id"].dataType.simpleString()
    near = cells.groupBy("part").applyInArrow(_near(least, words), f"id {kind}, other_id {kind}").where("id != other_id")
    return near.select(F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id")).distinct()


def similar_sets(df: DataFrame, key: str, values: str, least: float) -> DataFrame:
    """Every pair of rows with a Jaccard similarity of at least ``least``, as (key, other, similarity).

    ``key`` tells rows apart and is never null; ``values`` is an array without
    repeats. The values of a row are put in order, rarest first. Two rows that are
    similar enough share a value near the front of both, so only rows that do are
    looked at, by short sketches of their sets. What the sketches can't rule out is
    compared in full. Rows without values match nothing.
    """
    sets, words = _sketched(df, key, values)
    # Stored, so that Spark knows their size and need not shuffle all sets to join a few pairs.
    pairs = _staged(_candidates(sets, words, least), "close-pairs")

    both = pairs.join(sets.select("id", "values"), "id").join(sets.select(F.col("id").alias("other_id"), F.col("values").alias("other")), "other_id")
    shared = F.size(F.array_intersect("values", "other"))
    similarity = shared / (F.size("values") + F.size("other") - shared)
    found = both.select(F.col("id").alias(key), F.col("other_id").alias("other"), similarity.alias("similarity"))
    return found.where(F.col("similarity") >= least)


def smallest_linked(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """The smallest key that each key of ``pairs`` is linked to, directly or through others, as (key, smallest).

    In every round, a key takes over the smallest key that a neighbour knows, and
    then what that one knows, so long chains take few rounds.
    """
    links = pairs.select(F.col(one).alias("key"), F.col(other).alias("next"))
    links = _staged(links.unionByName(links.select(F.col("next").alias("key"), F.col("key").alias("next"))), "links")
    known = _staged(links.groupBy("key").agg(F.min("next").alias("next")).select("key", F.least("key", "next").alias("smallest")), "known")
    while True:
        heard = links.join(known.select(F.col("key").alias("next"), "smallest"), "next").groupBy("key").agg(F.min("smallest").alias("heard"))
        heard = known.join(heard, "key").select("key", F.col("smallest").alias("before"), F.least("smallest", "heard").alias("via"))
        ends = known.select(F.col("key").alias("via"), F.col("smallest").alias("end"))
        after = _staged(heard.join(ends, "via").select("key", "before", F.least("via", "end").alias("smallest")), "known")
        known = after.select("key", "smallest")
        if after.where("smallest != before").isEmpty():
            return known
