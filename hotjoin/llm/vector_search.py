"""Find the vectors with the greatest inner products to given ones, exactly, without comparing all pairs.

Every vector is keyed by its nearest pivot and its distance to it. The distances around a pivot are cut
into rings. A search begins in the ring that its own vector lies in; the k-th best product found there is
its floor. By the triangle inequality, nothing in a ring is closer to the searched vector than the ring's
distances allow, so the search goes on only to rings that can hold a product as great as the floor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotjoin.llm.common import stored
from hotjoin.sources import tables

#: Vectors that pivots and rings are fitted to. All vectors are indexed, whatever their number.
SAMPLE = 4096
PIVOTS = 64
RINGS = 8

#: Vectors, and searches, that one task compares at once; more are dealt over several tasks.
BLOCK = 4096

#: Vectors of this length or more take no part, as their products could exceed 64 bits.
_LONGEST = 2.0**31


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as the rows of a matrix of at least ``width`` columns, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass(frozen=True)
class Rings:
    """Pivots and, for each, the distances at which its rings end, the last one excepted."""

    pivots: np.ndarray
    ends: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Rings:
        """Pivots in the middle of close vectors, and rings with equal shares of them."""
        pivots = sample[: min(PIVOTS, max(1, len(sample) // 32))].astype(float)
        for _ in range(8):
            nearest = cls(pivots, np.zeros((len(pivots), 0))).distances(sample).argmin(1)
            for i in np.unique(nearest).tolist():
                pivots[i] = sample[nearest == i].mean(0)
        away = cls(pivots, np.zeros((len(pivots), 0))).distances(sample)
        own = [away[away.argmin(1) == i, i] for i in range(len(pivots))]
        shares = np.arange(1, RINGS) / RINGS
        return cls(pivots, np.array([np.quantile(d, shares) if len(d) else np.zeros(RINGS - 1) for d in own]))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot."""
        width = max(vectors.shape[1], self.pivots.shape[1])
        vectors, pivots = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, self.pivots))
        return np.stack([np.sqrt(np.square(vectors - p).sum(1)) for p in pivots], 1)

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's ring, numbered over all pivots, and its distance to the ring's pivot."""
        away = self.distances(vectors)
        pivot = away.argmin(1)
        distance = away[np.arange(len(away)), pivot]
        return pivot * RINGS + (distance[:, None] > self.ends[pivot]).sum(1), distance


def greatest_products(vectors: np.ndarray, rings: Rings, ring: np.ndarray, low: np.ndarray, high: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """What no inner product of each vector with those of each ring exceeds.

    From |q - x| >= gap follows 2qx <= |q|^2 + |x|^2 - gap^2. The small additions make up for rounding.
    """
    away = rings.distances(vectors)[:, ring // RINGS]
    gap = np.maximum(0, np.maximum(low - away, away - high) - 1e-9 * (away + high))
    squares = np.square(vectors.astype(float)).sum(1)[:, None] + longest**2
    return (squares - gap**2) / 2 + 1e-12 * squares + 1


def _best(keep: int):
    """A function that compares searches with vectors and keeps the best ids of each."""

    def compare(points: pa.Table, asked: pa.Table) -> pa.Table:
        names, ids, scores = [], [], []
        if len(points) and len(asked):
            theirs = matrix(points.column("vec"))
            ours = matrix(asked.column("vec"), theirs.shape[1])
            theirs = np.pad(theirs, ((0, 0), (0, ours.shape[1] - theirs.shape[1])))
            # Doubles are exact as long as no product can reach 2^53, and much faster.
            exact = np.sqrt(np.square(ours.astype(float)).sum(1).max() * np.square(theirs.astype(float)).sum(1).max()) < 2**52
            products = (ours.astype(float) @ theirs.T.astype(float)).astype(np.int64) if exact else ours @ theirs.T
            owners = points.column("ids").to_pylist()
            for name, row in zip(asked.column("name").to_pylist(), products, strict=True):
                least = np.partition(row, -keep)[-keep] if len(row) > keep else row.min()
                found = sorted((-int(row[i]), x) for i in np.flatnonzero(row >= least).tolist() for x in owners[i])[:keep]
                names += [name] * len(found)
                ids += [x for _, x in found]
                scores += [-s for s, _ in found]
        return pa.table({"name": pa.array(names, pa.string()), "id": pa.array(ids, points.schema.field("ids").type.value_type), "score": pa.array(scores, pa.int64())})

    return compare


def _meet(index: DataFrame, sizes: dict[int, int], asked: DataFrame, keep: int) -> DataFrame:
    """The best ids of each search (name, vec, ring) in its ring.

    Rings with many vectors or searches are dealt over a grid of tasks, in which each pair meets once.
    """
    wanted = {r.ring: r["count"] for r in asked.groupBy("ring").count().collect()}
    last = max([0, *sizes])
    blocks = lambda counts: F.get(F.lit([-(-counts.get(r, 0) // BLOCK) for r in range(last + 1)]), F.col("ring"))
    place = lambda parts: F.pmod(F.xxhash64("name"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    rows, searches = blocks(sizes), blocks(wanted)
    points = index.filter(searches > 0).select("vec", "ids", "ring", place(rows).alias("i"), every(searches).alias("j"))
    asked = asked.filter(rows > 0).select("name", "vec", "ring", every(rows).alias("i"), place(searches).alias("j"))
    key = ["ring", "i", "j"]
    kind = index.schema["ids"].dataType.elementType.simpleString()
    found = points.groupBy(key).cogroup(asked.groupBy(key)).applyInArrow(_best(keep), f"name string, id {kind}, score long")
    return _first(found, keep)


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` ids of each search."""
    order = Window.partitionBy("name").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep).drop("place")


def top_products(vectors: DataFrame, asked: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row that ``asked`` selects, the ``k`` other rows with the greatest inner products.

    Vectors are arrays of whole numbers. Those that are null, hold a null or are 2^31 long or longer take
    no part, nor do rows without an id. A shorter vector counts as filled up with zeros. Of several rows
    with one id, that with the greatest vector counts. Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``; equal scores are ranked by ascending id. An empty table gives an empty table.
    """
    vec = F.col(f"`{vector_column}`")
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), vec.alias("vec"), F.coalesce(asked, F.lit(False)).alias("asked"))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.filter(F.col("id").isNotNull() & (length < _LONGEST)).withColumn("vec", F.col("vec").cast("array<int>"))
    rows = rows.groupBy("id").agg(F.max("vec").alias("vec"), F.max("asked").alias("asked"))
    rows = stored(rows.withColumn("name", F.md5(F.array_join("vec", " "))), "vectors")

    # Equal vectors are searched, and found, as one. Beside its own, a search can't need more than k of their ids.
    keep = k + 1
    least = Window.partitionBy("name").orderBy("id")
    points = rows.withColumn("place", F.row_number().over(least)).filter(F.col("place") <= keep)
    points = points.groupBy("name").agg(F.first("vec").alias("vec"), F.collect_list("id").alias("ids"))
    sample = rows.groupBy("name").agg(F.first("vec").alias("vec")).orderBy("name").limit(SAMPLE).toArrow()
    rings = Rings.fit(matrix(sample.column("vec"))) if len(sample) else Rings(np.zeros((1, 1)), np.zeros((1, RINGS - 1)))

    @F.arrow_udf("ring int, distance double, length double")
    def keyed(vec: pa.Array) -> pa.Array:
        values = matrix(vec)
        ring, distance = rings.keys(values)
        return pa.StructArray.from_arrays([pa.array(ring, pa.int32()), pa.array(distance), pa.array(np.sqrt(np.square(values.astype(float)).sum(1)))], ["ring", "distance", "length"])

    index = stored(points.withColumn("key", keyed("vec")).select("name", "vec", "ids", "key.*"), "vector-index")
    bounds = index.groupBy("ring").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("length").alias("longest")).toPandas()
    sizes = dict(zip(bounds["ring"].tolist(), bounds["n"].tolist(), strict=True))
    ring, low, high, longest = (bounds[c].to_numpy() for c in ("ring", "low", "high", "longest"))

    @F.arrow_udf("array<int>")
    def reached(vec: pa.Array, home: pa.Array, floor: pa.Array) -> pa.Array:
        most = greatest_products(matrix(vec), rings, ring, low, high, longest)
        open_ = (most >= np.array([-np.inf if f is None else f for f in floor.to_pylist()])[:, None]) & (ring != home.to_numpy()[:, None])
        return pa.array([ring[o] for o in open_], pa.list_(pa.int32()))

    searches = stored(index.join(rows.filter("asked").select("name").distinct(), "name").select("name", "vec", "ring"), "searches")
    near = stored(_meet(index, sizes, searches, keep), "near-vectors")
    floors = near.groupBy("name").agg(F.when(F.count("*") == keep, F.min("score")).alias("floor"))
    wider = searches.join(floors, "name", "left").select("name", "vec", F.explode(reached("vec", "ring", "floor")).alias("ring"))
    far = _meet(index, sizes, stored(wider, "open-rings"), keep)

    best = _first(near.unionByName(far), keep).groupBy("name").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = rows.filter("asked").select("name", F.col("id").alias("query_id")).join(best, "name").select("query_id", F.posexplode(others).alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.order")).alias("score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like every fiftieth one, components taken in steps of 1/256."""
    vectors = tables.load(spark, folder, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = top_products(vectors.select("vec_id", F.when(usable, steps).alias("embedding")), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")
