"""Vector search against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotjoin.llm import vector_search as vs


def every_pair(vectors, asked, k):
    """Ranked rows by brute force; vectors: by id."""
    width = max(map(len, vectors.values()), default=0)
    full = {i: list(v) + [0] * (width - len(v)) for i, v in vectors.items()}
    out = set()
    for q in filter(asked, full):
        scored = sorted((-sum(a * b for a, b in zip(full[q], v, strict=True)), i) for i, v in full.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("block", [7, 4096])
def test_matches_every_pair(spark, monkeypatch, block):
    r = np.random.default_rng(4)
    middles = r.normal(0, 60, (6, 8))
    vectors = {i: np.rint(middles[i % 6] * (1 + i % 3) + r.normal(0, 9, 8)).astype(int).tolist() for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 520)} | {i: [1, 0] for i in range(520, 530)}
    vectors |= {600: [], 601: [0] * 8, 602: [3] * 11, 603: [2**30, -(2**30)], 650: [2**30, 2**30, 1]}
    left_out = [(None, [1]), (700, None), (701, [1, None]), (702, [2**31]), (703, [2**40, 1])]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *left_out, (3, vectors[3]), (10, [-(10**6)])]]
    monkeypatch.setattr(vs, "BLOCK", block)
    monkeypatch.setattr(vs, "SAMPLE", 300)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, name string").repartition(5)
    got = vs.top_products(df, F.col("vec_id") % 10 == 0, k=4).collect()
    want = every_pair(vectors, lambda i: i % 10 == 0, 4)
    assert len(got) == len(want)
    assert {tuple(x) for x in got} == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, embedding array<long>")
    search = lambda rows: [tuple(x) for x in vs.top_products(rows, F.col("vec_id") == 0).collect()]
    assert search(df) == [(0, 1, 1, 11)]
    assert search(df.filter("vec_id = 0")) == []
    assert search(df.limit(0)) == []


def test_bounds_hold_and_leave_rings_out():
    r = np.random.default_rng(2)
    middles = r.normal(0, 80, (12, 16))
    vectors = np.rint(middles[r.integers(0, 12, 3000)] + r.normal(0, 8, (3000, 16))).astype(np.int64)
    rings = vs.Rings.fit(vectors[:1000])
    ring, distance = rings.keys(vectors)
    numbers = np.unique(ring)
    low, high, longest = (np.array([f(x[ring == i]) for i in numbers]) for f, x in ((min, distance), (max, distance), (max, np.linalg.norm(vectors, axis=1))))
    most = vs.greatest_products(vectors[:50], rings, numbers, low, high, longest)
    products = vectors[:50] @ vectors.T
    real = np.stack([products[:, ring == i].max(1) for i in numbers], 1)
    assert (most >= real).all()
    floor = np.sort(products, 1)[:, -6]
    assert (most < floor[:, None]).mean() > 0.5
