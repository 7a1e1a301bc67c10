import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hotjoin.operators import similarity
from hotjoin.plans import record_jobs
from tests.helpers import assert_same


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_gives_the_stated_rows(spark, odd_dir, sf0001, size):
    folder = odd_dir if size == "odd" else sf0001
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same(record_jobs.similar_shoppers(spark, folder), folder, record_jobs.SIMILAR_SHOPPERS_SQL)


@pytest.mark.parametrize("least", [0.5, 0.7, 1.0])
def test_no_pair_is_missed(spark, least):
    r = random.Random(6)
    base = [r.sample(range(60), r.randrange(1, 14)) for _ in range(25)]
    sets = {i: sorted({x if r.random() < 0.9 else r.randrange(60) for x in r.choice(base)} | ({60} if i % 3 else set())) for i in range(220)}
    sets |= {500: [], 501: [], 502: None}
    want = {(a, b): len(x & y) / len(x | y) for (a, x), (b, y) in combinations([(k, set(v or ())) for k, v in sets.items()], 2) if x | y}
    got = similarity.similar_sets(spark.createDataFrame(list(sets.items()), "k long, v array<int>"), "k", "v", least).collect()
    assert len(got) == len({(g.k, g.other) for g in got})
    assert {(g.k, g.other): g.similarity for g in got} == {p: s for p, s in want.items() if s >= least}


def test_no_pair_is_missed_among_rows_with_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CELL_ROWS", 20)
    monkeypatch.setattr(similarity, "_PART_ROWS", 500)
    r = random.Random(7)
    sets = {i: set(r.sample(range(14), r.randrange(6, 11))) for i in range(300)}
    want = {(a, b) for (a, x), (b, y) in combinations(sets.items(), 2) if len(x & y) >= 0.8 * len(x | y)}
    got = similarity.similar_sets(spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "k long, v array<int>"), "k", "v", 0.8).collect()
    assert len(got) == len(want) and {(g.k, g.other) for g in got} == want


def test_rows_that_share_only_frequent_values_are_not_compared_in_full(spark):
    r = random.Random(8)
    rows = [(i, r.sample(range(120), 40)) for i in range(1500)]
    rows += [(10_000 + i, [*v[1:], 500 + i]) for i, v in rows[:50]]
    sets, words = similarity._sketched(spark.createDataFrame(rows, "k long, v array<int>"), "k", "v")
    pairs = {tuple(p) for p in similarity._candidates(sets, words, 0.75).collect()}
    assert pairs >= {(i, 10_000 + i) for i in range(50)}
    assert len(pairs) < 1500


def test_pieces_are_characters_and_distinct(spark):
    texts = [None, "", "ab", "abc", "aaaa", "\U0001f600b\U0001f600b\U0001f600"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(similarity.pieces(F.col("t"))).collect()
    assert [r[0] for r in got] == [[], [], [], ["abc"], ["aaa"], ["\U0001f600b\U0001f600", "b\U0001f600b"]]


def test_smallest_linked_key_of_chains_and_stars(spark):
    pairs = [(i + 1, i) for i in range(10, 50)] + [(100, 200 + i) for i in range(20)] + [(7, 300), (7, 5)]
    got = similarity.smallest_linked(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    want = {i: 10 for i in range(10, 51)} | {i: 100 for i in (100, *range(200, 220))} | {5: 5, 7: 5, 300: 5}
    assert {r.key: r.smallest for r in got} == want
    assert similarity.smallest_linked(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
