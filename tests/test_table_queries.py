import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotjoin.operators import generate as G
from hotjoin.operators import sampling as S
from hotjoin.plans import table_queries as Q
from tests.helpers import assert_same, bag, duck

FOLDERS = ["sf001", "odd_dir"]


def exact_counts(folder):
    _, rows = duck(folder, "SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1")
    _, n = duck(folder, "SELECT count(*) FROM purchases")
    return dict(rows), n[0][0]


@pytest.mark.parametrize("fx", FOLDERS)
def test_approx_top_keys_error_bounds(spark, request, fx):
    folder = request.getfixturevalue(fx)
    true, n = exact_counts(folder)
    got = {r.cust_id: r.est_count for r in Q.approx_top_keys(spark, folder).collect()}
    for k, c in true.items():
        if c >= 0.02 * n:
            assert k in got
    for k, est in got.items():
        assert true.get(k, 0) >= 0.01 * n
        assert abs(est - true[k]) <= 0.005 * n


@pytest.mark.parametrize("fx", FOLDERS)
def test_approx_key_counts_error_bounds(spark, request, fx):
    folder = request.getfixturevalue(fx)
    true, n = exact_counts(folder)
    got = {r.cust_id: r.est_count for r in Q.approx_key_counts(spark, folder).collect()}
    assert set(got) == set(true)
    assert all(got[k] >= c for k, c in true.items())
    over = sum(1 for k, c in true.items() if got[k] - c > 0.001 * n)
    assert over <= 0.01 * len(true)


@pytest.mark.parametrize("fx", FOLDERS)
def test_approx_distinct_keys(spark, request, fx):
    folder = request.getfixturevalue(fx)
    true, _ = exact_counts(folder)
    est = Q.approx_distinct_keys(spark, folder).first().est_keys
    assert abs(est - len(true)) <= 0.05 * len(true)


@pytest.mark.parametrize("fx", FOLDERS)
def test_sampled_hot_keys(spark, request, fx):
    folder = request.getfixturevalue(fx)
    true, n = exact_counts(folder)
    got = {r.cust_id: r.est_share for r in Q.sampled_hot_keys(spark, folder).collect()}
    assert None not in got
    for k, c in true.items():
        if c / n >= 0.08:
            assert k in got
    for k, s in got.items():
        assert true[k] / n >= 0.02
        assert abs(s - true[k] / n) <= 0.01


def test_sampled_shares_on_a_sample(spark):
    from hotjoin.operators import sketches as SK

    # 300k rows: key 1 holds 30%, key 2 10%, the rest are spread thin.
    df = spark.range(300_000).select(
        F.when(F.col("id") % 10 < 3, 1).when(F.col("id") % 10 == 3, 2).otherwise(F.col("id") + 100).alias("k")
    )
    got = {r.k: r.est_share for r in SK.sampled_shares(df, "k", 0.05, sample_rows=50_000).collect()}
    assert set(got) == {1, 2}
    assert abs(got[1] - 0.3) < 0.01 and abs(got[2] - 0.1) < 0.01


@pytest.mark.parametrize("fx", FOLDERS)
def test_approx_join_size(spark, request, fx):
    folder = request.getfixturevalue(fx)
    assert_same(Q.approx_join_size(spark, folder), folder, Q.APPROX_JOIN_SIZE_SQL)


@pytest.mark.parametrize("fx", FOLDERS)
def test_capped_key_sample(spark, request, fx):
    folder = request.getfixturevalue(fx)
    m = 100
    first = Q.capped_key_sample(spark, folder, m=m, seed=5)
    rows = first.collect()
    _, all_rows = duck(folder, "SELECT * FROM purchases")
    full = bag(all_rows)
    got = bag(rows)
    assert not (got - full), "sample must be a sub-bag of purchases"
    per_key_all = Counter(r[0] for r in all_rows)
    per_key_got = Counter(r[0] for r in rows)
    for k, c in per_key_all.items():
        assert per_key_got[k] == min(c, m)
    again = bag(Q.capped_key_sample(spark, folder, m=m, seed=5).collect())
    assert again == got
    other = bag(Q.capped_key_sample(spark, folder, m=m, seed=6).collect())
    assert other != got


def test_capped_sample_plan_limits_before_shuffle(spark, sf001):
    df = Q.capped_key_sample(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_capped_sample_is_uniform(spark):
    # One key with 10 rows, keep 2: each row should be picked about 20% of the time.
    df = spark.range(10).select(F.lit(1).alias("k"), F.col("id"))
    picks = Counter()
    for seed in range(200):
        for r in S.capped_sample(df, "k", 2, seed).collect():
            picks[r.id] += 1
    assert sum(picks.values()) == 400
    assert all(20 <= picks[i] <= 65 for i in range(10)), picks


@pytest.mark.parametrize("fx", FOLDERS)
def test_dedupe_purchases(spark, request, fx):
    folder = request.getfixturevalue(fx)
    assert_same(Q.dedupe_purchases(spark, folder), folder, Q.DEDUPE_PURCHASES_SQL)


@pytest.mark.parametrize("fx", FOLDERS)
def test_rebalance(spark, request, fx):
    folder = request.getfixturevalue(fx)
    df = Q.rebalance(spark, folder, n=200)
    assert df.rdd.getNumPartitions() == 200
    sizes = df.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    total = sum(r["count"] for r in sizes)
    assert max(r["count"] for r in sizes) <= 1.1 * total / 200 + 1
    assert_same(df, folder, Q.REBALANCE_SQL)


def test_rebalance_small_n(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.lit(1).alias("k"), "id")
    out = S.rebalance(df, 3)
    sizes = sorted(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect())
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 7  # one row for each input partition
    assert sorted(r.id for r in out.collect()) == list(range(1000))


def test_rebalance_keeps_the_rows_of_a_join(spark, sf001):
    from hotjoin.plans import join_queries

    joined = join_queries.shuffle_join(spark, sf001)
    assert S.rebalance(joined, 8).count() == joined.count()


def test_capped_sample_doesn_t_depend_on_partitions(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("k"), F.floor(F.col("id") / 6).alias("v"))
    picked = [sorted(map(tuple, S.capped_sample(d, "k", 50).collect())) for d in (df, df.repartition(11))]
    assert picked[0] == picked[1] and len(picked[0]) == 150


@pytest.mark.parametrize("fx", FOLDERS)
def test_nest_by_key(spark, request, fx):
    folder = request.getfixturevalue(fx)
    df = Q.nest_by_key(spark, folder)
    assert df.schema["payload"].dataType.simpleString() == (
        "struct<trans_id:bigint,num_items:int,description:string,total:int,trans_ts:timestamp,loaded_ts:timestamp>"
    )
    flat = df.select("cust_id", "payload.*")
    assert_same(flat, folder, "SELECT * FROM purchases")


def test_generate_table_domains_and_reproducible(spark, sf001):
    df = Q.generate_table(spark, sf001, seed=3)
    rows = df.collect()
    _, n = duck(sf001, "SELECT count(*) FROM shoppers")
    assert len(rows) == n[0][0]
    assert sorted(r.id for r in rows) == list(range(len(rows)))
    for r in rows:
        assert 1 <= r.i <= 10
        assert 100 <= r.f < 10000
        assert 10 <= len(r.s) <= 20 and r.s.isalnum() and r.s.isascii()
        assert r.c in ("female", "male")
    gs = [r.g for r in rows]
    mean = sum(gs) / len(gs)
    assert 46 < mean < 54
    old = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        again = bag(Q.generate_table(spark, sf001, seed=3).collect())
    finally:
        if old is None:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        else:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", old)
    assert again == bag(rows)
    assert bag(Q.generate_table(spark, sf001, seed=4).collect()) != bag(rows)


def test_generate_customers(spark, sf001):
    rows = Q.generate_customers(spark, sf001).collect()
    _, c = duck(sf001, "SELECT count(DISTINCT cust_id) FROM shoppers")
    assert sorted(r.cust_id for r in rows) == list(range(1, c[0][0] + 1))
    for r in rows:
        assert 10 <= r.age <= 70 and 1 <= r.country_code <= 10 and 100 <= r.salary < 10000
        assert 10 <= len(r.name) <= 20 and r.gender in ("female", "male")


def test_generate_transactions(spark, sf001):
    rows = Q.generate_transactions(spark, sf001).collect()
    _, n = duck(sf001, "SELECT count(*) FROM purchases")
    n = n[0][0]
    hot = math.ceil(0.8 * n)
    assert sorted(r.trans_id for r in rows) == list(range(n))
    for r in rows:
        if r.trans_id < hot:
            assert 1 <= r.cust_id <= 3
        else:
            assert 3 <= r.cust_id <= n
        assert 1 <= r.num_items <= 10 and 10 <= r.total <= 1000
        assert 20 <= len(r.description) <= 50


def test_hot_row_count_is_exact_decimal():
    assert G.hot_row_count(2643, 0.8) == 2115
    assert G.hot_row_count(10, 0.3) == 3
    assert G.dataset_sizes(10000) == (10000, 26429)


def test_generate_dataset_writes_text_and_validates(spark, sf001):
    tx = Q.generate_dataset(spark, sf001)
    rows = tx.collect()
    _, c = duck(sf001, "SELECT count(DISTINCT cust_id) FROM shoppers")
    t = int(c[0][0] * 2.643)
    assert len(rows) == t
    assert sorted(r.trans_id for r in rows) == list(range(t))
    with pytest.raises(ValueError):
        G.generate_dataset(spark, 100, 1.5, 3, 1)
    with pytest.raises(ValueError):
        G.generate_dataset(spark, 100, 0.5, 0, 1)


def test_generated_strings_are_uniform_over_62_characters(spark):
    from pyspark.sql import functions as F

    df = G.generate_table(spark, 20_000, [G.ColumnSpec("s", "string", 20, 50)], seed=9)
    chars = Counter(ch for r in df.collect() for ch in r.s)
    assert len(chars) == 62
    mean = sum(chars.values()) / 62
    assert all(abs(c - mean) < 0.1 * mean for c in chars.values())
    lengths = Counter(len(r.s) for r in df.collect())
    assert set(lengths) == set(range(20, 51))
