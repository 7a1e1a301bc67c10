import pytest

from hotjoin.plans import key_queries as Q
from tests.helpers import assert_same, duck

CASES = [
    (Q.key_counts, Q.KEY_COUNTS_SQL),
    (Q.top_keys, Q.TOP_KEYS_SQL),
    (Q.sql_over_views, Q.SQL_OVER_VIEWS_SQL),
    (Q.spend_by_customer, Q.SPEND_BY_CUSTOMER_SQL),
    (Q.top_customers_by_spend, Q.TOP_CUSTOMERS_BY_SPEND_SQL),
    (Q.top_keys_per_day, Q.TOP_KEYS_PER_DAY_SQL),
    (Q.distinct_key_count, Q.DISTINCT_KEY_COUNT_SQL),
    (Q.key_count_histogram, Q.KEY_COUNT_HISTOGRAM_SQL),
    (Q.clean_hot_key_list, Q.CLEAN_HOT_KEY_LIST_SQL),
    (Q.stale_hint_check, Q.STALE_HINT_CHECK_SQL),
    (Q.hot_key_threshold, Q.HOT_KEY_THRESHOLD_SQL),
    (Q.median_rule_hot_keys, Q.MEDIAN_RULE_HOT_KEYS_SQL),
    (Q.key_skew_profile, Q.KEY_SKEW_PROFILE_SQL),
    (Q.salt_plan, Q.SALT_PLAN_SQL),
    (Q.duplicate_shopper_keys, Q.DUPLICATE_SHOPPER_KEYS_SQL),
    (Q.iterative_hot_key_peel, Q.ITERATIVE_HOT_KEY_PEEL_SQL),
    (Q.balanced_key_assignment, Q.BALANCED_KEY_ASSIGNMENT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_expected_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def brute_force_peel(folder, threshold=0.05):
    _, counts = duck(folder, "SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1")
    _, total = duck(folder, "SELECT count(*) FROM purchases")
    remaining = total[0][0]
    counts = dict(counts)
    out = []
    r = 1
    while counts:
        k = min(counts, key=lambda x: (-counts[x], x))
        if counts[k] / remaining < threshold:
            break
        out.append((r, k, counts[k], counts[k] / remaining))
        remaining -= counts.pop(k)
        r += 1
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_peel_matches_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = [tuple(r) for r in Q.iterative_hot_key_peel(spark, folder).orderBy("round").collect()]
    want = brute_force_peel(folder)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert abs(g[3] - w[3]) < 1e-12
    assert len(got) >= 1


def brute_force_greedy(counts, b):
    totals = [0] * b
    out = {}
    for k, c in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])):
        j = min(range(b), key=lambda x: (totals[x], x))
        out[k] = j
        totals[j] += c
    return out


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_balanced_assignment_matches_sequential_greedy(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    _, counts = duck(folder, "SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1")
    counts = dict(counts)
    got = {r.cust_id: (r["count"], r.bucket) for r in Q.balanced_key_assignment(spark, folder).collect()}
    want = brute_force_greedy(counts, 16)
    assert set(got) == set(want)
    for k, (c, bucket) in got.items():
        assert c == counts[k]
        assert bucket == want[k], k


def test_balanced_assignment_random_inputs(spark):
    import random

    from hotjoin.operators import balance as B

    rng = random.Random(3)
    for trial in range(4):
        b = rng.choice([1, 2, 3, 5, 16])
        rows = []
        for k in range(rng.randint(1, 300)):
            rows += [(k,)] * rng.choice([1, 1, 2, 3, 7, 40, 200])
        df = spark.createDataFrame(rows, "k long").repartition(3)
        counts = {}
        for (k,) in rows:
            counts[k] = counts.get(k, 0) + 1
        got = {r.k: r.bucket for r in B.greedy_buckets(df, "k", b).collect()}
        assert got == brute_force_greedy(counts, b), trial


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_sketch_candidates_equal_exact_top_keys_on_skewed_data(spark, request, folder_fixture):
    from hotjoin.operators import keys as K
    from hotjoin.sources import tables

    folder = request.getfixturevalue(folder_fixture)
    p = tables.purchases(spark, folder)
    for k in (1, 3, 5):
        assert K.hot_key_candidates(p, "cust_id", k) == K.busiest_keys(p, "cust_id", k)


def test_sketch_candidates_on_flat_keys_are_busy_keys(spark):
    from pyspark.sql import functions as F

    from hotjoin.operators import keys as K

    # Made-up flat keys: every key has 3 rows except key 7, which has 4.
    df = spark.range(3000).select((F.col("id") % 1000).alias("k")).unionByName(spark.range(1).select(F.lit(7).cast("long").alias("k")))
    got = K.hot_key_candidates(df, "k", 3)
    assert len(got) == 3 and 7 in got
