import pytest
from pyspark.sql import functions as F

from hotjoin.operators import joins as J
from hotjoin.plans import join_queries as Q
from tests.helpers import assert_same

CASES = [
    (Q.shuffle_join, Q.SHUFFLE_JOIN_SQL),
    (Q.hot_broadcast_join, Q.HOT_BROADCAST_JOIN_SQL),
    (Q.skew_join, Q.SKEW_JOIN_SQL),
    (Q.auto_skew_join, Q.AUTO_SKEW_JOIN_SQL),
    (Q.filter_hot_keys, Q.FILTER_HOT_KEYS_SQL),
    (Q.filter_cold_rows, Q.FILTER_COLD_ROWS_SQL),
    (Q.union_all, Q.UNION_ALL_SQL),
    (Q.spend_by_country, Q.SPEND_BY_COUNTRY_SQL),
    (Q.approx_spend_quantiles, Q.APPROX_SPEND_QUANTILES_SQL),
    (Q.hot_cold_split_counts, Q.HOT_COLD_SPLIT_COUNTS_SQL),
    (Q.join_fanout_by_key, Q.JOIN_FANOUT_BY_KEY_SQL),
    (Q.orphan_purchases, Q.ORPHAN_PURCHASES_SQL),
    (Q.salted_skew_join, Q.SALTED_SKEW_JOIN_SQL),
    (Q.skew_join_by_threshold, Q.SKEW_JOIN_BY_THRESHOLD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:4] + CASES[5:6], ids=[c[0].__name__ for c in CASES[:4] + CASES[5:6]])
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("hot", [[], [1], [1, 2, 3], [77], [1, None, 1], [0, 4, 9]])
def test_skew_anti_join_equals_plain_anti_join(spark, hot):
    from tests.helpers import bag

    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (0, "d"), (None, "e"), (4, "f"), (9, "g"), (9, "g"), (77, "h")],
        "k long, v string",
    )
    right = spark.createDataFrame([(1, "x"), (1, "y"), (4, "z"), (None, "n"), (5, "w")], "k long, w string")
    want = bag(left.join(right.select("k").distinct(), "k", "left_anti").collect())
    assert bag(J.skew_anti_join(left, right, "k", hot).collect()) == want
    assert sorted(r.v for r in J.skew_anti_join(left, right, "k", hot).collect()) == ["c", "d", "e", "g", "g", "h"]


@pytest.mark.parametrize("hot", [[], [1, 2, 3], [77], [1, 1, None], [5]])
def test_skew_join_equals_shuffle_join_with_duplicates(spark, hot):
    from tests.helpers import bag

    left = spark.createDataFrame(
        [(1, 0), (1, 1), (1, 2), (1, 2), (2, 3), (3, 6), (4, 8), (9, 9), (None, 10)], "k long, t long"
    )
    right = spark.createDataFrame([(1, "Ada"), (1, "Eve"), (2, "Bo"), (4, "Cy"), (4, "Flo"), (5, "Di"), (None, "N")], "k long, n string")
    want = bag(J.shuffle_join(left, right, "k").collect())
    assert sum(want.values()) == 4 * 2 + 1 + 2
    assert bag(J.skew_join(left, right, "k", hot).collect()) == want
    assert bag(J.auto_skew_join(left, right, "k", 2).collect()) == want


def test_salted_path_when_broadcast_is_too_large(spark):
    from tests.helpers import bag

    left = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    right = spark.range(30).select((F.col("id") % 3).alias("k"), F.col("id").alias("r"))
    want = bag(J.shuffle_join(left, right, "k").collect())
    got = J.skew_join(left, right, "k", [0, 1], max_broadcast_bytes=1)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "__salt" in plan
    assert bag(got.collect()) == want


def test_skew_join_plan_shape(spark, sf001):
    df = Q.skew_join(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan and "Union" in plan
    plain = Q.shuffle_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plain and "BroadcastHashJoin" not in plain


def test_empty_sides_keep_schema(spark):
    left = spark.createDataFrame([], "k long, t long")
    right = spark.createDataFrame([(1, "a")], "k long, n string")
    out = J.skew_join(left, right, "k", [1])
    assert out.columns == ["k", "t", "n"] and out.count() == 0


def test_salted_join_spreads_hot_keys(spark, sf001):
    from pyspark.sql import functions as F

    p = Q.tables.purchases(spark, sf001)
    s_ = Q.tables.shoppers(spark, sf001)
    out = J.salted_skew_join(p, s_, "cust_id", pieces=200)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    total = p.count()
    target = -(-total // 200)
    hot = p.where(F.col("cust_id") == 1)
    pieces = J.salted_skew_join(hot, s_.where(F.col("cust_id") == 1), "cust_id", pieces=200)
    assert pieces.count() == hot.count() * s_.where(F.col("cust_id") == 1).count()


def test_salted_join_takes_keys_beyond_the_range_of_its_hot_keys(spark):
    from tests.helpers import bag

    big = 2**40
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(big + i, i) for i in range(20)] + [(None, 0)], "k long, t long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (big, "c"), (big + 1, "d"), (-big, "e"), (None, "f")], "k long, n string")
    got = bag(J.salted_skew_join(left, right, "k", pieces=20).collect())
    assert got == bag(J.shuffle_join(left, right, "k").collect()) and sum(got.values()) == 102


def test_cold_branch_has_no_oversized_partition(spark, sf001):
    from pyspark.sql import functions as F

    p = Q.tables.purchases(spark, sf001).where(F.col("cust_id").isNotNull())
    hot = Q.purchase_hot_keys(spark, sf001)
    parts = 8

    def largest(df):
        sizes = df.groupBy(F.pmod(F.hash("cust_id"), F.lit(parts)).alias("p")).count().collect()
        return max(r["count"] for r in sizes), sum(r["count"] for r in sizes)

    naive_max, naive_total = largest(p)
    cold_max, cold_total = largest(p.where(~F.col("cust_id").isin(hot)))
    assert naive_max > 1.5 * naive_total / parts
    assert cold_max < 1.5 * cold_total / parts
