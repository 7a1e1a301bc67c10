import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hotjoin.operators import ranking, timeline
from hotjoin.plans import feed_jobs, record_jobs
from hotjoin.sources import loads, sinks, tables
from tests.helpers import assert_same

STATED = [
    (record_jobs.account_statements, record_jobs.ACCOUNT_STATEMENTS_SQL),
    (record_jobs.build_sales_table, record_jobs.BUILD_SALES_TABLE_SQL),
    (record_jobs.merge_shopper_exports, record_jobs.MERGE_SHOPPER_EXPORTS_SQL),
    (record_jobs.backfill_late_shoppers, record_jobs.BACKFILL_LATE_SHOPPERS_SQL),
    (record_jobs.bucketed_shoppers, record_jobs.BUCKETED_SHOPPERS_SQL),
    (feed_jobs.join_text_to_parquet, feed_jobs.JOIN_TEXT_TO_PARQUET_SQL),
]


@pytest.mark.parametrize("query,sql", STATED, ids=[q.__name__ for q, _ in STATED])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_gives_the_stated_rows(spark, odd_dir, sf0001, query, sql, size):
    folder = odd_dir if size == "odd" else sf0001
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same(query(spark, folder), folder, sql)


def test_as_of_join_takes_the_latest_version_across_hours(spark):
    at = lambda h, m=0: dt.datetime(2026, 1, 1, h, m)
    rows = [(1, 1, at(1)), (2, 1, at(3, 30)), (3, 1, at(9)), (4, None, at(9)), (5, 2, at(9)), (6, 1, None)]
    versions = [(1, at(1, 1), "a"), (1, at(3, 30), None), (1, at(3, 30), "b"), (1, at(3, 31), "c"), (None, at(1), "x")]
    left = spark.createDataFrame(rows, "id int, k int, ts timestamp")
    right = spark.createDataFrame(versions, "k int, since timestamp, v string")
    got = {r.id: r.v for r in timeline.as_of_join(left, right, "k", "ts", "since").collect()}
    assert got == {1: None, 2: "b", 3: "c", 4: None, 5: None, 6: None}


def test_ranks_and_repeats_have_no_gaps(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("n"))
    ranked = ranking.rank_rows(df, [F.col("n").desc(), F.col("id").asc()], "rank", {"n": "before"})
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r.id for r in rows] == sorted(range(1000), key=lambda i: (-(i % 7), i))
    repeated = ranking.repeat_rows(ranked, "n", "i").select((F.col("before") + F.col("i")).alias("at"))
    assert sorted(r["at"] for r in repeated.collect()) == list(range(sum(i % 7 for i in range(1000))))


def test_a_large_count_is_repeated_in_blocks(spark):
    n = 2 * ranking.BLOCK_ROWS + 1
    got = ranking.repeat_rows(spark.createDataFrame([(n,)], "n long"), "n", "i")
    assert got.agg(F.countDistinct("i"), F.max("i")).first() == (n, n - 1)


def test_invented_tables_repeat_skew_and_join_size(spark, sf0001):
    p, s = tables.purchases(spark, sf0001), tables.shoppers(spark, sf0001)
    tx, shoppers = record_jobs.skew_matched_tables(p, s, seed=5)
    real = [r["count"] for r in p.where("cust_id IS NOT NULL").groupBy("cust_id").count().collect()]
    made = {r.cust_id: r["count"] for r in tx.groupBy("cust_id").count().collect()}
    assert [made[k] for k in sorted(made)] == sorted(real, reverse=True)
    assert sorted(made) == list(range(1, len(real) + 1))
    assert tx.join(shoppers, "cust_id").count() == p.join(s, "cust_id").count()
    ids = [(r.trans_id, r.cust_id) for r in tx.collect()]
    assert [i for i, _ in sorted(ids)] == list(range(sum(real)))
    assert [k for _, k in sorted(ids)] == sorted(k for _, k in ids)


def test_backfill_appends_each_file_once(spark, sf0001, scratch):
    p, s, feed = (tables.load(spark, sf0001, t) for t in ("purchases", "shoppers", "shopper_feed"))
    first = feed.agg(F.min("file_name")).first()[0]
    assert record_jobs.run_backfill(p, s, feed.where(F.col("file_name") == first), scratch)
    record_jobs.run_backfill(p, s, feed, scratch)
    assert record_jobs.run_backfill(p, s, feed, scratch) is None
    assert_same(record_jobs.backfilled(spark, scratch), sf0001, record_jobs.BACKFILL_LATE_SHOPPERS_SQL)
    assert loads.quarantined(spark, f"{scratch}/exports").count() > 0


def test_bucketed_table_joins_without_a_shuffle_and_is_replaced(spark, sf0001):
    stored = record_jobs.bucketed_shoppers(spark, sf0001, buckets=8)
    plan = stored.hint("merge").join(stored.select("cust_id").withColumnRenamed("cust_id", "k"), F.col("cust_id") == F.col("k"))
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    name = record_jobs.work_table(spark, "again")
    for rows in (5, 3):
        sinks.write_bucketed(spark.range(rows), name, "id", 4)
    assert spark.table(name).count() == 3


def test_partition_count_sets_the_output_files(spark, sf0001):
    got = feed_jobs.join_text_to_parquet(spark, sf0001, num_partitions=3)
    assert len(got.inputFiles()) <= 3
    assert_same(got, sf0001, feed_jobs.JOIN_TEXT_TO_PARQUET_SQL)
