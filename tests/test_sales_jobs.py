import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hotjoin.operators import layout, timeline
from hotjoin.plans import record_jobs, sales_jobs
from hotjoin.sources import sinks, tables
from tests.helpers import assert_same, duck

STATED = [
    (sales_jobs.customer_sessions, sales_jobs.CUSTOMER_SESSIONS_SQL),
    (sales_jobs.purchases_near_returns, sales_jobs.PURCHASES_NEAR_RETURNS_SQL),
    (sales_jobs.clustered_purchases, sales_jobs.CLUSTERED_PURCHASES_SQL),
    (sales_jobs.spend_rollup, sales_jobs.SPEND_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", STATED, ids=[q.__name__ for q, _ in STATED])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_gives_the_stated_rows(spark, odd_dir, sf0001, query, sql, size):
    folder = odd_dir if size == "odd" else sf0001
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same(query(spark, folder), folder, sql)


def test_sessions_end_after_more_than_the_gap(spark):
    second = lambda s: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=s)
    times = [0, 0, 9, 19, 29.000001, 30, 55, 55, 66]
    rows = [(1, second(t), None if t > 50 else 2) for t in times] + [(2, second(5), 1), (None, second(5), 1), (3, None, 1)]
    got = timeline.sessions(spark.createDataFrame(rows, "k int, ts timestamp, v int"), "k", "ts", 10, "v").collect()
    want = {(1, 1, second(0), second(19), 4, 8), (1, 2, second(29.000001), second(30), 2, 4), (1, 3, second(55), second(55), 2, None)}
    assert {tuple(r) for r in got} == want | {(1, 4, second(66), second(66), 1, None), (2, 1, second(5), second(5), 1, 1)}


def test_pairs_near_in_time_meet_once(spark):
    at = lambda s: dt.datetime(1969, 12, 31, 23, 59) + dt.timedelta(seconds=s)
    left, right = [0, 7, 60, 61.5, 130, 130], [0, 50, 59.999999, 60, 66.999999, 67, 67.000001, 121, 190, 191]
    frames = [spark.createDataFrame([(i, at(t)) for i, t in enumerate(x)] + [(-1, None)], f"{c} int, {c}_ts timestamp") for c, x in (("l", left), ("r", right))]
    got = Counter((r.l, r.r) for r in timeline.join_near(*frames, "l_ts", "r_ts", 60).collect())
    assert got == Counter((i, j) for i, a in enumerate(left) for j, b in enumerate(right) if abs(round((a - b) * 1e6)) <= 60e6)


def test_filters_on_customer_or_day_open_few_files(spark, sf001):
    stored = sales_jobs.clustered_purchases(spark, sf001, files=64)
    rows = stored.select("cust_id", F.unix_micros("trans_ts").alias("ts"), F.input_file_name().alias("file")).collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r)
    assert 50 <= len(files) <= 80
    assert max(map(len, files.values())) <= 2 * len(rows) / len(files)
    for values in ([[r.cust_id for r in f if r.cust_id is not None] for f in files.values()], [[r.ts // 86_400_000_000 for r in f] for f in files.values()]):
        ranges = [(min(v), max(v)) for v in values if v]
        wanted = {x for v in values for x in v}
        assert sum(a <= x <= b for x in wanted for a, b in ranges) / len(wanted) <= len(files) / 5


def test_cells_hold_a_third_on_one_key_and_little_data(spark):
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 1000).alias("k"), F.col("id").alias("t"))
    sizes = [r["count"] for r in layout.grid(df, "k", "t", 36, "c").groupBy("c").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) <= 2 * 30_000 / len(sizes)
    few = spark.createDataFrame([(None, None), (None, 1), (2, None)], "k int, t int")
    for n in (1, 64):
        assert layout.grid(few, "k", "t", n, "c").count() == 3
        assert layout.grid(few.limit(0), "k", "t", n, "c").count() == 0


def test_cells_are_written_in_place_of_an_earlier_table(spark):
    name = record_jobs.work_table(spark, "cells")
    for rows in (50, 3):
        sinks.write_cells(spark.range(rows).withColumn("c", F.col("id") % 5), name, "c", ["id"])
    assert spark.table(name).count() == 3 and len(spark.table(name).inputFiles()) == 3


def test_buyers_are_near_the_exact_figures(spark, sf001, scratch):
    p = tables.purchases(spark, sf001)
    store = f"{scratch}/buyers"
    early = F.col("loaded_ts") < F.lit("2026-03-01").cast("timestamp")
    for part in (p.where(early), p.where(~early), p.where(early)):
        sales_jobs.add_buyers(part, store)
    _, rows = duck(sf001, """
        WITH b AS (SELECT DISTINCT CAST(timezone('UTC', trans_ts) AS DATE) AS day, cust_id FROM purchases)
        SELECT d.day, count(DISTINCT cust_id) FILTER (WHERE b.day = d.day), count(DISTINCT cust_id) FILTER (WHERE b.day > d.day - 7), count(DISTINCT cust_id)
        FROM (SELECT DISTINCT day FROM b) d JOIN b ON b.day <= d.day AND b.day > d.day - 30 GROUP BY 1""")
    got = {r.day: tuple(r)[1:] for r in sales_jobs.buyers_by_period(spark, store).collect()}
    assert got.keys() == {r[0] for r in rows}
    assert all(abs(a - b) <= max(1, 0.05 * b) for day, *exact in rows for a, b in zip(got[day], exact, strict=True))
