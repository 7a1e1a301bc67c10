"""Long hot-key lists, output folders and odd numbers in export lines."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hotjoin.functions import formatting, parsing
from hotjoin.operators import joins as J
from hotjoin.operators import keys as K
from hotjoin.plans import join_queries, key_queries
from hotjoin.sources import sinks
from tests.helpers import bag


def test_twenty_thousand_hinted_keys(spark):
    hints = spark.range(20_000).select("id", F.lit("purchases").alias("table_name"), F.col("id").alias("key_value"))
    hints = hints.select("*", F.lit("made up").alias("source"), F.lit(dt.datetime(2026, 1, 1)).alias("noted_at"))
    hot = K.hinted_keys(hints, "purchases")
    left = spark.range(60_000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 30_000).alias("cust_id"), F.col("id").alias("l"))
    right = spark.range(0, 40_000, 3).select(F.col("id").alias("cust_id"), F.col("id").alias("r"))
    want = bag(left.join(right, "cust_id").collect())
    assert bag(J.skew_join(left, right, "cust_id", hot).collect()) == want
    assert bag(J.hot_broadcast_join(left, right, "cust_id", hot).collect()) == bag(left.join(right, "cust_id").where("cust_id < 20000").collect())
    assert J.filter_hot_keys(right, "cust_id", hot).count() == right.where("cust_id < 20000").count()
    assert J.filter_cold_rows(left, right, "cust_id", hot).count() == left.where("cust_id is null or cust_id >= 20000 or cust_id % 3 > 0").count()
    sizes = {r.branch: r.joined_rows for r in join_queries.split_counts(left, right, "cust_id", hot).collect()}
    assert sum(sizes.values()) == sum(want.values()) and sizes["hot"] > 0
    few = spark.range(3000).select(F.col("id").alias("key_value"))
    assert key_queries.hint_check(left.limit(2000), few).count() == 3000


def test_a_folder_with_a_space_is_not_overwritten_by_its_own_rows(spark, tmp_path):
    path = os.path.join(tmp_path, "my data")
    spark.range(5).write.parquet(path)
    with pytest.raises(sinks.UnsafeTarget):
        sinks.replace_output(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 5


def test_targets_inside_each_other_are_refused(spark, tmp_path):
    for one, other in (("out", "out/rejects"), ("a b/c", "a b"), ("same", "same")):
        with pytest.raises(sinks.UnsafeTarget):
            sinks.check_apart(spark, f"{tmp_path}/{one}", f"{tmp_path}/{other}")
    sinks.check_apart(spark, f"{tmp_path}/out", f"{tmp_path}/out_rejects")


def test_a_final_line_ending_is_part_of_its_field(spark):
    df = spark.createDataFrame([("1,2,3,ab,\r",), ("1,2,3,ab,,",)], "line string")
    assert [r[0] for r in df.select(F.size(parsing.split_fields(F.col("line")))).collect()] == [5, 4]


def test_float_text_reads_back_equal(spark):
    values = [1e-20, -1.5e-7, 1.4e-45, 3.4028235e38, 1.23456792e8, 1.2345679e7, -1e7, 16777216.0, 0.001, 0.0, -0.0, 123.5]
    rows = spark.createDataFrame([(v,) for v in values], "v float").select("v", formatting.float_text(F.col("v")).alias("t"))
    for r in rows.select("v", "t", F.col("t").cast("float").alias("back")).collect():
        assert r.back == r.v and "E" not in r.t and "." in r.t, r
    special = spark.createDataFrame([(float("inf"),), (None,)], "v float")
    assert [r[0] for r in special.select(formatting.float_text(F.col("v"))).collect()] == ["Infinity", None]
