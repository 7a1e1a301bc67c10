import os

import pytest
from pyspark.sql import functions as F

from hotjoin.plans import spend_summary as ss
from hotjoin.sources import tables
from tests.helpers import assert_same


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_summary_equals_a_full_recount(spark, odd_dir, sf0001, size):
    folder = odd_dir if size == "odd" else sf0001
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same(ss.refresh_spend_summary(spark, folder), folder, ss.REFRESH_SPEND_SUMMARY_SQL)


def test_files_in_any_order_and_again(spark, scratch):
    # Made-up purchases, shoppers and export lines.
    purchases = spark.createDataFrame([(1, 10), (1, None), (2, 5), (None, 7), (3, None)], "cust_id long, total int")
    shoppers = spark.createDataFrame([(1, 4, None), (2, 4, None), (2, 5, None), (None, 6, None)], "cust_id long, country_code int, signup_ts timestamp")
    ss.start_summary(purchases, shoppers, scratch)
    summary = lambda: {r[0]: tuple(r)[1:] for r in ss.spend_summary(spark, scratch).collect()}
    assert summary() == {4: (2, 10), 5: (1, 5), None: (2, 7)}
    line = lambda cust, country: f"{cust},Ann,30,female,{country},1.5"
    files = {"b": [line(1, 9), line(3, 8), "bad"], "a": [line(1, 7), line(2, 7)], "c": [line(3, "x")]}
    exports = spark.createDataFrame([(f, i, x) for f, lines in files.items() for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert ss.add_exports(exports.where(F.col("file_name") == "b"), "shoppers", scratch)
    assert summary() == {9: (2, 10), 5: (1, 5), None: (1, 7), 8: (1, None)}
    assert ss.add_exports(exports, "shoppers", scratch)
    assert summary() == {9: (2, 10), 7: (1, 5), None: (1, 7), 8: (1, None)}
    sold = spark.createDataFrame([("p", 1, "3,1,1,x,100"), ("p", 2, "77,2,1,x,1")], "file_name string, line_no long, line string")
    assert ss.add_exports(sold, "purchases", scratch)
    for lines, kind in ((sold, "purchases"), (exports, "shoppers")):
        assert ss.add_exports(lines, kind, scratch) is None
    assert summary() == {9: (2, 10), 7: (1, 5), None: (2, 8), 8: (2, 100)}


def test_an_unfinished_load_changes_nothing(spark, sf0001, scratch, monkeypatch):
    ss.start_summary(tables.purchases(spark, sf0001), tables.shoppers(spark, sf0001), scratch)
    before = sorted(map(str, ss.spend_summary(spark, scratch).collect()))
    monkeypatch.setattr(ss.loads, "commit_load", lambda *_: None)
    ss.add_exports(tables.shopper_feed(spark, sf0001), "shoppers", scratch)
    monkeypatch.undo()
    assert sorted(map(str, ss.spend_summary(spark, scratch).collect())) == before
    ss.add_exports(tables.shopper_feed(spark, sf0001), "shoppers", scratch)
    ss.add_exports(tables.purchase_feed(spark, sf0001), "purchases", scratch)
    assert_same(ss.spend_summary(spark, scratch), sf0001, ss.REFRESH_SPEND_SUMMARY_SQL)
