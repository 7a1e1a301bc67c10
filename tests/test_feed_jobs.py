import os

import pytest
from pyspark.sql import functions as F

from hotjoin.functions import parsing as P
from hotjoin.operators import joins as J
from hotjoin.plans import feed_jobs as Q
from hotjoin.sources import lines as L
from hotjoin.sources import loads, sinks
from tests.helpers import assert_same, bag

CASES = [
    (Q.scan_purchase_lines, Q.SCAN_PURCHASE_LINES_SQL),
    (Q.scan_shopper_lines, Q.SCAN_SHOPPER_LINES_SQL),
    (Q.feed_error_summary, Q.FEED_ERROR_SUMMARY_SQL),
    (Q.reject_bad_lines, Q.REJECT_BAD_LINES_SQL),
    (Q.scan_untyped_csv, Q.SCAN_UNTYPED_CSV_SQL),
    (Q.rename_positional, Q.RENAME_POSITIONAL_SQL),
    (Q.write_join_text, Q.WRITE_JOIN_TEXT_SQL),
    (Q.plain_feed_join, Q.PLAIN_FEED_JOIN_SQL),
    (Q.hybrid_feed_join, Q.HYBRID_FEED_JOIN_SQL),
    (Q.auto_hybrid_feed_join, Q.AUTO_HYBRID_FEED_JOIN_SQL),
    (Q.hot_key_report, Q.HOT_KEY_REPORT_SQL),
    (Q.load_purchase_feed, Q.LOAD_PURCHASE_FEED_SQL),
    (Q.load_shopper_feed, Q.LOAD_SHOPPER_FEED_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_expected_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


# One purchase line per case; expected (reason, parsed fields) by the strict rules.
LINE_CASES = [
    (" 1 , 2 ,3, ab ,4 ", None, (1, 2, 3, " ab ", 4)),
    ("1,2,3,ab,4,extra", None, (1, 2, 3, "ab", 4)),
    ("1,2,3,,4", None, (1, 2, 3, "", 4)),
    ('1,2,3,"ab",4', None, (1, 2, 3, '"ab"', 4)),
    ('1,2,3,"a,b",4', "bad_total", None),
    ("1,2,3,ab", "too_few_fields", None),
    ("1,2,3,ab,", "too_few_fields", None),
    ("1,2,3,ab,4.5", "bad_total", None),
    (",2,3,ab,4", "bad_cust_id", None),
    ("", "too_few_fields", None),
    ("01,2,3,ab,+4", None, (1, 2, 3, "ab", 4)),
    ("cust_id,trans_id,num_items,description,total", "bad_cust_id", None),
    ("1,2\r,3,ab,4", None, (1, 2, 3, "ab", 4)),
    ("1,2,99999999999,ab,4", "bad_num_items", None),
    ("1,x,3,ab,4", "bad_trans_id", None),
    ("1,2,3,ab,4,,,", None, (1, 2, 3, "ab", 4)),
    ("1,2,3,ab, ", "bad_total", None),
    ("9223372036854775808,2,3,ab,4", "bad_cust_id", None),
    ("-9223372036854775808,2,3,ab,4", None, (-9223372036854775808, 2, 3, "ab", 4)),
]


def test_strict_purchase_line_rules(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _, _) in enumerate(LINE_CASES)], "line_no long, line string")
    parsed = {r["line_no"]: r for r in L.parse_lines(df, P.PURCHASE_LINE).collect()}
    for i, (line, reason, fields) in enumerate(LINE_CASES):
        r = parsed[i]
        assert r["reason"] == reason, (line, r["reason"])
        if fields:
            assert (r["cust_id"], r["trans_id"], r["num_items"], r["description"], r["total"]) == fields


def test_strict_shopper_salary(spark):
    rows = [
        ("1,Ada,30,female,1,100.0", None, 100.0),
        ("1,Ada,30,female,1,1,234.56", None, 1.0),
        ("1,Ada,30,female,1,1e3", None, 1000.0),
        ("1,Ada,30,female,1,.5", None, 0.5),
        ("1,Ada,30,female,1,abc", "bad_salary", None),
        ("1, Ada ,30, male ,1,-2.5\r", None, -2.5),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "line_no long, line string")
    got = {r["line_no"]: r for r in L.parse_lines(df, P.SHOPPER_LINE).collect()}
    for i, (_, reason, salary) in enumerate(rows):
        assert got[i]["reason"] == reason
        if salary is not None:
            assert got[i]["salary"] == pytest.approx(salary)
    assert got[5]["name"] == " Ada " and got[5]["gender"] == " male "


# Hand-sized golden case: a duplicate purchase, a hot key without a customer (3),
# a cold match (4), an orphan (9) and a customer without purchases (5).
GOLDEN_TX = [
    "1,0,2,alpha,100", "1,1,1,bravo,200", "1,2,5,charlie,300", "1,2,5,charlie,300",
    "2,3,3,delta,400", "2,4,4,echo,500", "2,5,1,foxtrot,600", "3,6,7,golf,700",
    "3,7,2,hotel,800", "4,8,9,india,900", "9,9,6,juliet,1000",
]
GOLDEN_CUST = ["1,Ada,30,female,1,100.0", "2,Bo,45,male,2,1234.56", "4,Cy,70,male,10,9999.5", "5,Di,10,female,3,250.25"]
GOLDEN_OUT = [
    "(1,((0,2,alpha,100),(Ada,30,female,1,100.0)))",
    "(1,((1,1,bravo,200),(Ada,30,female,1,100.0)))",
    "(1,((2,5,charlie,300),(Ada,30,female,1,100.0)))",
    "(1,((2,5,charlie,300),(Ada,30,female,1,100.0)))",
    "(2,((3,3,delta,400),(Bo,45,male,2,1234.56)))",
    "(2,((4,4,echo,500),(Bo,45,male,2,1234.56)))",
    "(2,((5,1,foxtrot,600),(Bo,45,male,2,1234.56)))",
    "(4,((8,9,india,900),(Cy,70,male,10,9999.5)))",
]


def _feed(spark, lines, name):
    return spark.createDataFrame(
        [(name, i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string"
    )


@pytest.mark.parametrize("hot", [None, [1, 2, 3], "auto", [], [77], [1, 1, None]])
def test_golden_feed_join(spark, scratch, hot):
    out, rej = os.path.join(scratch, "out"), os.path.join(scratch, "rej")
    Q.run_feed_join(_feed(spark, GOLDEN_TX, "t"), _feed(spark, GOLDEN_CUST, "c"), out, rej, hot)
    got = [r.value for r in Q.read_lines_back(spark, out).collect()]
    assert sorted(got) == sorted(GOLDEN_OUT)


def test_golden_text_files_round_trip(spark, scratch):
    tx, cu = os.path.join(scratch, "tx.txt"), os.path.join(scratch, "cu.txt")
    open(tx, "w").write("\n".join(GOLDEN_TX) + "\n")
    open(cu, "w").write("\n".join(GOLDEN_CUST) + "\n")
    t, c = L.scan_transactions(spark, tx), L.scan_customers(spark, cu)
    joined = J.skew_join(t, c, "cust_id", [1, 2, 3])
    out = os.path.join(scratch, "joined")
    sinks.write_text(Q.tuple_lines(joined), out)
    assert sorted(r.value for r in Q.read_lines_back(spark, out).collect()) == sorted(GOLDEN_OUT)


def test_rerun_replaces_output_and_refuses_inputs(spark, scratch):
    out, rej = os.path.join(scratch, "out"), os.path.join(scratch, "rej")
    p, s = _feed(spark, GOLDEN_TX, "t"), _feed(spark, GOLDEN_CUST, "c")
    Q.run_feed_join(p, s, out, rej)
    Q.run_feed_join(p, s, out, rej, "auto")
    assert sorted(r.value for r in Q.read_lines_back(spark, out).collect()) == sorted(GOLDEN_OUT)
    tx = os.path.join(scratch, "in")
    os.makedirs(tx)
    open(os.path.join(tx, "t.txt"), "w").write("\n".join(GOLDEN_TX) + "\n")
    lines = L.read_text_lines(spark, tx).select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"), "line")
    with pytest.raises(sinks.UnsafeTarget):
        Q.run_feed_join(lines, s, tx, rej)
    assert os.path.exists(os.path.join(tx, "t.txt"))
    plain_file = os.path.join(scratch, "plain.txt")
    open(plain_file, "w").write("x")
    with pytest.raises(sinks.UnsafeTarget):
        Q.run_feed_join(p, s, plain_file, rej)


def test_load_is_once_per_file(spark, scratch):
    table = os.path.join(scratch, "table")
    first = _feed(spark, GOLDEN_TX[:5], "a").unionByName(_feed(spark, GOLDEN_TX[5:] + ["bad line"], "b"))
    assert loads.load_feed(first, table) is not None
    assert loads.load_feed(first, table) is None
    more = first.unionByName(_feed(spark, ["7,70,1,x,5"], "c"))
    loads.load_feed(more, table)
    rows = loads.loaded_rows(spark, table).collect()
    assert len(rows) == len(GOLDEN_TX) + 1
    q = loads.quarantined(spark, table).collect()
    assert [(r.file_name, r.reason) for r in q] == [("b", "too_few_fields")]


def test_untyped_csv_rules(spark):
    lines = ["1,2,3,4,5,6", '1,"a,b",3', "", " ", "01, 2 ,,x,y", '"q",2,3,4,5']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [tuple(r) for r in L.untyped_csv(df, 5).collect()]
    assert got == [
        ("1", "2", "3", "4", "5"),
        ("1", "a,b", "3", None, None),
        ("01", " 2 ", None, "x", "y"),
        ("q", "2", "3", "4", "5"),
    ]


def _golden_tables(spark, scratch, extra_tx=(), extra_cust=()):
    tx, cu = os.path.join(scratch, "tx.txt"), os.path.join(scratch, "cu.txt")
    open(tx, "w").write("\n".join(GOLDEN_TX + list(extra_tx)) + "\n")
    open(cu, "w").write("\n".join(GOLDEN_CUST + list(extra_cust)) + "\n")
    return L.scan_transactions(spark, tx), L.scan_customers(spark, cu)


@pytest.mark.parametrize(
    "extra_cust,hot,rows",
    [
        (["1,Eve,22,female,4,500.5"], [1, 2, 3], 12),
        (["4,Flo,22,female,4,500.5"], [1, 2, 3], 9),
        ([], [], 8),
        ([], [77], 8),
        ([], [1, 1, None], 8),
    ],
)
def test_golden_join_variants(spark, scratch, extra_cust, hot, rows):
    t, c = _golden_tables(spark, scratch, extra_cust=extra_cust)
    plain = bag(J.shuffle_join(t, c, "cust_id").collect())
    assert sum(plain.values()) == rows
    assert bag(J.skew_join(t, c, "cust_id", hot).collect()) == plain
    assert bag(J.auto_skew_join(t, c, "cust_id", 3).collect()) == plain


def test_golden_null_keys_and_empty_sides(spark, scratch):
    t, c = _golden_tables(spark, scratch)
    null_t = t.unionByName(spark.createDataFrame([(None, 99, 1, "x", 1)], t.schema))
    null_c = c.unionByName(spark.createDataFrame([(None, "Nu", 1, "male", 1, 1.0)], c.schema))
    assert J.skew_join(null_t, null_c, "cust_id", [1, 2, 3]).count() == 8
    assert J.skew_join(t.limit(0), c, "cust_id", [1, 2, 3]).count() == 0
    assert J.skew_join(t, c.limit(0), "cust_id", [1, 2, 3]).count() == 0


def test_golden_counts_and_filters(spark, scratch):
    from hotjoin.operators import keys as K

    t, c = _golden_tables(spark, scratch)
    assert [tuple(r) for r in K.top_keys(t, "cust_id", 3).collect()] == [(1, 4), (2, 3), (3, 2)]
    assert J.filter_hot_keys(c, "cust_id", [1, 2, 3]).count() == 2
    assert J.hot_broadcast_join(t, c, "cust_id", [1, 2, 3]).count() == 7
    cold = sorted(r.cust_id for r in J.filter_cold_rows(t, c, "cust_id", [1, 2, 3]).collect())
    assert cold == [3, 3, 4, 9]


def test_write_join_text_and_untyped_reader(spark, scratch):
    t, c = _golden_tables(spark, scratch)
    out = os.path.join(scratch, "joined")
    sinks.write_join_text(J.skew_join(t, c, "cust_id", [1, 2]), out, "cust_id",
                          ["trans_id", "num_items", "description", "total"],
                          ["name", "age", "gender", "country_code", "salary"])
    assert sorted(r.value for r in Q.read_lines_back(spark, out).collect()) == sorted(GOLDEN_OUT)
    raw = L.read_untyped_csv(spark, os.path.join(scratch, "tx.txt"), names=["cust_ID", "trans_ID", "a", "b", "c"])
    assert raw.columns == ["cust_ID", "trans_ID", "a", "b", "c"]
    assert raw.count() == len(GOLDEN_TX)
    assert set(f.dataType.simpleString() for f in raw.schema.fields) == {"string"}


def test_numbered_lines_across_many_splits(spark, scratch):
    folder = os.path.join(scratch, "landing", "batch")
    os.makedirs(folder)
    texts = {}
    for f in range(3):
        # Made-up export lines, with blank lines and carriage returns inside lines.
        rows = [f"{i},{f},x\r,{i % 7}" if i % 5 == 0 else ("" if i % 11 == 0 else f"{i},{f},desc {i},{i * 3}") for i in range(1, 400)]
        texts[f"batch/f{f}.txt"] = rows
        with open(os.path.join(folder, f"f{f}.txt"), "w", newline="") as fh:
            fh.write("\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = L.read_numbered_lines(spark, os.path.join(scratch, "landing"), root=os.path.join(scratch, "landing"))
        assert df.rdd.getNumPartitions() > 3
        got = sorted((r.file_name, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i + 1, line) for name, rows in texts.items() for i, line in enumerate(rows))
    assert got == want


def test_replace_output_keeps_earlier_result_aside(spark, scratch):
    target = os.path.join(scratch, "target")
    spark.range(3).write.parquet(target)
    sinks.replace_output(spark.range(10, 12), target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [10, 11]
    aside = [d for d in os.listdir(scratch) if d.startswith(".target.replaced-")]
    assert len(aside) == 1
    assert sorted(r.id for r in spark.read.parquet(os.path.join(scratch, aside[0])).collect()) == [0, 1, 2]
    assert not [d for d in os.listdir(scratch) if ".staging-" in d]
