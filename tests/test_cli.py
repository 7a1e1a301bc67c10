import os

from hotjoin.plans import cli
from hotjoin.plans import feed_jobs as Q
from tests.test_feed_jobs import GOLDEN_CUST, GOLDEN_OUT, GOLDEN_TX


def _files(scratch):
    tx, cu = os.path.join(scratch, "tx.txt"), os.path.join(scratch, "cu.txt")
    # A made-up bad line among the transactions, to be quarantined.
    open(tx, "w").write("\n".join(GOLDEN_TX + ["1,x,2,bad,3"]) + "\n")
    open(cu, "w").write("\n".join(GOLDEN_CUST) + "\n")
    return tx, cu


def test_cli_joins_write_the_golden_lines(spark, scratch):
    tx, cu = _files(scratch)
    for args in (["plain-join"], ["hybrid-join", "--top", "3"], ["hybrid-join", "--hot-keys", "1,2,3"]):
        out = os.path.join(scratch, args[0] + str(len(args)))
        argv = [args[0], tx, cu, out] + args[1:]
        summary = cli.main(argv, spark)
        assert summary["output"].endswith(os.path.basename(out))
        lines = sorted(r.value for r in Q.read_lines_back(spark, out).collect())
        assert lines == sorted(GOLDEN_OUT)
        rejects = spark.read.parquet(out + "_rejects").collect()
        assert [(r.line_no, r.reason) for r in rejects] == [(12, "bad_trans_id")]


def test_cli_hot_keys_and_generate(spark, scratch):
    tx, _ = _files(scratch)
    summary = cli.main(["hot-keys", tx, "--top", "2"], spark)
    assert summary["keys"] == [["1", 5], ["2", 3]]
    gen = cli.main(["generate", os.path.join(scratch, "gen"), "--customers", "50", "--skew", "0.5", "--hot-keys-count", "2"], spark)
    assert len(open_lines(gen["customers"])) == 50
    assert len(open_lines(gen["transactions"])) == int(50 * 2.643)


def open_lines(folder):
    folder = folder.removeprefix("file:")
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            out += open(os.path.join(folder, f)).read().splitlines()
    return out
