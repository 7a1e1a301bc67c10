"""Command-line jobs over comma-separated text files.

Run with ``spark-submit`` (or ``python -m hotjoin.plans.cli`` for a local
session)::

    plain-join   TRANSACTIONS CUSTOMERS OUTPUT [--partitions N]
    hybrid-join  TRANSACTIONS CUSTOMERS OUTPUT [--hot-keys 1,2,3 | --top K] [--partitions N]
    hot-keys     TRANSACTIONS [--top K]
    generate     OUTPUT --customers C --skew S --hot-keys-count K [--seed N]

The join jobs read headerless comma-separated transactions
(cust_id,trans_id,num_items,description,total) and customers
(cust_id,name,age,gender,country_code,salary) with the strict rules, and
write one ``(key,((...),(...)))`` line per joined pair to OUTPUT, replacing an
earlier result there only after the inputs have been resolved. Rejected lines
go to OUTPUT + ``_rejects``. Every job prints one summary line and exits.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from hotjoin.plans import feed_jobs, table_queries
from hotjoin.plans.key_queries import run_sql
from hotjoin.sources import lines as L


def _parse(argv):
    p = argparse.ArgumentParser(prog="hotjoin")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("plain-join", "hybrid-join"):
        j = sub.add_parser(name)
        j.add_argument("transactions")
        j.add_argument("customers")
        j.add_argument("output")
        j.add_argument("--partitions", type=int, default=None)
        if name == "hybrid-join":
            j.add_argument("--hot-keys", default=None, help="comma-separated hot keys")
            j.add_argument("--top", type=int, default=3, help="busiest keys to treat as hot")
    h = sub.add_parser("hot-keys")
    h.add_argument("transactions")
    h.add_argument("--top", type=int, default=3)
    g = sub.add_parser("generate")
    g.add_argument("output")
    g.add_argument("--customers", type=int, required=True)
    g.add_argument("--skew", type=float, required=True)
    g.add_argument("--hot-keys-count", type=int, required=True)
    g.add_argument("--seed", type=int, default=42)
    return p.parse_args(argv)


def main(argv=None, spark: SparkSession | None = None) -> dict:
    args = _parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"hotjoin-{args.job}").getOrCreate()
    if args.job in ("plain-join", "hybrid-join"):
        tx = L.read_numbered_lines(spark, args.transactions)
        cu = L.read_numbered_lines(spark, args.customers)
        if args.job == "plain-join":
            hot = None
        elif args.hot_keys:
            hot = [int(k) for k in args.hot_keys.split(",") if k.strip()]
        else:
            hot = "auto"
        rejects = args.output.rstrip("/") + "_rejects"
        result = feed_jobs.run_feed_join(tx, cu, args.output, rejects, hot, k=getattr(args, "top", 3), num_partitions=args.partitions)
        summary = {"job": args.job, "output": result.output, "hot_keys": list(result.hot_keys)}
    elif args.job == "hot-keys":
        untyped = L.read_untyped_csv(spark, args.transactions)
        named = untyped.withColumnRenamed("_c0", "cust_ID")
        query = feed_jobs.HOT_KEY_REPORT_QUERY.replace("LIMIT 3", f"LIMIT {int(args.top)}")
        rows = run_sql(spark, query, transactions=named.select("cust_ID")).collect()
        summary = {"job": "hot-keys", "keys": [[r["cust_ID"], r["count"]] for r in rows]}
    else:
        tx_path, cust_path = table_queries.run_generate_dataset(
            spark, args.customers, args.skew, args.hot_keys_count, args.seed, args.output
        )
        summary = {"job": "generate", "transactions": tx_path, "customers": cust_path}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
