"""A stored spend summary per country that is kept right when exports land.

The store holds, for each customer, what they have bought and which country they
are from, and for each country the sums. A load looks up only the customers that
its lines name, and writes how the figures of these customers and their countries
change. So a customer who moves takes their earlier purchases along, nothing is
recounted, and nothing that is stored is changed. Changes count once their load is
committed, and a file is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.functions import parsing as P
from hotjoin.plans.feed_jobs import PARSED_PURCHASE_LINES_SQL, PARSED_SHOPPER_LINES_SQL
from hotjoin.session import work_dir
from hotjoin.sources import loads, sinks, tables

KEY = "cust_id"

REFRESH_SPEND_SUMMARY_SQL = f"""
WITH spend AS (
  SELECT cust_id, total FROM purchases UNION ALL SELECT cust_id, total FROM ({PARSED_PURCHASE_LINES_SQL}) p),
profiles AS (
  SELECT cust_id, country_code, file_name, line_no, NULL AS signup_ts FROM ({PARSED_SHOPPER_LINES_SQL}) l
  UNION ALL SELECT cust_id, country_code, NULL, NULL, signup_ts FROM shoppers),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY file_name DESC NULLS LAST, line_no DESC NULLS LAST,
    signup_ts DESC NULLS LAST, country_code DESC NULLS LAST) AS n FROM profiles WHERE cust_id IS NOT NULL)
SELECT country_code, count(*) AS purchase_rows, CAST(sum(total) AS BIGINT) AS total_sum
FROM spend LEFT JOIN (SELECT * FROM latest WHERE n = 1) l USING (cust_id) GROUP BY country_code
"""

# Rows, summed total and rows with a total; of a customer, a country, or a change of one.
FIGURES = ["purchase_rows", "total", "totals"]
_FIGURE_TYPES = ", ".join(f"{c} long" for c in FIGURES)
# The greatest profile of a customer is the one in force: that of the last export line, else the latest sign-up.
_PROFILE = "profile struct<file_name: string, line_no: long, signup_ts: timestamp, country_code: int>"
CUSTOMER_SCHEMA = f"{KEY} long, {_FIGURE_TYPES}, {_PROFILE}"
COUNTRY_SCHEMA = f"country_code int, {_FIGURE_TYPES}"

_EXPORTS = {"shoppers": P.SHOPPER_LINE, "purchases": P.PURCHASE_LINE}


def _spend(purchases: DataFrame) -> DataFrame:
    """What each customer bought; purchases without a customer are one group."""
    figures = [F.count(F.lit(1)), F.sum("total"), F.count("total")]
    sums = purchases.groupBy(KEY).agg(*[F.coalesce(f, F.lit(0)).alias(c) for f, c in zip(figures, FIGURES, strict=True)])
    return sums.withColumn("profile", F.lit(None).cast(_PROFILE.removeprefix("profile ")))


def _profiles(shoppers: DataFrame) -> DataFrame:
    """Each customer's profile in force, from the shopper table or from export lines."""
    fields = {"file_name": "string", "line_no": "long", "signup_ts": "timestamp", "country_code": "int"}
    known = [(F.col(c) if c in shoppers.columns else F.lit(None)).cast(t).alias(c) for c, t in fields.items()]
    latest = shoppers.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.struct(*known)).alias("profile"))
    return latest.select(KEY, *[F.lit(0).cast("long").alias(c) for c in FIGURES], "profile")


def _summed(rows: DataFrame, by: str) -> DataFrame:
    profile = [F.max("profile").alias("profile")] if "profile" in rows.columns else []
    return rows.groupBy(by).agg(*[F.sum(c).alias(c) for c in FIGURES], *profile)


def start_summary(purchases: DataFrame, shoppers: DataFrame, store: str) -> None:
    """Begin a summary at ``store`` with all purchases and shoppers so far."""
    spark = purchases.sparkSession
    customers = f"{store}/start/customers"
    sinks.replace_output(_summed(_spend(purchases).unionByName(_profiles(shoppers)), KEY), customers)
    rows = spark.read.schema(CUSTOMER_SCHEMA).parquet(customers).select("profile.country_code", *FIGURES)
    sinks.replace_output(_summed(rows, "country_code"), f"{store}/start/countries")


def _stored(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """The rows of the start and of all committed loads."""
    rows = spark.read.schema(schema).parquet(f"{store}/start/{part}")
    for kind in _EXPORTS:
        if not loads.manifest(spark, f"{store}/{kind}").isEmpty():
            changes = spark.read.schema(f"{schema}, load_id string").parquet(f"{store}/{kind}/{part}")
            rows = rows.unionByName(loads.committed(spark, f"{store}/{kind}", changes))
    return rows


def add_exports(lines: DataFrame, kind: str, store: str) -> str | None:
    """Update the summary with the export files of ``lines`` that it doesn't have yet.

    ``kind`` is ``purchases`` or ``shoppers``; files may come in any order. Bad
    lines are put aside by the load. One load runs at a time. Returns its id, or
    None if all files were there.
    """
    spark = lines.sparkSession
    table = f"{store}/{kind}"
    load = loads.stage_load(lines, table, _EXPORTS[kind])
    if load is None:
        return None
    landed = loads.staged_rows(spark, table, load.load_id, _EXPORTS[kind])
    changes = _spend(landed) if kind == "purchases" else _profiles(landed)

    def write(rows: DataFrame, part: str) -> None:
        rows.withColumn("load_id", F.lit(load.load_id)).write.mode("append").partitionBy("load_id").parquet(f"{table}/{part}")

    customers = _stored(spark, store, "customers", CUSTOMER_SCHEMA)
    before = _summed(customers.join(changes.select(KEY), KEY, "left_semi"), KEY)
    after = _summed(before.unionByName(changes), KEY)
    # What the customers had leaves their old countries, and what they have now goes to the new ones.
    gone = before.select(F.col("profile.country_code").alias("country_code"), *[(-F.col(c)).alias(c) for c in FIGURES])
    come = after.select(F.col("profile.country_code").alias("country_code"), *FIGURES)
    write(_summed(gone.unionByName(come), "country_code"), "countries")
    write(changes, "customers")
    loads.commit_load(load, table)
    return load.load_id


def spend_summary(spark: SparkSession, store: str) -> DataFrame:
    """Purchases and their sum for each country that has any; null stands for an unknown country."""
    countries = _summed(_stored(spark, store, "countries", COUNTRY_SCHEMA), "country_code").where("purchase_rows > 0")
    return countries.select("country_code", "purchase_rows", F.when(F.col("totals") > 0, F.col("total")).alias("total_sum"))


def refresh_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Start a summary from the tables, update it from the exports and read it."""
    store = work_dir(spark, "spend-summary")
    start_summary(tables.purchases(spark, folder), tables.shoppers(spark, folder), store)
    add_exports(tables.shopper_feed(spark, folder), "shoppers", store)
    add_exports(tables.purchase_feed(spark, folder), "purchases", store)
    return spend_summary(spark, store)
