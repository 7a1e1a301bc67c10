"""Jobs that tell how customers buy: sessions, sales near returns, buyers per period, monthly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotjoin.operators import layout, timeline
from hotjoin.operators import sampling as S
from hotjoin.plans.join_queries import INNER_JOIN_SQL
from hotjoin.plans.key_queries import utc_date
from hotjoin.plans.record_jobs import FIRST_ARRIVALS_SQL, written
from hotjoin.session import work_dir, work_table
from hotjoin.sources import sinks, tables

KEY = "cust_id"


CUSTOMER_SESSIONS_SQL = f"""
WITH t AS (
  SELECT cust_id, trans_ts, total, lag(trans_ts) OVER (PARTITION BY cust_id ORDER BY trans_ts) AS before
  FROM ({FIRST_ARRIVALS_SQL}) f WHERE cust_id IS NOT NULL),
n AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR trans_ts - before > INTERVAL 24 HOUR)
    OVER (PARTITION BY cust_id ORDER BY trans_ts) AS session_no
  FROM t)
SELECT cust_id, session_no, min(trans_ts) AS started_at, max(trans_ts) AS ended_at,
       count(*) AS transactions, CAST(sum(total) AS BIGINT) AS total_sum
FROM n GROUP BY cust_id, session_no
"""


def purchase_sessions(purchases: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Each customer's sessions: transactions that follow each other within the gap.

    Repeated deliveries count once and purchases without a customer are left out.
    """
    entries = S.first_arrivals(purchases.select(KEY, "trans_id", "trans_ts", "total", "loaded_ts"))
    found = timeline.sessions(entries, KEY, "trans_ts", gap_hours * 3600, "total")
    return found.withColumnsRenamed({"rows": "transactions", "value_sum": "total_sum"})


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sessions of all customers and read them back."""
    return written(purchase_sessions(tables.purchases(spark, folder)), work_dir(spark, "sessions"))


PURCHASES_NEAR_RETURNS_SQL = f"""
WITH t AS ({FIRST_ARRIVALS_SQL})
SELECT r.trans_id AS return_id, s.trans_id AS sale_id, r.cust_id AS return_cust_id, s.cust_id AS sale_cust_id,
       r.trans_ts AS return_ts, s.trans_ts AS sale_ts, r.total AS return_total, s.total AS sale_total
FROM t r JOIN t s ON s.trans_ts BETWEEN r.trans_ts - INTERVAL 60 SECOND AND r.trans_ts + INTERVAL 60 SECOND
WHERE r.total < 0 AND s.total > 0
"""


def sales_near_returns(purchases: DataFrame, seconds: int = 60) -> DataFrame:
    """Every pair of a return and a sale that lie within ``seconds``, on whatever accounts.

    A return has a total below zero, a sale one above. Repeated deliveries count once.
    """
    fields = {"trans_id": "id", KEY: KEY, "trans_ts": "ts", "total": "total"}
    entries = S.first_arrivals(purchases.select(*fields, "loaded_ts"))
    side = lambda name: [F.col(c).alias(f"{name}_{short}") for c, short in fields.items()]
    returns = entries.where("total < 0").select(side("return"))
    sales = entries.where("total > 0").select(side("sale"))
    pairs = timeline.join_near(returns, sales, "return_ts", "sale_ts", seconds)
    return pairs.select([f"{name}_{short}" for short in fields.values() for name in ("return", "sale")])


def purchases_near_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Sales made within a minute of a return, to be looked at for refund fraud."""
    return sales_near_returns(tables.purchases(spark, folder))


CLUSTERED_PURCHASES_SQL = "SELECT * FROM purchases"


def clustered_purchases(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Store purchases so that a filter on the customer, or on the time, opens few of the files."""
    purchases = tables.purchases(spark, folder)
    table = work_table(spark, "purchases")
    sinks.write_cells(layout.grid(purchases, KEY, "trans_ts", files, "cell"), table, "cell", [KEY, "trans_ts"])
    return spark.table(table).select(purchases.columns)


#: Size of the daily sketches: 2^14 cells, a standard error of about 0.8%.
SKETCH_LOG_CELLS = 14

SUMMARY_SCHEMA = "day date, buyers binary"


def add_buyers(purchases: DataFrame, store: str) -> None:
    """Add purchases to the summaries of each day's buyers that are kept at ``store``.

    Only the UTC days that ``purchases`` falls on get a new summary; nothing
    stored is read or changed. A summary is a sketch of a set, so adding the same
    rows again, after a failure say, changes no figure.
    """
    bought = purchases.where(F.col("trans_ts").isNotNull()).groupBy(utc_date("trans_ts").alias("day"))
    summaries = bought.agg(F.hll_sketch_agg(KEY, SKETCH_LOG_CELLS).alias("buyers"))
    summaries.write.mode("append").parquet(store)


def buyers_by_period(spark: SparkSession, store: str, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated numbers of different buyers in the periods that end with each stored day.

    Each summary visits the days whose periods it belongs to, so the work depends
    on the number of days, not of purchases.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(store)
    daily = stored.groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago")
    visits = daily.select("day", "buyers", ago).withColumn("day", F.date_add("day", F.col("ago")))
    figures = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("buyers")))).alias(f"buyers_{n}d") for n in periods
    ]
    return visits.groupBy("day").agg(F.min("ago").alias("ago"), *figures).where("ago = 0").drop("ago")


def distinct_buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different buyers in the day, week and 30 days up to each date, from stored daily summaries."""
    store = work_dir(spark, "daily-buyers")
    add_buyers(tables.purchases(spark, folder), store)
    return buyers_by_period(spark, store)


SPEND_ROLLUP_SQL = f"""
WITH j AS (
  SELECT CAST(date_trunc('month', timezone('UTC', trans_ts)) AS DATE) AS month, country_code, cust_id, total
  FROM ({INNER_JOIN_SQL}) x)
SELECT CASE grouping(month, country_code) WHEN 0 THEN 'month_country' WHEN 1 THEN 'month' WHEN 2 THEN 'country' ELSE 'all' END AS level,
       month, country_code, count(*) AS joined_rows, count(DISTINCT cust_id) AS buyers, CAST(sum(total) AS BIGINT) AS total_sum
FROM j GROUP BY GROUPING SETS ((month, country_code), (month), (country_code), ()) HAVING count(*) > 0
"""


def monthly_spend(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Joined rows, buyers and spend by month and shopper country, with subtotals and a total.

    Both sides are summed up per customer before they are joined, so a hot key
    costs one row per month and country. A customer is marked in the first row of
    each group they belong to. So buyers are sums too, and one pass over the
    summaries gives all levels.
    """
    spend = purchases.where(F.col(KEY).isNotNull()).groupBy(KEY, F.trunc(utc_date("trans_ts"), "month").alias("month"))
    spend = spend.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    profiles = shoppers.groupBy(KEY, "country_code").agg(F.count(F.lit(1)).alias("copies"))
    joined = spend.join(profiles, KEY)

    def first(*group: str):
        order = [c for c in ("month", "country_code") if c not in group]
        return F.when(F.row_number().over(Window.partitionBy(KEY, *group).orderBy(*order)) == 1, 1).otherwise(0)

    marked = joined.select(
        "month",
        "country_code",
        (F.col("n") * F.col("copies")).alias("rows"),
        (F.col("total") * F.col("copies")).alias("total"),
        first("month").alias("in_month"),
        first("country_code").alias("in_country"),
        first().alias("in_all"),
    )
    level = F.grouping_id("month", "country_code")
    buyers = F.when(level == 0, F.count(F.lit(1))).when(level == 1, F.sum("in_month")).when(level == 2, F.sum("in_country")).otherwise(F.sum("in_all"))
    sets = [["month", "country_code"], ["month"], ["country_code"], []]
    return marked.groupingSets(sets, "month", "country_code").agg(
        F.when(level == 0, "month_country").when(level == 1, "month").when(level == 2, "country").otherwise("all").alias("level"),
        F.sum("rows").alias("joined_rows"),
        buyers.alias("buyers"),
        F.sum("total").alias("total_sum"),
    ).where("joined_rows > 0").select("level", "month", "country_code", "joined_rows", "buyers", "total_sum")


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly sales report on purchases joined to shoppers."""
    return monthly_spend(tables.purchases(spark, folder), tables.shoppers(spark, folder))
