"""Named key-statistics queries over a folder of the purchases/shoppers tables.

They answer the questions asked before choosing a join strategy: which keys
are hot, how skewed the key is, whether the hint list is current and how
each key would multiply in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotjoin.operators import balance as B
from hotjoin.operators import keys as K
from hotjoin.operators import ranking
from hotjoin.sources import tables

KEY = "cust_id"

KEY_COUNTS_SQL = "SELECT cust_id, count(cust_id) AS count FROM purchases GROUP BY cust_id"


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows per customer key; the null key forms a group counting 0."""
    return K.key_counts(tables.purchases(spark, folder), KEY)


TOP_KEYS_SQL = """
SELECT cust_id, count(cust_id) AS count FROM purchases GROUP BY cust_id
ORDER BY count DESC, cust_id ASC NULLS LAST LIMIT 3
"""


def top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three customer keys with most purchase rows."""
    return K.top_keys(tables.purchases(spark, folder), KEY, k=3)


SQL_OVER_VIEWS_SQL = TOP_KEYS_SQL

# The hot-key question asked of the named view, in Spark SQL.
TOP_THREE_SQL = """
SELECT cust_id, COUNT(cust_id) AS count
FROM transactions
GROUP BY cust_id
ORDER BY count DESC, cust_id ASC NULLS LAST
LIMIT 3
"""


def run_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as the view ``transactions``, asked for its top three keys in SQL."""
    return run_sql(spark, TOP_THREE_SQL, transactions=tables.purchases(spark, folder))


SPEND_BY_CUSTOMER_SQL = """
SELECT p.cust_id, count(*) AS rows, sum(total) AS total_sum,
       bool_or(s.cust_id IS NOT NULL) AS has_shopper
FROM purchases p
LEFT JOIN (SELECT DISTINCT cust_id FROM shoppers) s ON s.cust_id = p.cust_id
WHERE p.cust_id IS NOT NULL
GROUP BY p.cust_id
"""


def spend_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount per purchase key, with whether a shopper row exists.

    Purchases are aggregated first; only the per-key summary meets the
    distinct shopper keys, so shopper repeats never multiply the figures.
    """
    p = tables.purchases(spark, folder)
    s = tables.shoppers(spark, folder)
    per_key = (
        p.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").alias("total_sum"))
    )
    shopper_keys = s.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("has_shopper", F.lit(True))
    return per_key.join(shopper_keys, KEY, "left").select(
        KEY, "rows", "total_sum", F.coalesce("has_shopper", F.lit(False)).alias("has_shopper")
    )


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sum DESC, cust_id) AS INTEGER) AS rank,
       cust_id, total_sum
FROM (SELECT cust_id, sum(total) AS total_sum FROM purchases
      WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(total) > 0) t
ORDER BY rank LIMIT 10
"""


def top_customers_by_spend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the largest summed purchase amount, ranked.

    The top-n runs as TakeOrderedAndProject; the ranking window then sees at
    most ``n`` rows.
    """
    p = tables.purchases(spark, folder)
    sums = (
        p.where(F.col(KEY).isNotNull() & F.col("total").isNotNull())
        .groupBy(KEY)
        .agg(F.sum("total").alias("total_sum"))
    )
    order = [F.col("total_sum").desc(), F.col(KEY).asc()]
    top = sums.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), KEY, "total_sum"
    )


TOP_KEYS_PER_DAY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, cust_id, count FROM (
  SELECT day, cust_id, count,
         row_number() OVER (PARTITION BY day ORDER BY count DESC, cust_id) AS rank
  FROM (SELECT CAST(timezone('UTC', trans_ts) AS DATE) AS day, cust_id, count(*) AS count
        FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 3
"""


def utc_date(ts: str):
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def top_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest keys of each UTC day of trans_ts."""
    p = tables.purchases(spark, folder)
    return K.top_keys_per_group(p, utc_date("trans_ts"), KEY, k=3, group_name="day")


DISTINCT_KEY_COUNT_SQL = """
SELECT (SELECT count(DISTINCT cust_id) FROM purchases) AS purchase_keys,
       (SELECT count(DISTINCT cust_id) FROM shoppers) AS shopper_keys,
       (SELECT count(*) FROM (SELECT DISTINCT cust_id FROM purchases WHERE cust_id IS NOT NULL
                              INTERSECT SELECT DISTINCT cust_id FROM shoppers)) AS shared_keys
"""


def distinct_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null keys in purchases, in shoppers and in both.

    One shuffle: the (key, side) pairs of both tables are de-duplicated per
    key with a partial aggregate, then counted.
    """
    p = tables.purchases(spark, folder).where(F.col(KEY).isNotNull())
    s = tables.shoppers(spark, folder).where(F.col(KEY).isNotNull())
    sides = p.select(KEY, F.lit(1).alias("in_p"), F.lit(0).alias("in_s")).unionByName(
        s.select(KEY, F.lit(0).alias("in_p"), F.lit(1).alias("in_s"))
    )
    per_key = sides.groupBy(KEY).agg(F.max("in_p").alias("in_p"), F.max("in_s").alias("in_s"))
    return per_key.agg(
        F.sum("in_p").cast("long").alias("purchase_keys"),
        F.sum("in_s").cast("long").alias("shopper_keys"),
        F.sum(F.col("in_p") * F.col("in_s")).cast("long").alias("shared_keys"),
    ).select(
        F.coalesce("purchase_keys", F.lit(0)).cast("long").alias("purchase_keys"),
        F.coalesce("shopper_keys", F.lit(0)).cast("long").alias("shopper_keys"),
        F.coalesce("shared_keys", F.lit(0)).cast("long").alias("shared_keys"),
    )


KEY_COUNT_HISTOGRAM_SQL = """
SELECT CAST(floor(log2(count)) AS INTEGER) AS bucket, count(*) AS keys, sum(count) AS rows
FROM (SELECT cust_id, count(*) AS count FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1) c
GROUP BY 1
"""


def key_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and rows per power-of-two bucket of rows per key."""
    return K.count_histogram(tables.purchases(spark, folder), KEY)


CLEAN_HOT_KEY_LIST_SQL = """
SELECT table_name, key_value, count(*) AS hints, max(noted_at) AS last_noted_at
FROM skew_hints WHERE key_value IS NOT NULL GROUP BY 1, 2
"""


def clean_hot_key_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hinted (table, key), with how often and when it was last noted."""
    return K.hint_table(tables.skew_hints(spark, folder))


STALE_HINT_CHECK_SQL = """
WITH c AS (SELECT cust_id, count(*) AS rows FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1),
r AS (SELECT cust_id, rows, row_number() OVER (ORDER BY rows DESC, cust_id) AS rank FROM c),
n AS (SELECT count(*) AS n FROM purchases),
h AS (SELECT DISTINCT key_value AS cust_id FROM skew_hints
      WHERE table_name = 'purchases' AND key_value IS NOT NULL),
t AS (SELECT cust_id FROM r WHERE rank <= 3),
k AS (SELECT cust_id FROM h UNION SELECT cust_id FROM t)
SELECT k.cust_id, coalesce(r.rows, 0) AS rows, r.rank,
       coalesce(r.rows, 0) / (SELECT n FROM n) AS share,
       CASE WHEN k.cust_id IN (SELECT cust_id FROM h) AND k.cust_id IN (SELECT cust_id FROM t)
              THEN 'confirmed'
            WHEN k.cust_id IN (SELECT cust_id FROM h) THEN 'stale'
            ELSE 'missing' END AS status
FROM k LEFT JOIN r USING (cust_id)
"""


def hint_check(df: DataFrame, hinted: list | DataFrame, key: str = KEY, top: int = 3) -> DataFrame:
    """Compare a hint list with the ``top`` busiest keys of ``df``.

    One row per key that is hinted or busiest, with its rows, its rank among all
    keys, its share of all rows and whether the hint is confirmed, stale or
    missing. The ranks come from one sort of the counts per key.
    """
    hinted = K.clean_key_list(hinted)
    if isinstance(hinted, DataFrame):
        hints = hinted.toDF(key)
    else:
        hints = df.sparkSession.createDataFrame([(h,) for h in hinted], f"{key} bigint")
    order = [F.col("rows").desc(), F.col(key).asc()]
    ranked = ranking.rank_rows(K.row_counts(df, key, "rows"), order, "rank", {})
    is_hinted, is_top = F.col("hinted").isNotNull(), F.coalesce(F.col("rank") <= top, F.lit(False))
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    total = df.count()
    return ranked.join(hints.withColumn("hinted", F.lit(True)), key, "full").where(is_hinted | is_top).select(
        key,
        rows.alias("rows"),
        F.col("rank").cast("long").alias("rank"),
        (rows / F.lit(total or None)).cast("double").alias("share"),
        F.when(is_hinted & is_top, "confirmed").when(is_hinted, "stale").otherwise("missing").alias("status"),
    )


def stale_hint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hinted purchase keys against the three busiest: confirmed, stale or missing."""
    p = tables.purchases(spark, folder)
    hinted = K.hinted_keys(tables.skew_hints(spark, folder), "purchases")
    return hint_check(p, hinted)


HOT_KEY_THRESHOLD_SQL = """
SELECT cust_id, count(*) AS rows, count(*) / (SELECT count(*) FROM purchases) AS share
FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id
HAVING count(*) / (SELECT count(*) FROM purchases) >= 0.01
"""


def hot_key_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Every key holding at least 1% of all purchase rows."""
    return K.hot_keys_by_share(tables.purchases(spark, folder), KEY, theta=0.01)


MEDIAN_RULE_HOT_KEYS_SQL = """
WITH c AS (SELECT cust_id, count(*) AS count FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1),
m AS (SELECT median(count) AS median_count FROM c)
SELECT cust_id, count, CAST(median_count AS DOUBLE) AS median_count
FROM c, m WHERE count > 5 * median_count
"""


def median_rule_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with more than five times the median key's rows."""
    return K.median_rule_hot_keys(tables.purchases(spark, folder), KEY, factor=5.0)


KEY_SKEW_PROFILE_SQL = """
WITH c AS (SELECT cust_id, count(*) AS rows FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM purchases) AS total_rows,
       (SELECT count(*) FROM purchases WHERE cust_id IS NULL) AS null_key_rows,
       count(*) AS distinct_keys,
       max(rows) AS max_key_rows,
       arg_min(cust_id, (-rows, cust_id)) AS top_key,
       max(rows) / (SELECT count(*) FROM purchases) AS top_share,
       sum(rows) / count(*) AS mean_key_rows,
       CAST(median(rows) AS DOUBLE) AS median_key_rows
FROM c
"""


def key_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of how skewed the purchase key is."""
    return K.skew_profile(tables.purchases(spark, folder), KEY)


SALT_PLAN_SQL = """
WITH c AS (SELECT cust_id, count(*) AS count FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(ceil((SELECT count(*) FROM purchases) / 200) AS BIGINT) AS target)
SELECT cust_id, count, target, CAST(ceil(count / target) AS INTEGER) AS splits
FROM c, t WHERE count > target
"""


def salt_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Splits per oversized key so that no piece holds more than 1/200 of the rows."""
    return K.salt_plan(tables.purchases(spark, folder), KEY, pieces=200)


ITERATIVE_HOT_KEY_PEEL_SQL = """
WITH RECURSIVE c AS (
  SELECT cust_id, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, cust_id) AS pos
  FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id),
peel(round, cust_id, rows, share, remaining) AS (
  SELECT 1, cust_id, rows, rows / (SELECT count(*) FROM purchases),
         (SELECT count(*) FROM purchases) - rows
  FROM c WHERE pos = 1 AND rows / (SELECT count(*) FROM purchases) >= 0.05
  UNION ALL
  SELECT p.round + 1, c.cust_id, c.rows, c.rows / p.remaining, p.remaining - c.rows
  FROM peel p JOIN c ON c.pos = p.round + 1
  WHERE p.remaining > 0 AND c.rows / p.remaining >= 0.05)
SELECT CAST(round AS INTEGER) AS round, cust_id, rows, CAST(share AS DOUBLE) AS share FROM peel
"""


def iterative_hot_key_peel(spark: SparkSession, folder: str) -> DataFrame:
    """Hot keys taken one by one while each holds 5% of the rows still left."""
    p = tables.purchases(spark, folder)
    peeled = K.peel_hot_keys(p, KEY, threshold=0.05)
    return spark.createDataFrame(peeled, f"round int, {KEY} bigint, rows bigint, share double")


DUPLICATE_SHOPPER_KEYS_SQL = """
SELECT cust_id, sum(n) AS rows, count(*) AS versions
FROM (SELECT cust_id, name, age, gender, country_code, salary, signup_ts, count(*) AS n
      FROM shoppers WHERE cust_id IS NOT NULL GROUP BY ALL) v
GROUP BY cust_id HAVING sum(n) >= 2
"""


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys with two or more rows: how many rows and how many distinct versions.

    Two grouped aggregates: whole rows first (grouping treats nulls as equal),
    then keys. Both are partially aggregated before their shuffles.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def duplicate_shopper_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper keys that occur more than once."""
    return duplicate_keys(tables.shoppers(spark, folder), KEY)


# The greedy rule stated key by key as a recursive query: each step gives the
# next key (count descending, key ascending) to the first bucket with the
# smallest total.
BALANCED_KEY_ASSIGNMENT_SQL = """
WITH RECURSIVE c AS (
  SELECT cust_id, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, cust_id) AS pos
  FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id),
g(pos, cust_id, cnt, bucket, totals) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::INTEGER, list_transform(range(16), lambda i: 0::BIGINT)
  UNION ALL
  SELECT c.pos, c.cust_id, c.cnt, b.bucket,
         list_transform(range(16), lambda i: g.totals[i + 1] + CASE WHEN i = b.bucket THEN c.cnt ELSE 0 END)
  FROM g JOIN c ON c.pos = g.pos + 1,
       LATERAL (SELECT CAST(list_position(g.totals, list_min(g.totals)) - 1 AS INTEGER) AS bucket) b)
SELECT cust_id, cnt AS count, bucket FROM g WHERE pos > 0
"""


def balanced_key_assignment(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Purchase keys spread over 16 buckets by the greedy largest-first rule."""
    return B.greedy_buckets(tables.purchases(spark, folder), KEY, b=buckets)
