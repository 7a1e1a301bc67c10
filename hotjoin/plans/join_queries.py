"""Named join queries over a folder of the purchases/shoppers tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotjoin.operators import compare
from hotjoin.operators import joins as J
from hotjoin.operators import keys as K
from hotjoin.sources import sinks, tables

KEY = "cust_id"

# Hot list of a query: the distinct, non-null keys hinted for purchases.
HOT_LIST_SQL = (
    "SELECT DISTINCT key_value FROM skew_hints "
    "WHERE table_name = 'purchases' AND key_value IS NOT NULL"
)

INNER_JOIN_SQL = "SELECT * FROM purchases JOIN shoppers USING (cust_id)"


def _inputs(spark: SparkSession, folder: str):
    return tables.purchases(spark, folder), tables.shoppers(spark, folder)


def purchase_hot_keys(spark: SparkSession, folder: str) -> list | DataFrame:
    return K.hinted_keys(tables.skew_hints(spark, folder), "purchases")


SHUFFLE_JOIN_SQL = INNER_JOIN_SQL


def shuffle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Plain inner join of purchases to shoppers, both shuffled on cust_id."""
    p, s = _inputs(spark, folder)
    return J.shuffle_join(p, s, KEY)


HOT_BROADCAST_JOIN_SQL = f"{INNER_JOIN_SQL} WHERE cust_id IN ({HOT_LIST_SQL})"


def hot_broadcast_join(spark: SparkSession, folder: str) -> DataFrame:
    """The hinted hot keys' purchases joined map-side to all their shopper rows."""
    p, s = _inputs(spark, folder)
    return J.hot_broadcast_join(p, s, KEY, purchase_hot_keys(spark, folder))


SKEW_JOIN_SQL = INNER_JOIN_SQL


def skew_join(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid join on the hinted hot keys; the rows equal the plain join."""
    p, s = _inputs(spark, folder)
    return J.skew_join(p, s, KEY, purchase_hot_keys(spark, folder))


AUTO_SKEW_JOIN_SQL = INNER_JOIN_SQL


def auto_skew_join(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid join on the three busiest purchase keys found in the data."""
    p, s = _inputs(spark, folder)
    return J.auto_skew_join(p, s, KEY, k=3)


FILTER_HOT_KEYS_SQL = f"SELECT * FROM shoppers WHERE cust_id IN ({HOT_LIST_SQL})"


def filter_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper rows whose key is hinted as hot for purchases."""
    return J.filter_hot_keys(tables.shoppers(spark, folder), KEY, purchase_hot_keys(spark, folder))


FILTER_COLD_ROWS_SQL = f"""
SELECT * FROM purchases p
WHERE NOT EXISTS (
  SELECT 1 FROM shoppers s
  WHERE s.cust_id = p.cust_id AND s.cust_id IN ({HOT_LIST_SQL}))
"""


def filter_cold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that the shuffled branch of the hybrid join still has to join."""
    p, s = _inputs(spark, folder)
    return J.filter_cold_rows(p, s, KEY, purchase_hot_keys(spark, folder))


UNION_ALL_SQL = """
SELECT * FROM purchases WHERE cust_id IN (1, 2)
UNION ALL
SELECT * FROM purchases WHERE cust_id IN (2, 3)
"""


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of keys 1 and 2 followed by those of keys 2 and 3, repeats kept."""
    p = tables.purchases(spark, folder)
    return J.union_all(p.where(F.col(KEY).isin(1, 2)), p.where(F.col(KEY).isin(2, 3)))


SPEND_BY_COUNTRY_SQL = f"""
SELECT country_code, count(*) AS joined_rows,
       sum(num_items) AS items_sum, sum(total) AS total_sum
FROM ({INNER_JOIN_SQL}) j
GROUP BY country_code
"""


def per_key_spend(purchases: DataFrame) -> DataFrame:
    """Per non-null key: rows, summed items and summed totals (null when all null)."""
    return (
        purchases.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("num_items").alias("items_sum"),
            F.sum("total").alias("total_sum"),
        )
    )


def spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows, items and amounts per shopper country.

    Purchases are first reduced to one row per key (partially aggregated in
    each map task, so a hot key costs one row per task), and only that summary
    is joined to the shoppers. Summing the per-key figures once per matching
    shopper row equals summing over the joined rows, without building them.
    """
    p, s = _inputs(spark, folder)
    per_key = per_key_spend(p)
    joined = per_key.join(s.select(KEY, "country_code"), KEY, "inner")
    return joined.groupBy("country_code").agg(
        F.sum("rows").alias("joined_rows"),
        F.sum("items_sum").alias("items_sum"),
        F.sum("total_sum").alias("total_sum"),
    )


APPROX_SPEND_QUANTILES_SQL = f"""
WITH j AS (SELECT country_code, total FROM ({INNER_JOIN_SQL}) x WHERE total IS NOT NULL),
w AS (SELECT country_code, total, count(*) AS weight FROM j GROUP BY 1, 2),
c AS (SELECT country_code, total,
             sum(weight) OVER (PARTITION BY country_code ORDER BY total
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(weight) OVER (PARTITION BY country_code) AS n
      FROM w)
SELECT country_code,
       CAST(min(total) FILTER (WHERE cum >= 0.5 * n) AS INTEGER) AS q50,
       CAST(min(total) FILTER (WHERE cum >= 0.9 * n) AS INTEGER) AS q90,
       CAST(min(total) FILTER (WHERE cum >= 0.99 * n) AS INTEGER) AS q99
FROM c GROUP BY country_code
"""


def spend_quantiles(purchases: DataFrame, shoppers: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of joined purchase totals per shopper country.

    The joined rows are never built. Purchases become (key, total, weight)
    triples with a partial aggregate, the triples are joined to the shoppers'
    countries, and the weights are summed per (country, total). Each country
    then holds a compact value histogram, and a running sum over it gives
    each quantile as the smallest stored total whose cumulative weight
    reaches q * n: the exact lower quantile, well inside a 1% rank error.
    """
    weights = (
        purchases.where(F.col(KEY).isNotNull() & F.col("total").isNotNull())
        .groupBy(KEY, "total")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    joined = weights.join(shoppers.select(KEY, "country_code"), KEY, "inner")
    hist = joined.groupBy("country_code", "total").agg(F.sum("weight").alias("weight"))
    ordered = Window.partitionBy("country_code").orderBy("total").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("country_code")
    cum = hist.withColumn("cum", F.sum("weight").over(ordered)).withColumn(
        "n", F.sum("weight").over(whole)
    )
    aggs = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("total"))).cast("int").alias(
            f"q{round(q * 100)}"
        )
        for q in qs
    ]
    return cum.groupBy("country_code").agg(*aggs)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of joined totals per shopper country."""
    p, s = _inputs(spark, folder)
    return spend_quantiles(p, s)


HOT_COLD_SPLIT_COUNTS_SQL = f"""
WITH h AS ({HOT_LIST_SQL}),
pc AS (SELECT CASE WHEN cust_id IN (SELECT key_value FROM h) THEN 'hot' ELSE 'cold' END AS branch,
              count(*) AS n FROM purchases GROUP BY 1),
sc AS (SELECT CASE WHEN cust_id IN (SELECT key_value FROM h) THEN 'hot' ELSE 'cold' END AS branch,
              count(*) AS n FROM shoppers GROUP BY 1),
jc AS (SELECT CASE WHEN cust_id IN (SELECT key_value FROM h) THEN 'hot' ELSE 'cold' END AS branch,
              count(*) AS n FROM ({INNER_JOIN_SQL}) j GROUP BY 1),
b AS (SELECT * FROM (VALUES ('hot'), ('cold')) t(branch))
SELECT b.branch,
       coalesce(pc.n, 0) AS purchase_rows,
       coalesce(sc.n, 0) AS shopper_rows,
       coalesce(jc.n, 0) AS joined_rows
FROM b LEFT JOIN pc USING (branch) LEFT JOIN sc USING (branch) LEFT JOIN jc USING (branch)
"""


def split_counts(left: DataFrame, right: DataFrame, key: str, hot_keys) -> DataFrame:
    """Input and output rows of the hot and the cold branch of ``skew_join``.

    Joined rows are counted without joining rows: both sides are reduced to
    counts per key and the products of matching counts are summed.
    """
    hot = K.clean_key_list(hot_keys)
    spark = left.sparkSession
    lc = K.with_branch(left.groupBy(key).agg(F.count(F.lit(1)).alias("l")), key, hot)
    rc = K.with_branch(right.groupBy(key).agg(F.count(F.lit(1)).alias("r")), key, hot)
    pairs = lc.join(rc.drop("branch"), key, "inner").select("branch", (F.col("l") * F.col("r")).alias("j"))
    zero = F.lit(0).cast("long")
    parts = [
        lc.select("branch", F.col("l").alias("p"), zero.alias("s"), zero.alias("j")),
        rc.select("branch", zero.alias("p"), F.col("r").alias("s"), zero.alias("j")),
        pairs.select("branch", zero.alias("p"), zero.alias("s"), "j"),
        spark.range(1).select(
            F.explode(F.array(F.lit("hot"), F.lit("cold"))).alias("branch"),
            zero.alias("p"),
            zero.alias("s"),
            zero.alias("j"),
        ),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("branch").agg(
        F.sum("p").alias("purchase_rows"),
        F.sum("s").alias("shopper_rows"),
        F.sum("j").alias("joined_rows"),
    )


def hot_cold_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the two branches of the hybrid join for the hinted hot list."""
    p, s = _inputs(spark, folder)
    return split_counts(p, s, KEY, purchase_hot_keys(spark, folder))


JOIN_FANOUT_BY_KEY_SQL = """
WITH l AS (SELECT cust_id, count(*) AS n FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1),
r AS (SELECT cust_id, count(*) AS n FROM shoppers WHERE cust_id IS NOT NULL GROUP BY 1)
SELECT coalesce(l.cust_id, r.cust_id) AS cust_id,
       coalesce(l.n, 0) AS purchase_rows, coalesce(r.n, 0) AS shopper_rows,
       coalesce(l.n, 0) * coalesce(r.n, 0) AS pairs
FROM l FULL OUTER JOIN r ON l.cust_id = r.cust_id
"""


def join_fanout(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Per non-null key: rows on each side and the rows the inner join yields."""
    lc = K.row_counts(left, key, "purchase_rows")
    rc = K.row_counts(right, key, "shopper_rows")
    return (
        lc.join(rc, key, "full_outer")
        .select(
            key,
            F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
            F.coalesce("shopper_rows", F.lit(0)).cast("long").alias("shopper_rows"),
        )
        .withColumn("pairs", F.col("purchase_rows") * F.col("shopper_rows"))
    )


def join_fanout_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """For every key, how many rows the purchase-shopper join produces."""
    p, s = _inputs(spark, folder)
    return join_fanout(p, s)


ORPHAN_PURCHASES_SQL = """
SELECT * FROM purchases p
WHERE p.cust_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = p.cust_id)
"""


def orphans(left: DataFrame, right: DataFrame, key: str = KEY, k: int = 3) -> DataFrame:
    """Left rows the inner join drops: a null key or no right row with the key.

    The ``k`` busiest left keys are settled by a literal filter without any
    shuffle; the other rows meet the right side's distinct keys in a
    shuffled anti-join, so no hot key lands in a single task.
    """
    return J.skew_anti_join(left, right, key, K.hot_key_candidates(left, key, k))


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without a shopper: null key or unknown key."""
    p, s = _inputs(spark, folder)
    return orphans(p, s)


SALTED_SKEW_JOIN_SQL = INNER_JOIN_SQL


def salted_skew_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join with every key over 1/200 of the purchases split into salted pieces."""
    p, s = _inputs(spark, folder)
    return J.salted_skew_join(p, s, KEY, pieces=200)


SKEW_JOIN_BY_THRESHOLD_SQL = INNER_JOIN_SQL


def skew_join_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid join whose hot keys are the keys holding at least 1% of purchases."""
    p, s = _inputs(spark, folder)
    return J.threshold_skew_join(p, s, KEY, share=0.01)


def compare_stored(spark: SparkSession, first: str, second: str, report: str) -> DataFrame:
    """The joined rows that two stored join results hold in different numbers.

    How many copies of a customer's rows are missing and extra is written to ``report``.
    """
    differing = compare.differing_rows(spark.read.parquet(first), spark.read.parquet(second))
    sinks.replace_output(compare.differences_by_key(differing, KEY), report)
    return differing
