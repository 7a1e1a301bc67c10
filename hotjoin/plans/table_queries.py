"""Named queries for sketches, sampling, reshaping and generated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.operators import generate as G
from hotjoin.operators import sampling as S
from hotjoin.operators import sketches as SK
from hotjoin.session import work_dir
from hotjoin.sources import lines as L
from hotjoin.sources import sinks, tables

KEY = "cust_id"
DEFAULT_SEED = 42


def approx_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter keys of purchases from one frequent-items sketch pass."""
    return SK.heavy_hitters(tables.purchases(spark, folder), KEY, report_share=0.02)


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows per key estimated from a count-min sketch."""
    return SK.count_min(tables.purchases(spark, folder), KEY)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct purchase keys."""
    return SK.distinct_estimate(tables.purchases(spark, folder), KEY)


def sampled_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 5% of a bounded random sample of purchases."""
    return SK.sampled_shares(tables.purchases(spark, folder), KEY, threshold=0.05)


APPROX_JOIN_SIZE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS est_rows FROM purchases JOIN shoppers USING (cust_id)"
)


def approx_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the purchase-shopper join will produce, from per-key counts."""
    return SK.join_size(tables.purchases(spark, folder), tables.shoppers(spark, folder), KEY)


def capped_key_sample(spark: SparkSession, folder: str, m: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most 100 purchases per key, chosen uniformly with a fixed seed."""
    return S.capped_sample(tables.purchases(spark, folder), KEY, m, seed)


DEDUPE_PURCHASES_SQL = """
SELECT cust_id, trans_id, num_items, description, total, trans_ts, loaded_ts
FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_ts) AS rn FROM purchases) r
WHERE rn = 1
"""


def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each transaction, written as a table and read back."""
    first = S.first_arrivals(tables.purchases(spark, folder), "trans_id", "loaded_ts")
    path = work_dir(spark, "purchases-deduped")
    sinks.replace_output(first, path)
    return spark.read.schema(tables.PURCHASE_SCHEMA).parquet(path)


REBALANCE_SQL = "SELECT * FROM purchases"


def rebalance(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """Purchases spread over n partitions of equal size whatever their keys."""
    return S.rebalance(tables.purchases(spark, folder), n)


NEST_BY_KEY_SQL = """
SELECT cust_id, {'trans_id': trans_id, 'num_items': num_items, 'description': description,
                 'total': total, 'trans_ts': trans_ts, 'loaded_ts': loaded_ts} AS payload
FROM purchases
"""


def nest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as the key plus one struct of the other columns."""
    return L.nest_by_key(tables.purchases(spark, folder), KEY)


def generate_table(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A sample table with one row per shopper row, from column specifications."""
    n = tables.shoppers(spark, folder).count()
    return G.generate_table(spark, n, G.SAMPLE_COLUMNS, seed)


def _distinct_shoppers(spark: SparkSession, folder: str) -> int:
    s = tables.shoppers(spark, folder)
    return s.where(F.col(KEY).isNotNull()).select(KEY).distinct().count()


def generate_customers(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers 1..C, C the distinct shopper keys, with random attributes."""
    return G.generate_customers(spark, _distinct_shoppers(spark, folder), seed)


def generate_transactions(
    spark: SparkSession, folder: str, skew=0.8, hot_keys: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """As many transactions as purchases, 80% of them on three hot keys."""
    n = tables.purchases(spark, folder).count()
    return G.generate_transactions(spark, n, skew, hot_keys, seed)


def run_generate_dataset(
    spark: SparkSession, customers: int, skew, hot_keys: int, seed: int, target: str
) -> tuple[str, str]:
    """Generate the dataset and write both tables as comma-separated text.

    Parameters are validated before anything is written. Returns the
    (transactions, customers) folders under ``target``.
    """
    tx, cust = G.generate_dataset(spark, customers, skew, hot_keys, seed)
    tx_path, cust_path = f"{target}/transactions", f"{target}/customers"
    sinks.write_csv_text(cust, cust_path)
    sinks.write_csv_text(tx, tx_path)
    return tx_path, cust_path


def generate_dataset(
    spark: SparkSession, folder: str, skew=0.8, hot_keys: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generator job sized by the distinct shopper keys; returns the written transactions."""
    target = work_dir(spark, "generated")
    tx_path, _ = run_generate_dataset(spark, _distinct_shoppers(spark, folder), skew, hot_keys, seed, target)
    return L.scan_transactions(spark, tx_path)
