"""Jobs that keep the stored records: statements, the sales table, the shopper table and late repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotjoin.functions import parsing as P
from hotjoin.operators import generate as G
from hotjoin.operators import joins as J
from hotjoin.operators import keys as K
from hotjoin.operators import ranking, similarity
from hotjoin.operators import sampling as S
from hotjoin.operators import timeline
from hotjoin.plans.feed_jobs import PARSED_SHOPPER_LINES_SQL
from hotjoin.session import work_dir, work_table
from hotjoin.sources import lines as L
from hotjoin.sources import loads, sinks, tables

KEY = "cust_id"
PROFILE = [c for c in tables.CUSTOMER_FIELDS if c != KEY]


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` in place of an earlier result, and read back."""
    sinks.replace_output(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FIRST_ARRIVALS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_ts) AS arrival FROM purchases) a
WHERE arrival = 1
"""

ACCOUNT_STATEMENTS_SQL = f"""
SELECT cust_id, row_number() OVER w AS entry_no, trans_id, trans_ts, total,
       CAST(sum(coalesce(total, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM ({FIRST_ARRIVALS_SQL}) t WHERE cust_id IS NOT NULL
WINDOW w AS (PARTITION BY cust_id ORDER BY trans_ts, trans_id)
"""


def statements(purchases: DataFrame) -> DataFrame:
    """Each customer's transactions in time order, numbered from 1, with the balance after each.

    Repeated deliveries count once and purchases without a customer are left
    out. A null total changes no balance.
    """
    entries = S.first_arrivals(purchases, "trans_id", "loaded_ts").select(KEY, "trans_id", "trans_ts", "total")
    numbered = timeline.running_totals(entries, KEY, ["trans_ts", "trans_id"], "total", "entry_no", "balance")
    return numbered.select(KEY, "entry_no", "trans_id", "trans_ts", "total", "balance")


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statements of all customers and read them back."""
    return written(statements(tables.purchases(spark, folder)), work_dir(spark, "statements"))


BUILD_SALES_TABLE_SQL = f"""
SELECT cust_id, trans_id, num_items, description, total, trans_ts, name, age, gender, country_code, salary, signup_ts
FROM (
  SELECT t.*, s.* EXCLUDE (cust_id), row_number() OVER (PARTITION BY t.trans_id ORDER BY
    s.signup_ts DESC NULLS LAST, s.name DESC NULLS LAST, s.age DESC NULLS LAST, s.gender DESC NULLS LAST,
    s.country_code DESC NULLS LAST, s.salary DESC NULLS LAST) AS version
  FROM ({FIRST_ARRIVALS_SQL}) t LEFT JOIN shoppers s ON s.cust_id = t.cust_id AND s.signup_ts <= t.trans_ts) v
WHERE version = 1
"""


def sales(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every transaction once, with the shopper's profile that was in force when it happened.

    The profile columns are null if the purchase has no customer or the
    customer had not signed up by then.
    """
    entries = S.first_arrivals(purchases, "trans_id", "loaded_ts").drop("loaded_ts")
    return timeline.as_of_join(entries, shoppers, KEY, "trans_ts", "signup_ts")


def build_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales table for analysts and read it back."""
    table = sales(tables.purchases(spark, folder), tables.shoppers(spark, folder))
    return written(table, work_dir(spark, "sales"))


MERGE_SHOPPER_EXPORTS_SQL = f"""
WITH landed AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY file_name DESC, line_no DESC) AS n
  FROM ({PARSED_SHOPPER_LINES_SQL}) p),
stored AS (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY signup_ts DESC NULLS LAST, name DESC NULLS LAST,
    age DESC NULLS LAST, gender DESC NULLS LAST, country_code DESC NULLS LAST, salary DESC NULLS LAST) AS n
  FROM shoppers WHERE cust_id IS NOT NULL)
SELECT cust_id,
       CASE WHEN l.n = 1 THEN l.name ELSE s.name END AS name,
       CASE WHEN l.n = 1 THEN l.age ELSE s.age END AS age,
       CASE WHEN l.n = 1 THEN l.gender ELSE s.gender END AS gender,
       CASE WHEN l.n = 1 THEN l.country_code ELSE s.country_code END AS country_code,
       CASE WHEN l.n = 1 THEN l.salary ELSE s.salary END AS salary,
       s.signup_ts,
       CASE WHEN s.n IS NULL THEN 'new' WHEN l.n IS NULL THEN 'kept' ELSE 'updated' END AS status
FROM (SELECT * FROM landed WHERE n = 1) l FULL JOIN (SELECT * FROM stored WHERE n = 1) s USING (cust_id)
"""


def merge_shoppers(shoppers: DataFrame, landed: DataFrame) -> DataFrame:
    """One current row per customer from the shopper table and accepted export lines.

    A customer's last line (by file_name, then line_no) wins over the table. In
    the table, the row with the latest signup_ts wins; on a tie, the greatest by
    the other columns in their order, nulls lowest. ``status`` tells whether the
    customer is ``new``, ``updated`` or ``kept``. Rows with a null key are left
    out.
    """
    last_line = landed.groupBy(KEY).agg(F.max_by(F.struct(*PROFILE), F.struct("file_name", "line_no")).alias("landed"))
    latest = (
        shoppers.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(F.struct("signup_ts", *PROFILE)).alias("stored"))
    )
    is_landed, is_stored = F.col("landed").isNotNull(), F.col("stored").isNotNull()
    status = F.when(~is_stored, "new").when(~is_landed, "kept").otherwise("updated")
    return last_line.join(latest, KEY, "full").select(
        KEY,
        *[F.when(is_landed, F.col("landed")[c]).otherwise(F.col("stored")[c]).alias(c) for c in PROFILE],
        F.col("stored.signup_ts").alias("signup_ts"),
        status.alias("status"),
    )


def run_shopper_merge(shoppers: DataFrame, lines: DataFrame, output: str, rejects: str) -> None:
    """Merge export lines into the shopper table at ``output``; rejected lines go to ``rejects``.

    The earlier table at ``output`` is replaced once the new one is complete.
    """
    spark = shoppers.sparkSession
    sinks.check_apart(spark, output, rejects)
    parsed = L.parse_lines(lines, P.SHOPPER_LINE)
    sinks.replace_output(L.rejected(parsed), rejects)
    merged = merge_shoppers(shoppers, L.accepted(parsed, P.SHOPPER_LINE, keep=("file_name", "line_no")))
    sinks.replace_output(merged, output)


def merge_shopper_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed shopper exports into the shopper table and read it back."""
    output = work_dir(spark, "shoppers-merged")
    run_shopper_merge(
        tables.shoppers(spark, folder), tables.shopper_feed(spark, folder), output, work_dir(spark, "shopper-rejects")
    )
    schema = T.StructType(tables.SHOPPER_SCHEMA.fields + [T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(output)


BACKFILL_LATE_SHOPPERS_SQL = f"""
SELECT p.*, s.name, s.age, s.gender, s.country_code, s.salary
FROM purchases p JOIN ({PARSED_SHOPPER_LINES_SQL}) s ON s.cust_id = p.cust_id
WHERE p.cust_id NOT IN (SELECT cust_id FROM shoppers WHERE cust_id IS NOT NULL)
"""

JOINED_SCHEMA = T.StructType(
    tables.PURCHASE_SCHEMA.fields + [f for f in tables.CUSTOMER_SCHEMA.fields if f.name != KEY]
)


def run_backfill(purchases: DataFrame, shoppers: DataFrame, lines: DataFrame, store: str) -> str | None:
    """Append the purchases that waited for the shoppers of late export files to a stored join result.

    ``store`` holds the join result, the lines that were used or rejected, and a
    list of the files done, which is written last. So a rerun over the same
    files appends nothing, and a run that stops half-way leaves nothing that
    ``backfilled`` would show. Returns the id of the load, or None if all files
    were done before.
    """
    exports = f"{store}/exports"
    load = loads.stage_load(lines, exports, P.SHOPPER_LINE)
    if load is None:
        return None
    landed = loads.staged_rows(purchases.sparkSession, exports, load.load_id, P.SHOPPER_LINE).select(tables.CUSTOMER_FIELDS)
    # Only shoppers that the table lacks can have waiting purchases.
    late = J.skew_anti_join(landed, shoppers, KEY, K.hot_key_candidates(landed, KEY))
    joined = J.auto_skew_join(purchases, late, KEY)
    joined.withColumn("load_id", F.lit(load.load_id)).write.mode("append").partitionBy("load_id").parquet(f"{store}/joined")
    loads.commit_load(load, exports)
    return load.load_id


def backfilled(spark: SparkSession, store: str) -> DataFrame:
    """The stored join result of all completed backfills."""
    schema = T.StructType(JOINED_SCHEMA.fields + [T.StructField("load_id", T.StringType())])
    joined = spark.read.schema(schema).parquet(f"{store}/joined")
    return loads.committed(spark, f"{store}/exports", joined)


def backfill_late_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Join purchases without a shopper to the landed shopper exports; the rows that were appended."""
    store = work_dir(spark, "backfill")
    run_backfill(
        tables.purchases(spark, folder), tables.shoppers(spark, folder), tables.shopper_feed(spark, folder), store
    )
    return backfilled(spark, store)


SIMILAR_SHOPPERS_SQL = """
WITH t AS (
  SELECT cust_id, trim(regexp_replace(translate(full_name || ' ' || address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ') AS text
  FROM shopper_contacts WHERE full_name IS NOT NULL AND address IS NOT NULL),
p AS (SELECT cust_id, list_distinct(list_transform(range(1, length(text) - 1), lambda i: substring(text, i, 3))) AS pieces FROM t),
s AS (
  SELECT a.cust_id, b.cust_id AS other_cust_id, len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS held
  FROM p a JOIN p b ON a.cust_id < b.cust_id)
SELECT cust_id, other_cust_id, shared / (held - shared) AS similarity FROM s WHERE shared > 0 AND shared / (held - shared) >= 0.75
"""


def similar_contacts(contacts: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of shoppers whose names and addresses share most runs of three characters.

    ASCII case and the number of spaces don't matter. Contacts without a name or
    an address are left out.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.concat("full_name", F.lit(" "), "address"), capitals, capitals.lower())
    text = F.trim(F.regexp_replace(text, " +", " "))
    sets = contacts.select(KEY, text.alias("text")).select(KEY, similarity.pieces(F.col("text")).alias("pieces"))
    return similarity.similar_sets(sets, KEY, "pieces", least).withColumnRenamed("other", f"other_{KEY}")


def run_similar_shoppers(contacts: DataFrame, pairs: str, same: str) -> None:
    """Write the pairs of similar shoppers, and for each shopper in one the first id of the same person.

    Joins that take ``smallest`` from ``same`` instead of the id treat them as one customer.
    """
    found = written(similar_contacts(contacts), pairs)
    sinks.replace_output(similarity.smallest_linked(found, KEY, f"other_{KEY}").withColumnRenamed("key", KEY), same)


def similar_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Find shoppers who registered again under another id; the similar pairs."""
    store = work_dir(spark, "similar-shoppers")
    run_similar_shoppers(tables.load(spark, folder, "shopper_contacts"), f"{store}/pairs", f"{store}/same")
    return spark.read.schema(f"{KEY} long, other_{KEY} long, similarity double").parquet(f"{store}/pairs")


BUCKETED_SHOPPERS_SQL = "SELECT * FROM shoppers"


def bucketed_shoppers(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Store shoppers bucketed by customer, so that joins on cust_id need not shuffle them."""
    table = work_table(spark, "shoppers")
    sinks.write_bucketed(tables.shoppers(spark, folder), table, KEY, buckets)
    return spark.table(table)


def skew_matched_tables(purchases: DataFrame, shoppers: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Invented (transactions, shoppers) with the key skew and the join size of real ones.

    Keys are ranked by purchases, busiest first and ties by key; the rank is the
    invented key. It has as many rows on both sides as the real key. Shopper keys
    without purchases follow after the last rank. Rows with a null key are left
    out. All other values are drawn from the seed and the row's number alone.
    """
    bought = K.row_counts(purchases, KEY, "n_purchases")
    known = K.row_counts(shoppers, KEY, "n_shoppers")
    counts = bought.join(known, KEY, "full").na.fill(0, ["n_purchases", "n_shoppers"])
    order = [F.col("n_purchases").desc(), F.col(KEY).asc()]
    ranked = ranking.rank_rows(counts, order, "rank", {"n_purchases": "purchases_before", "n_shoppers": "shoppers_before"})

    def invented(count: str, before: str, ident: str, columns: list[G.ColumnSpec]) -> DataFrame:
        rows = ranking.repeat_rows(ranked.select(F.col("rank").alias(KEY), count, before), count, "n")
        rows = rows.select(KEY, (F.col(before) + F.col("n")).alias(ident))
        return rows.select("*", *[G.column(c, seed, F.col(ident)).alias(c.name) for c in columns])

    transactions = invented("n_purchases", "purchases_before", "trans_id", G.TRANSACTION_COLUMNS)
    return transactions, invented("n_shoppers", "shoppers_before", "row_no", G.CUSTOMER_COLUMNS).drop("row_no")


def skew_matched_dataset(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Write invented tables that are skewed as the real ones; the transactions are read back."""
    transactions, shoppers = skew_matched_tables(tables.purchases(spark, folder), tables.shoppers(spark, folder), seed)
    target = work_dir(spark, "skew-matched")
    sinks.replace_output(shoppers, f"{target}/shoppers")
    return written(transactions, f"{target}/transactions")
