"""Schemas of the stored tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY = "cust_id"

# Columns of the skewed fact side, as the generator writes them.
TRANSACTION_FIELDS = ["cust_id", "trans_id", "num_items", "description", "total"]
# Columns of the dimension side, as the generator writes them.
CUSTOMER_FIELDS = ["cust_id", "name", "age", "gender", "country_code", "salary"]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("trans_id", T.LongType()),
        T.StructField("num_items", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("total", T.IntegerType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("salary", T.FloatType()),
    ]
)

PURCHASE_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("trans_ts", T.TimestampType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]
)

SHOPPER_SCHEMA = T.StructType(
    CUSTOMER_SCHEMA.fields + [T.StructField("signup_ts", T.TimestampType())]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HINT_SCHEMA = T.StructType(
    [
        T.StructField("hint_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("key_value", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("noted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASE_SCHEMA,
    "shoppers": SHOPPER_SCHEMA,
    "purchase_feed": FEED_SCHEMA,
    "shopper_feed": FEED_SCHEMA,
    "skew_hints": HINT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Known tables are read with their declared schema, so a file written with
    slightly different physical types still yields the documented columns,
    and no schema inference job runs.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "purchases")


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "shoppers")


def purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "purchase_feed")


def shopper_feed(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "shopper_feed")


def skew_hints(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "skew_hints")
