import datetime as dt
import os

from pyspark.sql import types as T

from hotjoin.sources import tables
from hotjoin.streaming.batch_table import BatchTable

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def purchase(cust, trans, hours_after=0.0, lag_hours=0.001, total=10):
    """A made-up purchase row: trans_ts at T0 + hours_after, loaded lag_hours later."""
    ts = T0 + dt.timedelta(hours=hours_after)
    return (cust, trans, 1, "d", total, ts, ts + dt.timedelta(hours=lag_hours))


def land(spark, folder, name, rows, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, tables.PURCHASE_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def stream_of(spark, landing):
    return spark.readStream.schema(tables.PURCHASE_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1
    ).parquet(landing)


def test_batch_table_replay_is_read_once(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), T.StructType([T.StructField("x", T.LongType())]))
    df = spark.range(3).withColumnRenamed("id", "x")
    table.write(df, 0)
    table.write(df, 0)
    table.write(df.where("x = 1"), 1)
    assert sorted(r.x for r in table.read(spark).collect()) == [0, 1, 1, 2]
    assert table.latest_batch(spark) == 1
    assert sorted(r.x for r in table.read_batch(spark, 0).collect()) == [0, 1, 2]
    assert table.read_batch(spark, 7).isEmpty()
