"""Loading landed export files into typed tables, each file exactly once.

A loaded table is a folder with two parts:

* ``lines/``: every parsed line, Parquet, one ``load_id=...`` partition per
  run, with the accepted rows and the rejected lines in separate folders;
* ``_loads/``: the manifest, one row per (load_id, file_name), written last.

A run first compares the incoming file names with the manifest, so files that
were already loaded add nothing. It parses the lines of the other files once,
writes them under a new load id and commits by appending that id's files to the
manifest. Readers only see committed load ids, so a run that stops half-way
leaves nothing visible, and the next run loads the same files again under a new
id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotjoin.functions import parsing as P
from hotjoin.operators.joins import broadcast_limit, measure, salted_join
from hotjoin.session import checkpoint_root
from hotjoin.sources import lines as L

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def manifest(spark: SparkSession, table: str) -> DataFrame:
    """Committed (load_id, file_name) pairs of a loaded table."""
    path = f"{table}/_loads"
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def committed(spark: SparkSession, table: str, data: DataFrame) -> DataFrame:
    """The rows of ``data`` whose load is in the manifest of ``table``, without their load_id."""
    loads = manifest(spark, table).select("load_id").distinct()
    return data.join(loads, "load_id", "left_semi").drop("load_id")


def _lines(spark: SparkSession, table: str, schema: T.StructType, accepted: bool) -> DataFrame:
    """Accepted or rejected lines of all loads, committed or not, with their load_id."""
    full = T.StructType(
        schema.fields + [T.StructField("load_id", T.StringType()), T.StructField("accepted", T.BooleanType())]
    )
    path = f"{table}/lines"
    data = spark.read.schema(full).parquet(path) if _exists(spark, path) else spark.createDataFrame([], full)
    return data.where(F.col("accepted") == F.lit(accepted)).drop("accepted")


def loaded_rows(spark: SparkSession, table: str, layout=P.PURCHASE_LINE) -> DataFrame:
    """The typed rows of all committed loads."""
    return committed(spark, table, _lines(spark, table, _row_schema(layout), True))


def staged_rows(spark: SparkSession, table: str, load_id: str, layout=P.PURCHASE_LINE) -> DataFrame:
    """The typed rows of one load, which need not be committed yet."""
    return _lines(spark, table, _row_schema(layout), True).where(F.col("load_id") == load_id).drop("load_id")


def quarantined(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of all committed loads."""
    return committed(spark, table, _lines(spark, table, _reject_schema(), False))


def _type(kind: str) -> T.DataType:
    return {"bigint": T.LongType(), "int": T.IntegerType(), "float": T.FloatType(), "text": T.StringType()}[kind]


def _row_schema(layout) -> T.StructType:
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(s.name, _type(s.kind)) for s in layout]
    return T.StructType(fields)


def _reject_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )


@dataclass(frozen=True)
class Load:
    """A load that is written but not yet committed: its id and the names of its files."""

    load_id: str
    files: DataFrame


def stage_load(lines: DataFrame, table: str, layout=P.PURCHASE_LINE) -> Load | None:
    """Parse the not-yet-loaded files of ``lines`` and write them to ``table``, uncommitted.

    ``lines`` has file_name (never null), line_no and line. Returns None when
    every file was already loaded.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    done = manifest(spark, table).select("file_name").distinct()
    names = lines.select("file_name").distinct().join(done, "file_name", "left_anti").checkpoint()
    size = measure(names)
    if size.rows == 0:
        return None
    # One file may hold a third of all lines: they stay where they are if the
    # names can be broadcast, and are spread over several tasks if not.
    if size.bytes <= broadcast_limit(spark):
        fresh = lines.join(F.broadcast(names), "file_name", "left_semi")
    else:
        fresh = salted_join(lines, names, "file_name", int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    load_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    fine = F.col("reason").isNull()
    parsed = (
        L.parse_lines(fresh, layout)
        .withColumn("load_id", F.lit(load_id))
        .withColumn("accepted", fine)
        .withColumn("line", F.when(~fine, F.col("line")))
    )
    parsed.write.mode("append").partitionBy("load_id", "accepted").parquet(f"{table}/lines")
    return Load(load_id, names)


def commit_load(load: Load, table: str) -> None:
    """Make a staged load visible, and its files count as loaded."""
    load.files.select(
        F.lit(load.load_id).alias("load_id"), "file_name", F.current_timestamp().alias("loaded_at")
    ).write.mode("append").parquet(f"{table}/_loads")


def load_feed(lines: DataFrame, table: str, layout=P.PURCHASE_LINE) -> str | None:
    """Load the not-yet-loaded files of ``lines`` into ``table``.

    Returns the new load id, or None when every file was already loaded.
    """
    load = stage_load(lines, table, layout)
    if load is None:
        return None
    commit_load(load, table)
    return load.load_id
