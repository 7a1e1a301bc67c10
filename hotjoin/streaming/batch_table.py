"""An append-only table written from ``foreachBatch`` with exactly-once reads.

Structured Streaming replays a micro-batch after a failure, so a
``foreachBatch`` function may run more than once for the same batch id. Each
run writes its rows to fresh ``batch_id=N/attempt=X`` folders and then
records the attempt in a small commit log with a folder per batch. Readers take,
for every batch id, one committed attempt only. A run that dies before its commit
leaves invisible folders; a replay after a commit adds a second committed
attempt that readers ignore. Nothing is ever deleted or overwritten.

A job that looks back from a micro-batch reads single batches or days, so its
work doesn't grow with the number of earlier batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class BatchTable:
    """A folder of per-batch Parquet output plus its commit log.

    With ``by_day``, a timestamp column, the rows are also stored by UTC day.
    """

    def __init__(self, root: str, schema: T.StructType, by_day: str | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.by_day = by_day

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows and commit them."""
        spark = df.sparkSession
        attempt = "a" + uuid.uuid4().hex[:16]
        rows = df.select(*[f.name for f in self.schema.fields])
        if self.by_day:
            day = F.floor(F.unix_micros(self.by_day) / F.lit(86_400_000_000)).cast("long")
            rows = rows.withColumns({"day": day, "batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
            rows.write.mode("append").partitionBy("day", "batch_id", "attempt").parquet(self.data_path)
        else:
            rows.write.mode("errorifexists").parquet(f"{self.data_path}/batch_id={batch_id}/attempt={attempt}")
        commit = spark.range(1).select(F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.commit_path}/batch_id={batch_id}")

    def _load(self, spark: SparkSession, schema: T.StructType, base: str, folders: list[str]) -> DataFrame:
        """The Parquet files in those of ``folders`` below ``base`` that exist."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        paths = [jvm.org.apache.hadoop.fs.Path(f"{base}/{f}" if f else base) for f in folders]
        found = [p.toString() for p in paths if p.getFileSystem(conf).exists(p)]
        if not found:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*found)

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Rows of all attempts, with batch_id and attempt."""
        places = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        if self.by_day:
            places.insert(0, T.StructField("day", T.LongType()))
        return self._load(spark, T.StructType(self.schema.fields + places), self.data_path, folders)

    def commits(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """One committed attempt per batch id, the first one committed; or that of ``batch_id`` alone."""
        log = self._load(spark, COMMIT_SCHEMA, self.commit_path, ["" if batch_id is None else f"batch_id={batch_id}"])
        w = Window.partitionBy("batch_id").orderBy("committed_at", "attempt")
        return log.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """All committed rows; with ``with_batch`` also their batch id."""
        chosen = self.commits(spark).select("batch_id", "attempt")
        rows = self._rows(spark, [""]).join(chosen, ["batch_id", "attempt"], "left_semi")
        return rows.select(*[f.name for f in self.schema.fields], *(["batch_id"] if with_batch else []))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The committed rows of one batch; none if there is no such batch."""
        rows = self._rows(spark, [f"batch_id={batch_id}"])
        chosen = self.commits(spark, batch_id).select("attempt")
        return rows.join(chosen, "attempt", "left_semi").select(*[f.name for f in self.schema.fields])

    def read_days(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        """Rows of the days ``first`` to ``last`` (since 1970) with their batch_id, committed or not."""
        rows = self._rows(spark, [f"day={d}" for d in range(first, last + 1)])
        return rows.select(*[f.name for f in self.schema.fields], "batch_id")

    def latest_batch(self, spark: SparkSession) -> int | None:
        """The largest committed batch id."""
        return self.commits(spark).agg(F.max("batch_id")).first()[0]
