"""Join both raw exports while their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hotjoin.functions import parsing as P
from hotjoin.sources import lines as L
from hotjoin.sources import tables
from hotjoin.streaming.batch_table import BatchTable
from hotjoin.streaming.jobs import KEY, start_stream

LINE_SCHEMA = "kind string, file_name string, line_no long, line string, landed_at timestamp"
REJECT_SCHEMA = "file_name string, line_no long, line string, reason string"
PURCHASE_SCHEMA = T.StructType(tables.TRANSACTION_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])
JOINED_SCHEMA = T.StructType(
    tables.TRANSACTION_SCHEMA.fields
    + [f for f in tables.CUSTOMER_SCHEMA.fields if f.name != KEY]
    + [T.StructField("joined_at", T.TimestampType())]
)


def _accepted(lines: DataFrame, kind: str, layout) -> DataFrame:
    """The accepted lines of one export. The files of both exports move its watermark on.

    The condition names the landing time, or Spark would drop other lines before it
    takes the watermark. Then an export without new files would hold up the join.
    """
    parsed = L.parse_lines(lines, layout).withWatermark("landed_at", "0 seconds")
    wanted = (F.col("kind") == kind) & F.col("reason").isNull()
    return parsed.where(F.when(F.col("landed_at").isNotNull(), wanted)).select("landed_at", *[f.name for f in layout])


def joined_feeds(lines: DataFrame, wait_hours: int = 24, pieces: int = 4) -> DataFrame:
    """Each accepted purchase line with every shopper line of its customer that lands in time.

    A shopper line counts if it landed before the purchase or at most
    ``wait_hours`` after it. Then Spark forgets the purchase; if it had no shopper,
    it comes out once, with a null ``shopper``. Shopper lines are kept, as later
    purchases may need them. Purchases of a customer are dealt over ``pieces`` tasks,
    each with a copy of the shoppers, so no task has all of a house account.
    """
    purchases = _accepted(lines, "purchases", P.PURCHASE_LINE)
    purchases = purchases.withColumn("piece", F.pmod(F.xxhash64("trans_id", "landed_at", "total"), F.lit(pieces)).cast("int"))
    shoppers = _accepted(lines, "shoppers", P.SHOPPER_LINE)
    shoppers = shoppers.select(
        F.col(KEY).alias("shopper"),
        *[c for c in shoppers.columns if c not in (KEY, "landed_at")],
        F.col("landed_at").alias("known_at"),
        F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("shopper_piece"),
    )
    in_time = F.col("known_at") <= F.col("landed_at") + F.expr(f"INTERVAL {wait_hours} HOURS")
    same = (F.col(KEY) == F.col("shopper")) & (F.col("piece") == F.col("shopper_piece"))
    return purchases.join(shoppers, same & in_time, "left")


def start_feed_join(lines: DataFrame, out: str, unmatched: str, checkpoint: str, available_now: bool = False, partitions: int | None = None) -> StreamingQuery:
    """Append joined rows to ``out`` and purchases that found no shopper in time to ``unmatched``."""
    joined_table, unmatched_table = BatchTable(out, JOINED_SCHEMA), BatchTable(unmatched, PURCHASE_SCHEMA)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both tables come from it
        matched = batch.where("shopper IS NOT NULL").withColumn("joined_at", F.greatest("landed_at", "known_at"))
        joined_table.write(matched, batch_id)
        unmatched_table.write(batch.where("shopper IS NULL"), batch_id)
        batch.unpersist()

    writer = joined_feeds(lines).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(route)
    return start_stream(lines.sparkSession, writer, available_now, partitions)


def start_feed_rejects(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the rejected lines of both exports, with file, line number and reason, to a Parquet folder."""
    purchases = L.rejected(L.parse_lines(lines.where("kind = 'purchases'"), P.PURCHASE_LINE))
    shoppers = L.rejected(L.parse_lines(lines.where("kind = 'shoppers'"), P.SHOPPER_LINE))
    writer = purchases.unionByName(shoppers).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return start_stream(lines.sparkSession, writer, available_now)
