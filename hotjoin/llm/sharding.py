"""Deal rows to shards in a reproducible random order, with DataFrame functions only.

Every row has a global number, and a Feistel network turns numbers into places: a permutation that anyone
can compute for a single number, without a table. Places outside the range are sent through the network
again until they fall into it (cycle walking). Places are dealt to the shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotjoin.llm.common import free_name, row_key
from hotjoin.sources import tables

ROUNDS = 4
SHARDS = 24

#: Rows that are numbered together in one task.
BUCKET_ROWS = 4_000


def permuted(number: Column, size: int, seed: int) -> Column:
    """The place of ``number`` in a random order of 0 to ``size - 1``."""
    # Halves of nearly equal range leave at most about sqrt(size) places outside.
    high = max(1, math.isqrt(size - 1) + 1) if size else 1
    low = max(1, -(-size // high))

    def network(x: Column) -> Column:
        a, b = F.floor(x / low), x % low
        for r in range(0, ROUNDS, 2):
            a = F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), F.lit(r), b), F.lit(high)), F.lit(high))
            b = F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), F.lit(r + 1), a), F.lit(low)), F.lit(low))
        return (a * low + b).cast("long")

    first = network(number)
    outside = high * low - size
    if not outside:
        return first
    # A walk visits each place outside at most once.
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first, lambda at, _: F.when(at >= size, network(at)).otherwise(at))
    return F.when(first < size, first).otherwise(walk)


def number_rows(df: DataFrame, columns: list[str], out: str, rows: int) -> DataFrame:
    """Number all rows from 0 without gaps, in an order that only their ``columns`` decide.

    The order is that of a hash, so its leading bits cut the table into even buckets that are numbered
    in parallel; how the input is partitioned doesn't matter.
    """
    order, bucket, before, size = (free_name(df, n, out) for n in ("order", "bucket", "before", "size"))
    bits = max(0, math.ceil(math.log2(max(1, rows / BUCKET_ROWS))))
    leading = F.shiftrightunsigned(order, 64 - bits).cast("int") if bits else F.lit(0)
    df = df.withColumn(order, row_key(columns)).withColumn(bucket, leading)
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias(size))
    # One row for each BUCKET_ROWS rows of the table.
    starts = sizes.select(bucket, (F.sum(size).over(Window.orderBy(bucket)) - F.col(size)).alias(before))
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(order, *[F.col(f"`{c}`") for c in columns]))
    return df.join(starts, bucket).withColumn(out, within - 1 + F.col(before)).drop(order, bucket, before, size)


def deal_to_shards(df: DataFrame, columns: list[str], shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, in a random order that ``columns`` and ``seed`` fix.

    Shards differ by one row at most, and the slots of a shard count from 0 without gaps. ``columns``
    should tell rows apart; rows that are equal in them are dealt like any others, nulls included.
    Columns already named ``shard`` or ``slot`` are replaced. An empty table gives an empty table.
    """
    df = df.drop("shard", "slot")
    number = free_name(df, "number", "shard", "slot")
    rows = df.count()
    place = permuted(F.col(number), rows, seed)
    dealt = number_rows(df, columns, number, rows).withColumn(number, place)
    return dealt.withColumn("shard", (F.col(number) % shards).cast("int")).withColumn("slot", F.floor(F.col(number) / shards)).drop(number)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, checksum, shard and slot."""
    dealt = deal_to_shards(tables.load(spark, folder, "documents").select("doc_id", "text"), ["doc_id", "text"])
    content = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
