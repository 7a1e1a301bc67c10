"""Group near-duplicate texts by the bit distance of their SimHash fingerprints.

Distinct fingerprints that agree in enough bit blocks meet in one bucket. There they are stored by bit
plane, so that one machine instruction advances the distances of 64 fingerprints: counters are kept
bitwise too and updated with carry-save steps, and a comparison ends as soon as all are too far away.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotjoin.llm.common import row_key, stored, words
from hotjoin.llm.components import components
from hotjoin.sources import tables

BITS = 64
SEED = 42

#: Fingerprints that are compared at once; larger buckets are split into blocks of this size.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed number: a bit is 1 if most shingle hashes set it."""
    tokens = words(text and text.encode().lower().decode())
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(tokens))
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)]
    ones, part = np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, len(hashes), part):
        ones += np.unpackbits(np.array(hashes[at : at + part], "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column. Texts without a word, null included, have the fingerprint zero."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return hashed(text)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``left`` and ``right`` whose fingerprints differ in at most ``radius`` bits."""
    lanes = -(-len(right) // 64)
    bits = np.zeros((lanes * 64, BITS), np.uint8)
    bits[: len(right)] = np.unpackbits(right.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    counters = [np.zeros((len(left), lanes), np.uint64) for _ in range((radius + 1).bit_length())]
    # Lanes beyond the last fingerprint are far from the start.
    spare = np.packbits(np.arange(lanes * 64) >= len(right), bitorder="little").view(np.uint64)
    far = np.tile(spare, (len(left), 1))
    for plane in range(BITS):
        flip = np.uint64(0) - (left.view(np.uint64) >> np.uint64(plane) & np.uint64(1))
        carry = planes[plane] ^ flip[:, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        # A counter that reaches radius + 1 is too far away, whatever follows.
        reached = np.full_like(far, ~np.uint64(0))
        for k, counter in enumerate(counters):
            reached &= counter if (radius + 1) >> k & 1 else ~counter
        far |= reached
        if plane % 8 == 7 and not (~far).any():
            return np.zeros(0, int), np.zeros(0, int)
    row, column = np.nonzero(np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little"))
    return row, column


def _links(radius: int):
    """Links that join what is close in two blocks of fingerprints, no more than it takes."""

    def compare(batches):
        for batch in batches:
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                left, right = np.array(left, np.int64), np.array(right, np.int64)
                nodes, at = np.unique(np.concatenate((left, right)), return_inverse=True)
                row, column = close_pairs(left, right, radius)
                a, b = at[row], at[len(left) + column]
                # Pass the smallest label on until it stays: a group then needs one link per member.
                label, before = np.arange(len(nodes)), None
                while before is None or (label != before).any():
                    before = label.copy()
                    low = np.minimum(label[a], label[b])
                    np.minimum.at(label, a, low)
                    np.minimum.at(label, b, low)
                linked = np.flatnonzero(label != np.arange(len(nodes)))
                yield pa.RecordBatch.from_pydict({"src": pa.array(nodes[linked]), "dst": pa.array(nodes[label[linked]])})

    return compare


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Of ``radius + 2`` bit blocks, two close fingerprints share at least two. So every pair of blocks
    makes a bucket key. Buckets of any size are compared in full, block by block.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(((1 << b) - 1) ^ ((1 << a) - 1) for a, b in pair) for pair in combinations(zip(edges, edges[1:], strict=False), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    bucket = Window.partitionBy("table", "bits")
    rows = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    rows = rows.select("*", F.count(F.lit(1)).over(bucket).alias("size"), F.row_number().over(bucket.orderBy("fp")).alias("place")).filter("size > 1")
    blocks = rows.groupBy("table", "bits", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(F.collect_list("fp").alias("left"))
    blocks = stored(blocks, "fingerprint-blocks")
    others = blocks.withColumnsRenamed({"block": "other", "left": "right"})
    pairs = blocks.join(others, ["table", "bits"]).filter("block <= other").select("left", "right")
    return pairs.mapInArrow(_links(radius), "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The group of near duplicates that each row belongs to.

    Two rows are linked if their fingerprints differ in at most ``radius`` bits, and links carry on.
    Returns one row per input row: ``key`` (a hash of id and text, to find the row again), ``id``, ``fp``
    (the fingerprint), ``group`` (a fingerprint that names the group) and ``component_id``, the smallest
    id in the group, null if it has none but null ids. Texts without a word are near duplicates of each
    other; repeated rows belong to one group; an empty table gives an empty table.
    """
    prints = docs.select(row_key([id_column, text_column]).alias("key"), F.col(f"`{id_column}`").alias("id"), simhash(F.col(f"`{text_column}`"), shingle).alias("fp"))
    prints = stored(prints, "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = components(close_links(distinct, radius))
    groups = distinct.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.select("fp", "group").join(least, "group"), "fp").select("key", "id", "fp", "group", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    found = near_duplicates(tables.load(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
