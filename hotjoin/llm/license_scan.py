"""Find license notices in texts, with DataFrame functions only.

Every text is cut into overlapping windows, twice as long as the templates they are meant for, so that
each copy of a template lies in one window as a whole. A window retrieves the templates that share one
of its MinHash values, and the exact share of the template's shingles in the window decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm.common import row_key
from hotjoin.llm.license_texts import TEXTS
from hotjoin.sources import tables

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8

#: One value per band. A window that holds 0.8 of a template's shingles has a Jaccard similarity of at
#: least 0.19 with it, as it has at most four times its length; 48 bands then miss one in 20,000.
BANDS = 48

#: Notices by SPDX identifier, as they stand in files and texts.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: All that tells of a license: its one-line notice, its text and its file headers.
TEMPLATES = {name: [*([NOTICES[name]] if name in NOTICES else []), *TEXTS.get(name, [])] for name in NOTICES | TEXTS}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    n = SHINGLE_WORDS
    hashed = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda i: F.xxhash64(F.slice(w, i, n)))
    return F.coalesce(_let(words, lambda w: F.when(F.size(w) >= n, hashed(w))), F.array().cast("array<long>"))


def minhashes(hashes: Column) -> Column:
    """The least value of a set of shingles under each of ``BANDS`` hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(hashes, lambda h: F.xxhash64(band, h))))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Licenses of which a text holds a template, by at least 0.8 of the template's five-word shingles.

    Returns ``id``, ``license``, ``containment`` and ``position`` (the word where it first begins), one
    row per license and distinct row of ``docs``; rows equal in id and text count once. Null and short
    texts hold no notice, and templates under five words are never found. An empty table gives no rows.
    """
    spark = docs.sparkSession
    given = F.explode(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, given in templates.items() for v in given]))
    known = spark.range(1).select(given.alias("t")).select("t.license", F.array_distinct(shingles(F.col("t.text"))).alias("s")).filter(F.size("s") > 0)
    # Templates of similar length share windows: the length is rounded up to a power of two.
    known = known.withColumn("length", F.pow(2, F.ceil(F.log2(F.size("s")))).cast("int"))
    # A band's value comes from one shingle of the template. Only windows with that shingle can match.
    lead = lambda h, band, low: F.xxhash64(band, h) == low
    leads = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.filter("s", lambda h: lead(h, band, F.element_at("m", band)))))
    known = known.withColumn("m", minhashes(F.col("s"))).withColumn("leads", F.array_distinct(leads))
    rows = known.collect()  # as many as templates were given
    leading = {n: F.array(*[F.lit(h) for h in sorted({h for r in rows if r["length"] == n for h in r.leads})]) for n in sorted({r["length"] for r in rows})}

    texts = docs.select(F.col(f"`{id_column}`").alias("id"), row_key([id_column, text_column]).alias("key"), shingles(F.col(f"`{text_column}`")).alias("h"))
    scales = F.array_compact(F.array(*[F.when(F.arrays_overlap("h", leads), n) for n, leads in leading.items()]).cast("array<int>"))
    windows = texts.select("id", "key", "h", F.explode(scales).alias("length"))
    windows = windows.select("*", F.explode(F.sequence(F.lit(1), F.size("h"), F.col("length"))).alias("position"))
    windows = windows.select("id", "key", "length", "position", F.slice("h", F.col("position"), 2 * F.col("length")).alias("w"))
    windows = windows.filter(F.coalesce(*[F.when(F.col("length") == n, F.arrays_overlap("w", leads)) for n, leads in leading.items()], F.lit(False)))
    banded = windows.select("*", F.posexplode(minhashes(F.col("w"))).alias("band", "low"))
    bands = known.select("license", "s", "length", F.posexplode("m").alias("band", "low"))
    # One row per template and band, so this side is small whatever the texts.
    hits = banded.join(F.broadcast(bands), ["length", "band", "low"])
    common = F.array_intersect("s", "w")
    begin = F.col("position") + F.array_position("w", F.element_at(common, 1)) - 2
    hits = hits.select("id", "key", begin.alias("position"), F.struct(F.size(common).alias("shared"), (F.size(common) / F.size("s")).alias("containment"), "license").alias("hit"))
    hits = hits.filter(F.col("hit.containment") >= LEAST_CONTAINMENT)
    # Templates that differ in a few words, or by a clause, begin at one place; the one that shares most stands there.
    there = hits.groupBy("id", "key", "position").agg(F.collect_set("hit").alias("all"))
    most = F.array_max("all")
    fullest = F.filter("all", lambda x: (x["shared"] == most["shared"]) & (x["containment"] == most["containment"]))
    found = there.select("id", "key", "position", F.inline(fullest))
    best = found.groupBy("id", "key", "license").agg(F.max("containment").alias("containment"), F.min("position").alias("position"))
    return best.select("id", "license", "containment", F.col("position").cast("int").alias("position"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(tables.load(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
