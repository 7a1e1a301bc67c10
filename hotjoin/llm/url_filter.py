"""Judge urls by a list of rules, kept in a cascade of Bloom filters.

The first filter holds the listed keys. Of all keys that the corpus can ask for, some pass it though they
are not listed; the second filter holds those, the third the listed keys that pass the second, and so on
until no key of the corpus is mistaken. Looking a key up is then exact, takes no join, and the cascade
grows with the list, not with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm.common import free_name, stored
from hotjoin.llm.spans import mix
from hotjoin.sources import tables

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

#: What happens to a url that no rule fits.
UNLISTED = "allow"

#: Share of foreign keys that the filters after the first let pass.
LATER_RATE = 0.1


@dataclass(frozen=True)
class Filter:
    """A Bloom filter over keys of two 64-bit hashes. ``level`` makes filters err independently."""

    level: int
    size: int
    hashes: int
    words: np.ndarray | None = None

    def places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The bits of each key, as (key, hash function)."""
        salt = np.uint64(0x9E3779B97F4A7C15 * (self.level + 1) % 2**64)
        a, b = mix(one.astype(np.uint64) ^ salt), mix(two.astype(np.uint64) + salt) | np.uint64(1)
        return (a[:, None] + b[:, None] * np.arange(self.hashes, dtype=np.uint64)) % np.uint64(self.size)

    def has(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        at = self.places(one, two)
        return (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).all(1)


def _fill(keys: DataFrame, count: int, rate: float, level: int) -> Filter:
    """A filter that holds ``keys`` and lets ``rate`` of all others pass."""
    bits = max(64, math.ceil(-count * math.log(rate) / math.log(2) ** 2))
    empty = Filter(level, bits, max(1, round(-math.log2(rate))))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = empty.places(batch.column("one").to_numpy(), batch.column("two").to_numpy()).ravel()
            yield pa.RecordBatch.from_pydict({"word": (at >> np.uint64(6)).astype(np.int64), "mask": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    words = keys.mapInArrow(parts, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    filled = np.zeros(bits // 64 + 1, np.uint64)
    filled[words.column("word").to_numpy()] = words.column("mask").to_numpy().view(np.uint64)
    return Filter(level, bits, empty.hashes, filled)


def _passing(keys: DataFrame, bloom: Filter) -> DataFrame:
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bloom.has(batch.column("one").to_numpy(), batch.column("two").to_numpy())))

    return keys.mapInArrow(kept, "one long, two long")


def cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that together tell the ``listed`` keys (one, two) from all others in ``universe``."""
    inside = stored(listed.distinct(), "listed-keys")
    count = inside.count()
    if not count:
        return []
    outside = stored(universe.join(inside, ["one", "two"], "left_anti").distinct(), "corpus-keys")
    # With this rate about as many keys are mistaken as are listed, so no later filter is larger.
    rate = min(0.5, count / max(1, outside.count()))
    levels: list[Filter] = []
    while count:
        levels.append(_fill(inside, count, rate, len(levels)))
        mistaken = stored(_passing(outside, levels[-1]), "mistaken-keys")
        inside, outside, count, rate = mistaken, inside, mistaken.count(), LATER_RATE
    return levels


def listed_by(levels: list[Filter]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells which keys of the corpus are listed."""

    def look_up(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        listed, open_ = np.zeros(len(one), bool), np.arange(len(one))
        for k, bloom in enumerate(levels):
            # Who passes a filter belongs to the side that it holds, unless a later one says otherwise.
            open_ = open_[bloom.has(one[open_], two[open_])]
            listed[open_] = k % 2 == 0
        return listed

    return look_up


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _keys(rules: Column, verdicts: Column) -> Column:
    """Two hashes for each pair of a rule and a verdict."""
    text = F.flatten(F.transform(rules, lambda r: F.transform(verdicts, lambda v: F.struct(r.alias("rule"), v.alias("verdict")))))
    return F.transform(text, lambda k: F.struct(k["rule"].alias("rule"), k["verdict"].alias("verdict"), F.xxhash64(k["rule"], k["verdict"]).alias("one"), F.xxhash64(F.lit(1), k["verdict"], k["rule"]).alias("two")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns rule (a host, then the beginning of a path) and verdict. A rule fits its
    host and all subdomains. The longest one wins, and of two verdicts for one rule the later in the
    alphabet. Where none fits, or the url is null or no url, rule is null and the verdict
    ``UNLISTED``. Columns with those names are replaced; null rules are ignored. Repeated rows are
    judged alike and all stay; an empty table gives an empty table.
    """
    rules = rules.filter("rule is not null and verdict is not null").select("rule", "verdict")
    rule_host, rule_path = F.regexp_extract("rule", "^[^/]*", 0), F.regexp_extract("rule", "^[^/]*(.*)$", 1)
    # A rule can only equal a url's last host labels and first characters of the path, in such numbers.
    shapes = rules.select(F.size(F.split(rule_host, r"\.")).alias("labels"), F.length(rule_path).alias("chars")).distinct().collect()
    verdicts = F.array(*[F.lit(r.verdict) for r in rules.select("verdict").distinct().collect()]).cast("array<string>")
    host, path = host_and_path(F.col(f"`{url_column}`"))
    out = pages.withColumn("host", host).withColumn("path", path)
    fits = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)) for s in shapes]).cast("array<string>"))
    keys = free_name(out, "keys", "rule", "verdict")
    asked = out.withColumn(keys, _keys(fits, verdicts))

    universe = asked.select(F.explode(keys).alias("k")).select("k.one", "k.two")
    listed = rules.select(F.explode(_keys(F.array("rule"), F.array("verdict"))).alias("k")).select("k.one", "k.two")
    look_up = listed_by(cascade(listed, universe))

    @F.arrow_udf("array<boolean>")
    def is_listed(one: pa.Array, two: pa.Array) -> pa.Array:
        flat = look_up(one.flatten().to_numpy(), two.flatten().to_numpy())
        return pa.ListArray.from_arrays(pa.array(one.offsets.to_numpy() - one.offsets[0].as_py()), pa.array(flat))

    known = free_name(asked, "known", "rule", "verdict")
    asked = asked.withColumn(known, is_listed(F.col(keys)["one"], F.col(keys)["two"]))
    own = F.filter(F.arrays_zip(F.col(keys).alias("k"), F.col(known).alias("in")), lambda x: x["in"])
    best = F.array_max(F.transform(own, lambda x: F.struct(F.length(x["k"]["rule"]).alias("length"), x["k"]["rule"].alias("rule"), x["k"]["verdict"].alias("verdict"))))
    judged = asked.withColumn(known, best)
    return judged.withColumn("rule", F.col(known)["rule"]).withColumn("verdict", F.coalesce(F.col(known)["verdict"], F.lit(UNLISTED))).drop(keys, known)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits its url and the verdict."""
    rules = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in RULES])).alias("r")).select("r.*")
    return judge_urls(tables.load(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
