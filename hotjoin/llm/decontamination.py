"""Find documents that hold passages of a benchmark, also if the passages were reordered.

Greedy string tiling: seeds, short runs of words that a document shares with a benchmark item, say which
pairs to compare. For each pair, the longest common passage that no tile covers yet becomes a tile, again
and again; candidates of one length are found by running Karp-Rabin hashes. The share of the item that
its tiles cover decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm import spans
from hotjoin.llm.common import row_key, stored, word_ids
from hotjoin.sources import tables

SEED_WORDS = 5
LEAST_COVERAGE = 0.8

#: Benchmark text that is compared with all documents in one pass, in characters. A larger benchmark
#: takes several passes, so what is sent to the workers stays bounded.
BLOCK_CHARS = 16_000_000

_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def plain_words(text: str | None) -> np.ndarray:
    """Word identifiers that don't depend on case or ASCII punctuation."""
    return word_ids((text or "").lower().encode().translate(_SEPARATORS).split())


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles of at least ``least`` words as (position in the item, position in the text, length)."""
    item, text = item.copy(), text.copy()
    found: list[tuple[int, int, int]] = []
    used = 0

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ours, theirs = (spans.refine(spans.mix(x), 1, length) for x in (item, text))
        return np.intersect1d(ours, theirs), ours, theirs

    low, high = least, min(len(item), len(text))
    while high >= low:
        # Part of a common passage is common too, so the greatest length can be halved for.
        a, b = low - 1, high
        while a < b:
            middle = (a + b + 1) // 2
            a, b = (middle, b) if len(common(middle)[0]) else (a, middle - 1)
        if a < low:
            break
        high = a
        shared, ours, theirs = common(a)
        places = {k: np.flatnonzero(theirs == k).tolist()[::-1] for k in shared.tolist()}
        free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
        for at in np.flatnonzero(np.isin(ours, shared)).tolist():
            options = places[int(ours[at])]
            while options and free_item[at : at + a].all():
                to = options.pop()
                if free_text[to : to + a].all():
                    free_item[at : at + a] = free_text[to : to + a] = False
                    found.append((at, to, a))
        # Words under a tile become unlike all others, so no later match runs through them.
        for words, free in ((item, free_item), (text, free_text)):
            gone = np.flatnonzero(~free)
            words[gone] = spans.mix(np.arange(used, used + len(gone), dtype=np.uint64))
            used += len(gone)
    return found


def _search(ids: pa.Array, texts: list[str | None], coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that compares documents with the given items."""
    items = [plain_words(t) for t in texts]
    grams = [spans.refine(spans.mix(w), 1, SEED_WORDS) if len(w) >= SEED_WORDS else w[:0] for w in items]
    seed = np.concatenate([np.zeros(0, np.uint64), *grams])
    owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(seed, kind="stable")
    seed, owner, place = seed[order], owner[order], place[order]

    def candidates(words: np.ndarray) -> list[int]:
        """Items whose shared seeds could cover enough of them."""
        mine = np.unique(spans.refine(spans.mix(words), 1, SEED_WORDS))
        low, high = np.searchsorted(seed, mine), np.searchsorted(seed, mine, side="right")
        hit = high > low
        if not hit.any():
            return []
        at = np.concatenate([np.arange(a, b) for a, b in zip(low[hit].tolist(), high[hit].tolist(), strict=True)])
        out = []
        for item in np.unique(owner[at]).tolist():
            reach = np.zeros(len(items[item]), bool)
            for k in range(SEED_WORDS):
                reach[place[at[owner[at] == item]] + k] = True
            if reach.sum() >= coverage * len(reach):
                out.append(item)
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, float, int]] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = plain_words(text)
                for item in candidates(words) if len(words) >= SEED_WORDS else []:
                    found = tiles(items[item], words, SEED_WORDS)
                    share = sum(n for _, _, n in found) / len(items[item])
                    if share >= coverage:
                        rows.append((i, item, share, len(found)))
            doc, item, share, count = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc, pa.int64())), batch.column("key").take(pa.array(doc, pa.int64())), ids.take(pa.array(item, pa.int64())), pa.array(share, pa.float64()), pa.array(count, pa.int32())],
                ["id", "key", "item_id", "coverage", "n_tiles"],
            )

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item whose tiles cover at least ``coverage`` of the item.

    Case and ASCII punctuation don't count. Returns the document's ``id`` and ``key`` (a hash of id and
    text, to find the row again), ``item_id``, ``coverage`` and ``n_tiles``; several tiles mean that
    the passage was reordered or edited. Items of fewer than ``SEED_WORDS`` words, null ones included,
    share no seed with any text and are never reported. Repeated documents and items are reported each;
    without documents or items there are no rows.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), row_key([id_column, text_column]).alias("key"), F.col(f"`{text_column}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_column}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, item_id {items.schema['item_id'].dataType.simpleString()}, coverage double, n_tiles int"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    results = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = texts.mapInArrow(_search(part.column("item_id").combine_chunks(), part.column("text").to_pylist(), coverage), schema)
        results.append(found if blocks == 1 else stored(found, "leaks"))
    leaks = results[0]
    for more in results[1:]:
        leaks = leaks.unionByName(more)
    return leaks


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it covers."""
    leaks = find_leaks(tables.load(spark, folder, "documents"), tables.load(spark, folder, "benchmark"))
    return leaks.select(F.col("id").alias("doc_id"), "item_id", "coverage", "n_tiles")
