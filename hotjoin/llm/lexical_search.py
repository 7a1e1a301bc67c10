"""Rank a collection's documents for each of a list of items, exactly, by the terms that they share.

A document's score adds up, over the item's terms, how rare a term is times how much it weighs in the
document. Items form a tree, and so do the documents that a task reads at once. Each node holds the
greatest value per term of all below it, so the score of two nodes bounds the scores of every item and
document below them. If that is less than the weakest score that its items still need, both batches are
done without a look at their members.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotjoin.llm.common import stored
from hotjoin.sources import tables

#: Children of a node.
FAN = 8

#: Item text that is searched for in one pass, in characters. More items take several passes, so what is
#: sent to the workers stays bounded.
BLOCK_CHARS = 4_000_000

_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

Batches = Iterator[pa.RecordBatch]


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode().lower().translate(_SEPARATORS).split() if text else []


class Level:
    """Nodes of a tree as sparse rows: terms and, for each, a value."""

    def __init__(self, sizes: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        self.edges = np.concatenate(([0], np.cumsum(sizes)))
        self.term, self.value = term, value

    def __len__(self) -> int:
        return len(self.edges) - 1

    def row(self, node: int) -> slice:
        return slice(self.edges[node], self.edges[node + 1])

    def parents(self) -> Level:
        """Nodes over every ``FAN`` neighbours, with the greatest value of each term below them."""
        node = np.repeat(np.arange(len(self)) // FAN, np.diff(self.edges))
        order = np.lexsort((self.term, node))
        node, term = node[order], self.term[order]
        first = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (term[1:] != term[:-1]))))
        return Level(np.bincount(node[first]), term[first], np.maximum.reduceat(self.value[order], first))

    def scores(self, nodes: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Scores of some nodes against a node of the other tree, given as a value for each term."""
        sizes = np.diff(self.edges)[nodes]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.edges[nodes] - begin, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.value[at] * other[self.term[at]], begin)


def tree(rows: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray) -> tuple[list[int], list[Level]]:
    """The order in which rows (terms, values; none empty) are put, and their levels up to a single node.

    Rows with the same most common and the same rarest term become neighbours, so that they share a node.
    """
    common = [int(t[weight[t].argmin()]) for t, _ in rows]
    rare = [int(t[weight[t].argmax()]) for t, _ in rows]
    order = np.lexsort((rare, common)).tolist()
    levels = [Level(np.array([len(rows[i][0]) for i in order]), *(np.concatenate([rows[i][part] for i in order]) for part in (0, 1)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].parents())
    return order, levels


class Ranking:
    """The best ``k`` documents so far for each item of a tree."""

    def __init__(self, items: list[Level], k: int, n_terms: int) -> None:
        self.items, self.k = items, k
        self.best: list[list[tuple[int, object]]] = [[] for _ in range(len(items[0]))]
        # What a score must reach to count, for each item, and the least of these below each node.
        self.weakest = [np.ones(len(level), np.int64) for level in items]
        self.values = np.zeros(n_terms, np.int64)
        self.compared = 0

    def add(self, ids: list[object], docs: list[Level]) -> None:
        """Rank the documents of a tree; ids: in its order."""
        self._visit(ids, docs, len(docs) - 1, 0, len(self.items) - 1, np.zeros(1, np.int64))

    def _visit(self, ids: list[object], docs: list[Level], high: int, doc: int, level: int, nodes: np.ndarray) -> None:
        """Compare a node of the documents with some of the items, then what is below those that may count."""
        row = docs[high].row(doc)
        self.values[docs[high].term[row]] = docs[high].value[row]
        scores = self.items[level].scores(nodes, self.values)
        self.values[docs[high].term[row]] = 0
        open_ = scores >= self.weakest[level][nodes]
        nodes, scores = nodes[open_], scores[open_]
        if not len(nodes):
            return
        if not high and not level:
            self._keep(ids[doc], nodes, scores)
            return
        if level:
            nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes = nodes[nodes < len(self.items[level - 1])]
        below = range(doc * FAN, min(doc * FAN + FAN, len(docs[high - 1]))) if high else [doc]
        for child in below:
            self._visit(ids, docs, max(high - 1, 0), child, max(level - 1, 0), nodes)

    def _keep(self, doc: object, items: np.ndarray, scores: np.ndarray) -> None:
        self.compared += len(items)
        for item, score in zip(items.tolist(), scores.tolist(), strict=True):
            best = self.best[item]
            insort(best, (-score, doc))
            del best[self.k :]
            if len(best) == self.k:
                self.weakest[0][item] = -best[-1][0]
        for level in range(1, len(self.items)):
            items = np.unique(items // FAN)
            for node in items.tolist():
                self.weakest[level][node] = self.weakest[level - 1][node * FAN : node * FAN + FAN].min()


def _counts(numbers: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """A function that counts the numbered terms of documents."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            ids, totals, found, times = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                if words := terms(text.as_py()):
                    mine = {numbers[t]: n for t, n in Counter(words).items() if t in numbers}
                    ids.append(i)
                    totals.append(len(words))
                    found.append(list(mine))
                    times.append(list(mine.values()))
            columns = [batch.column("id").take(pa.array(ids, pa.int64())), pa.array(totals, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return count


def _search(item_ids: pa.Array, order: list[int], items: list[Level], weight: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable[[Batches], Batches]:
    """A function that returns the best documents of a task for each item."""

    def search(batches: Batches) -> Batches:
        ranking = Ranking(items, k, len(weight))
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            rows = []
            for n, term, times in zip(*(batch.column(c).to_pylist() for c in ("n", "terms", "times")), strict=True):
                m, times = 25 + 75 * n * n_docs // n_terms, np.array(times)
                rows.append((np.array(term), 10**9 * times // (1000 * times + 8 * m)))
            if rows:
                places, docs = tree(rows, weight)
                ranking.add(batch.column("id").take(pa.array(places)).to_pylist(), docs)
        found = [(order[item], doc, -score) for item, best in enumerate(ranking.best) for score, doc in best]
        if found:
            item, doc, score = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), item_ids.take(pa.array(item)), pa.array(doc, kind), pa.array(score, pa.int64())], ["item", "item_id", "id", "score"])

    return search


def _ranked(texts: DataFrame, items: pa.Table, kinds: dict[str, str], k: int) -> DataFrame | None:
    """The ranking for items that fit in one pass; None if no document can score."""
    counts = [Counter(terms(t.as_py())) for t in items.column("text")]
    kept = [i for i, c in enumerate(counts) if c]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    docs = stored(texts.mapInArrow(_counts(numbers), f"id {kinds['id']}, n long, terms array<int>, times array<long>"), "term-counts")
    n_docs, n_terms = docs.agg(F.count("*"), F.sum("n")).first()
    if not n_docs or not kept:
        return None
    holding = np.zeros(len(numbers), np.int64)
    held = docs.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holding.tolist()])
    rows = []
    for i in kept:
        term = np.array([numbers[t] for t in counts[i]])
        rows.append((term, weight[term] * np.array(list(counts[i].values()))))
    order, levels = tree(rows, weight)
    search = _search(items.column("item_id").combine_chunks(), [kept[i] for i in order], levels, weight, n_docs, n_terms, k)
    found = docs.filter(F.col("id").isNotNull() & (F.size("terms") > 0))
    found = found.mapInArrow(search, f"item long, item_id {kinds['item_id']}, id {kinds['id']}, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each item.

    With N documents that hold a term, L terms in all of them, n terms in a document, and a term that
    ``df`` documents hold and this one ``tf`` times, m is ``25 + 75nN div L`` and the score the sum of
    ``floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000tf + 8m))`` over the item's terms, repeats
    included. Returns ``item_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores are ranked by
    ascending id. Null and empty texts score nothing. Documents without an id are counted but not ranked.
    Repeated documents and items are ranked each. Without documents or items there are no rows.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    items = items.select(F.col(f"`{item_column}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    kinds = {"id": texts.schema["id"].dataType.simpleString(), "item_id": items.schema["item_id"].dataType.simpleString()}
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_ranked(texts, items.filter(block == b).toArrow(), kinds, k) for b in range(blocks)]
    found = [f for f in found if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kinds['item_id']}, rank int, id {kinds['id']}, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(tables.load(spark, folder, "documents"), tables.load(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
