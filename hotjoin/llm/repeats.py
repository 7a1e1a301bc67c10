"""Find every passage of given lengths that occurs more than once in a collection of texts.

All windows of a text are far too many rows to shuffle. So each window gets an anchor, its gram with
the least hash, and neighbouring windows with one anchor form a run. Only runs are shuffled. A run
whose anchor turns up with the same surroundings everywhere is settled as a whole; only where the
surroundings of an anchor differ are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotjoin.llm import spans
from hotjoin.llm.common import free_name, row_key, stored

_SECOND = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``units`` turns a text (or null) into an array of unsigned units, ``window`` is the length of a
    passage in units, ``gram`` that of an anchor. ``wanted`` tells, by their units alone, which windows
    of a sequence count; without it, all do.
    """

    units: Callable[[str | None], np.ndarray]
    window: int
    gram: int
    wanted: Callable[[np.ndarray], np.ndarray] | None = None


def _ranks(ids: pa.Array) -> np.ndarray:
    """Order of the ids as integers, equal for equal ids; nulls come first."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="min").to_numpy()


def _settle(keys: list[np.ndarray], rank: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an earlier equal within this batch, and which are the first of several."""
    order = np.lexsort((begin, rank, *keys))
    same = np.ones(len(order) - 1, bool)
    for k in keys:
        same &= k[order[1:]] == k[order[:-1]]
    group = np.concatenate(([0], np.cumsum(~same)))
    head = order[np.concatenate(([True], ~same))][group]
    later, repeated = np.empty(len(order), bool), np.empty(len(order), bool)
    later[order] = (rank[order] != rank[head]) | (begin[order] != begin[head])
    repeated[order] = np.bincount(group)[group] > 1
    return later, repeated & ~later


def _table(batch: pa.RecordBatch, row: np.ndarray, kind: int, columns: dict[str, np.ndarray], rank: np.ndarray) -> pa.RecordBatch:
    """Rows for Spark. Entries settled here get a random first key, so that copies of one passage
    don't meet in one task."""
    names = list(columns)
    later, repeated = _settle([columns[k] for k in names[:2]], rank[row], columns["begin"])
    spread = spans.mix(columns[names[0]] + spans.mix((row << 32 | columns["begin"]).astype(np.uint64)))
    columns[names[0]] = np.where(later, spread, columns[names[0]])
    out = {"key": batch.column("key").take(pa.array(row)), "id": batch.column("id").take(pa.array(row)), "kind": pa.array(np.full(len(row), kind, np.int32))}
    for k, v in columns.items():
        out[k] = pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int32))
    return pa.RecordBatch.from_pydict(out | {"later": pa.array(later), "repeated": pa.array(repeated)})


def _runs(kinds: Sequence[Passages]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = _ranks(batch.column("id"))
            texts = batch.column("text").to_pylist()
            for kind, passages in enumerate(kinds):
                units = [passages.units(t) for t in texts]
                for piece in spans.pieces(np.array([len(u) for u in units]), passages.window):
                    row, first, last = (np.array(x) for x in zip(*piece, strict=True))
                    ends = np.cumsum(last - first)
                    joined = np.concatenate([units[i][a:b] for i, a, b in piece])
                    runs = spans.anchored_runs(joined, ends, passages.window, passages.gram, passages.wanted and passages.wanted(joined))
                    if not len(runs["begin"]):
                        continue
                    part = np.searchsorted(ends, runs["begin"], side="right")
                    begin = runs["begin"] - (ends - last)[part]
                    yield _table(batch, row[part], kind, {"anchor": runs["anchor"], "path": runs["path"], "begin": begin, "count": runs["count"]}, rank)

    return find


def _windows(kinds: Sequence[Passages]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = _ranks(batch.column("id"))
            texts, listed = batch.column("text").to_pylist(), batch.column("runs").to_pylist()
            for kind, passages in enumerate(kinds):
                parts, held = [], 0
                for i, (text, runs) in enumerate(zip(texts, listed, strict=True)):
                    own = [r for r in runs if r["kind"] == kind]
                    units = passages.units(text) if own else None
                    for r in own:
                        parts.append((i, r["begin"], r["count"], units[r["begin"] : r["begin"] + r["count"] + passages.window - 1]))
                        held += len(parts[-1][3])
                        if held > spans.PIECE:
                            yield compare(batch, kind, parts, rank)
                            parts, held = [], 0
                if parts:
                    yield compare(batch, kind, parts, rank)

    def compare(batch: pa.RecordBatch, kind: int, parts: list, rank: np.ndarray) -> pa.RecordBatch:
        w = kinds[kind].window
        units = np.concatenate([p[3] for p in parts]).astype(np.uint64)
        row, first, count = (np.repeat([p[k] for p in parts], [p[2] for p in parts]) for k in range(3))
        starts = np.cumsum([0, *(len(p[3]) for p in parts[:-1])])
        offset = np.arange(len(row)) - np.repeat(np.cumsum([0, *(p[2] for p in parts[:-1])]), [p[2] for p in parts])
        at = np.repeat(starts, [p[2] for p in parts]) + offset
        one = spans.refine(spans.mix(units), 1, w)[at]
        two = spans.refine(spans.mix(units ^ _SECOND), 1, w)[at]
        return _table(batch, row, kind, {"one": one, "two": two, "begin": first + offset, "count": np.ones(len(row))}, rank)

    return find


def _fate(keep_first: bool, *keys: str) -> tuple[Column, Column]:
    """Whether a row's stretch is a repeat, and whether the row is the first with its keys."""
    same = Window.partitionBy(*keys)
    place = F.struct("id", "begin")
    first = F.min(place).over(same).eqNullSafe(place) & ~F.col("later")
    copies = (F.count(F.lit(1)).over(same) > 1) | F.max("repeated").over(same)
    return F.col("later") | (copies & ~first if keep_first else copies), first


def with_repeats(docs: DataFrame, id_column: str, text_column: str, kinds: Sequence[Passages], keep_first: bool, out: str) -> DataFrame:
    """Add ``out``: the runs of windows that are repeats, as (kind, begin, count).

    ``kind`` is the place in ``kinds``; begin and count are in its units. Each kind is judged on the
    input, whatever the others find. With ``keep_first``, the first occurrence (by id, then position)
    is no repeat.

    Rows that are equal in id and text hold the same runs; with ``keep_first`` neither of them counts
    as the later one. The column is null where nothing repeats.
    """
    key = free_name(docs, "key", out)
    keyed = docs.withColumn(key, row_key([id_column, text_column]))
    plain = [F.col(key).alias("key"), F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")]
    texts = keyed.select(*plain)
    tail = f"key long, id {texts.schema['id'].dataType.simpleString()}, kind int"
    flags = "begin int, count int, later boolean, repeated boolean"
    run = ["kind", "begin", "count"]

    runs = texts.mapInArrow(_runs(kinds), f"{tail}, anchor long, path long, {flags}")
    repeat, first = _fate(keep_first, "anchor", "path")
    anchor = Window.partitionBy("anchor")
    differ = F.min("path").over(anchor) != F.max("path").over(anchor)
    runs = runs.select("key", *run, repeat.alias("repeat"), (differ & first).alias("open"))
    runs = stored(runs.filter("repeat or open"), "repeated-runs")

    listed = F.collect_list(F.struct(*run))
    unsettled = runs.filter("open").groupBy(F.col("key").alias(key)).agg(listed.alias(out))
    # Joined as at the end, so that one exchange of the texts serves both joins.
    windows = keyed.drop(out).join(unsettled, key).select(*plain, F.col(out).alias("runs"))
    windows = windows.mapInArrow(_windows(kinds), f"{tail}, one long, two long, {flags}")
    windows = windows.select("key", *run, _fate(keep_first, "one", "two")[0].alias("repeat"))

    repeats = runs.select("key", *run, "repeat").unionByName(windows).filter("repeat")
    repeats = repeats.groupBy(F.col("key").alias(key)).agg(listed.alias(out))
    kept = [c for c in keyed.columns if c.lower() != out.lower()]
    return keyed.select(*[f"`{c}`" for c in kept]).join(repeats, key, "left").drop(key)


def covered(runs: list | None, window: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of the given runs."""
    edge = np.zeros(length + 1, np.int64)
    if runs:
        begin = np.array([r["begin"] for r in runs])
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + np.array([r["count"] for r in runs]) + window - 1, -1)
    return np.cumsum(edge[:-1]) > 0
