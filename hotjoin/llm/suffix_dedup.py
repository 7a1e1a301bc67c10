"""Remove byte strings that occur more than once, found by refining suffix buckets.

A suffix array is built here only as far as it is needed: suffixes are equal if their first
``length`` bytes are. Every position starts in a bucket named by its first byte and is refined with
the bucket identifier at a later offset, reusing what the last round found, until buckets stand for
``length`` bytes. Buckets are named by content, so tasks refine alone and a shuffle only counts their
members: first those of chosen long grams, whose single members leave, then those of whole strings.
"""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotjoin.llm.common import free_name
from hotjoin.llm.repeats import Passages, covered, with_repeats
from hotjoin.llm.substring_dedup import word_passages
from hotjoin.sources import tables

#: Share of a string that its chosen gram takes. Longer grams leave fewer strings to compare one by
#: one; shorter ones leave fewer grams.
GRAM_SHARE = 0.64

RESULT = "content binary, n_bytes long, n_removed long, spans array<struct<begin:int,end:int>>"


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _few_words(content: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which strings of ``length`` bytes hold fewer than ``words`` words with white space on both sides."""
    blank = (content == 32) | ((content >= 9) & (content <= 13))
    ended = np.cumsum(np.concatenate(([False], blank[1:] & ~blank[:-1])))
    # A word that has begun before the string, or with it, is not known to be whole.
    return ended[length - 1 :] - ended[: len(ended) - length + 1] - ~blank[: len(blank) - length + 1] < words


def _cut_bytes(content: bytes, runs: list, length: int, words: int | None) -> np.ndarray:
    """Which bytes lie in a repeated string, or in a repeated passage from its first word to its last."""
    cut = covered([r for r in runs if r["kind"] == 0], length, len(content))
    if passages := [r for r in runs if r["kind"] == 1]:
        places = np.array([m.span() for m in re.finditer(rb"\S+", content)])
        repeated = covered(passages, words, len(places))
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
        for first, end in edges.tolist():
            cut[places[first, 0] : places[end - 1, 1]] = True
    return cut


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400, words: int | None = None, keep_first: bool = False, whole_characters: bool = False, out: str = "deduped") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    With ``words``, passages of so many words that occur elsewhere go too, however few bytes they have
    and whatever white space stands between their words. Strings that hold such a passage are then cut
    from their first whole word to their last, so a part of a word that is alike at an end stays.

    Texts are taken as UTF-8 and strings never cross texts; they are judged on the input. With
    ``keep_first``, the occurrence with the smallest id and position stays. Adds the struct ``out``:
    the bytes left, the numbers of bytes in the input and removed, and the removed spans. A cut may
    fall within a character; with ``whole_characters``, what is left of it goes too.

    A null text counts as empty; a repeated row is a copy like any other, but with ``keep_first`` rows
    equal in id and text both stay; a column that is already named ``out`` is replaced; an empty table
    gives an empty table.
    """
    runs = free_name(docs, "runs", out)
    kinds = [Passages(_bytes, length, max(1, round(GRAM_SHARE * length)))]
    if words:
        # Strings of that many words repeat only if the words do, so they need no search of their own.
        kinds = [replace(kinds[0], wanted=lambda content: _few_words(content, length, words)), word_passages(words)]
    found = with_repeats(docs, id_column, text_column, kinds, keep_first, runs)

    @F.arrow_udf(RESULT)
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, runs_of in zip(texts.to_pylist(), repeats.to_pylist(), strict=True):
            content, cuts = (text or "").encode(), []
            if runs_of:
                edges = np.flatnonzero(np.diff(_cut_bytes(content, runs_of, length, words), prepend=False, append=False))
                cuts = [{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            bounds = [0, *(x for c in cuts for x in (c["begin"], c["end"])), len(content)]
            left = b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
            if cuts and whole_characters:
                left = left.decode("utf-8", "ignore").encode()
            rows.append({"content": left, "n_bytes": len(content), "n_removed": len(content) - len(left), "spans": cuts})
        span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("content", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(span))]))

    return found.withColumn(out, cut(F.col(f"`{text_column}`"), F.col(runs))).drop(runs)


def string_dedup(spark, folder: str) -> DataFrame:
    """Every document with the bytes and spans cut as repeats and a digest of the bytes left."""
    deduped = remove_repeated_strings(tables.load(spark, folder, "documents").select("doc_id", "text"))
    return deduped.select("doc_id", "deduped.n_bytes", "deduped.n_removed", F.size("deduped.spans").cast("long").alias("n_spans"), F.sha2("deduped.content", 256).alias("kept_sha256"))
