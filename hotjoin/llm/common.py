"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotjoin.session import work_dir


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than space and tab to carriage return, in UTF-8."""
    return text.encode().split() if text else []


def word_ids(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def free_name(df: DataFrame, base: str, *others: str) -> str:
    """A column name like ``base`` that neither ``df`` nor ``others`` use, whatever the case."""
    taken = {c.lower() for c in (*df.columns, *others)}
    while base.lower() in taken:
        base += "_"
    return base


def row_key(columns: Iterable[str]) -> Column:
    """A 64-bit key that tells rows apart by the given columns, never null."""
    return F.xxhash64(*[x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
