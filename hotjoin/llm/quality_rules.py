"""Judge texts by how much of them repeats itself.

The hashes of word n-grams are rolled on from one length to the next, and the characters that lie in
copies of earlier n-grams or lines are measured against the text's own length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm.common import word_ids, words
from hotjoin.llm.spans import join_ids, mix
from hotjoin.sources import tables

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """A text is rejected if it is beyond any limit.

    Texts need ``least_words`` words, and at most ``repeat_percent`` per cent of their words may lie in
    3-word windows found twice or more. ``ngram_shares`` holds, per n-gram length, the largest share of
    word characters in n-grams that also start earlier; ``line_share`` is the same for lines, and
    ``symbol_share`` the largest number of symbols per word.
    """

    least_words: int = 50
    repeat_percent: int = 50
    ngram_shares: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    line_share: float = 0.20
    symbol_share: float = 0.10


def _inside(marked: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a marked n-gram."""
    edge = np.zeros(len(marked) + n, np.int32)
    edge[: len(marked)] += marked
    edge[n:] -= marked
    return np.cumsum(edge[:-1]) > 0


def _repeated(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams also start earlier in the text, and which occur twice or more."""
    order = np.argsort(ids, kind="stable")
    same = ids[order[1:]] == ids[order[:-1]]
    later = np.zeros(len(ids), bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return later, twice


def judge(text: str | None, limits: QualityLimits) -> dict[str, object]:
    """The measures of one text and the verdict on it."""
    tokens = words(text)
    n = len(tokens)
    # Characters per word: bytes that don't continue a character.
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    starts = np.cumsum([0, *map(len, tokens)])
    chars = np.diff(np.concatenate(([0], np.cumsum((joined & 0xC0) != 0x80)))[starts])
    total = int(chars.sum())
    symbols = sum(map((text or "").count, SYMBOLS.decode()))

    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in (text or "").split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(len(w.decode()) for w in words(line))
        elif words(line):
            seen.add(line)

    repeat_words, varied = 0, True
    single = ids = mix(word_ids(tokens))
    for length in range(2, min(max(3, *limits.ngram_shares), n) + 1):
        ids = join_ids(ids[:-1], single[length - 1 :])
        if length != 3 and length not in limits.ngram_shares:
            continue
        later, twice = _repeated(ids)
        if length >= 3 and not later.any():
            break  # nor does any longer n-gram repeat
        if length == 3:
            repeat_words = int(_inside(twice, length).sum())
        if length in limits.ngram_shares:
            varied = varied and int(chars[_inside(later, length)].sum()) <= limits.ngram_shares[length] * total
    base_failed = n < limits.least_words or 100 * repeat_words > limits.repeat_percent * n
    return {
        "n_words": n, "word_chars": total, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "base_failed": base_failed,
        "kept": not base_failed and varied and dup_line_chars <= limits.line_share * total and symbols <= limits.symbol_share * n,
    }


VERDICT = pa.struct([(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("base_failed", pa.bool_()), ("kept", pa.bool_())])


def quality(text: Column, limits: QualityLimits | None = None) -> Column:
    """A struct with the measures of a text column and ``kept``, the verdict.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. A null, empty or blank text
    has no words and is rejected. Every text is judged on its own, so repeated rows get equal results
    and an empty table stays empty.
    """
    limits = limits or QualityLimits()

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([judge(t, limits) for t in texts.to_pylist()], VERDICT)

    return measure(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and the verdict for every document."""
    docs = tables.load(spark, folder, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")
