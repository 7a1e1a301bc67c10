"""Remove long word passages that occur earlier in the collection.

The texts form a De Bruijn graph: its edges are the windows of ``window`` words, and two edges meet
where they overlap. Stretches of the graph that every text walks through alike are compacted to one
path, told by an anchor and the path's identifier, and joined as one row; edges are compared one by
one only where paths branch. The coordinates of the source texts then say which occurrence is first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotjoin.llm.common import free_name, word_ids, words
from hotjoin.llm.repeats import Passages, covered, with_repeats
from hotjoin.sources import tables

#: Words of an anchor; a window of 20 words then holds 13 candidates.
ANCHOR_WORDS = 8

RESULT = "text string, n_words long, n_removed long"


def word_passages(window: int) -> Passages:
    """Passages of ``window`` words, whatever white space stands between them."""
    return Passages(lambda t: word_ids(words(t)), window, min(ANCHOR_WORDS, window))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, out: str = "deduped") -> DataFrame:
    """Cut every word that lies in a passage of ``window`` words which also starts earlier.

    Earlier means a smaller id, or the same text further to the front; null ids come first. Passages
    are judged on the input, not on what is left. Adds the struct ``out``: the words left, joined by
    one space, and the numbers of words in the input and removed. A null or empty text has no words;
    rows equal in id and text are treated alike and don't count as earlier than each other; a column
    that is already named ``out`` is replaced; an empty table gives an empty table.
    """
    runs = free_name(docs, "runs", out)
    found = with_repeats(docs, id_column, text_column, [word_passages(window)], True, runs)

    @F.arrow_udf(RESULT)
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, runs_of in zip(texts.to_pylist(), repeats.to_pylist(), strict=True):
            tokens = words(text)
            keep = np.flatnonzero(~covered(runs_of, window, len(tokens))).tolist() if runs_of else range(len(tokens))
            kept.append(b" ".join([tokens[i] for i in keep]).decode())
            total.append(len(tokens))
            removed.append(len(tokens) - len(keep))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return found.withColumn(out, cut(F.col(f"`{text_column}`"), F.col(runs))).drop(runs)


def passage_dedup(spark, folder: str) -> DataFrame:
    """Every document with the number of words cut as repeats and a digest of the words left."""
    deduped = remove_repeated_passages(tables.load(spark, folder, "documents").select("doc_id", "text"))
    return deduped.select("doc_id", "deduped.n_words", "deduped.n_removed", F.sha2("deduped.text", 256).alias("kept_sha256"))
