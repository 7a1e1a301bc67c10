"""Fill-in-the-middle examples against a plain version on whole strings."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from hotjoin.llm import fill_in_middle as fim


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not units or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_whole_strings(spark, monkeypatch):
    r = random.Random(3)
    texts = [None, "", " ", "a", "é", "x<P>y", "<<S", "\U0001f600" * 40, "word" * 5000, "a b\r\n c" * 3000]
    texts += ["".join(r.choice("abZ é\n<>PSM中\U0001f600") for _ in range(r.randrange(300))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (7, texts[7])]
    monkeypatch.setattr(fim, "framed", lambda t, f=fim.framed: f(t, 13 if len(t) < 1000 else 4099))
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], "doc_id long, text string, id string, units int")
    got = fim.examples(fim.frame_texts(docs)).withColumn("restored", fim.restored(F.col("output"), F.col("form")))
    want = [(i, *plain_example(i, t), sha(plain_example(i, t)[-1]), t or "") for i, t in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert fim.examples(fim.frame_texts(docs.limit(0))).count() == 0


def test_a_cut_reads_one_frame(monkeypatch):
    text = fim.framed("ab, " * 1000, 100)
    read = []
    monkeypatch.setattr(fim.zstandard, "decompress", lambda d, f=fim.zstandard.decompress: read.append(d) or f(d))
    assert fim.cut(text, 1501) == ((20, 2), 2002)
    assert read == [text["frames"][20]["data"]]


def test_markers_that_run_into_text_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for markers in [("aa", "b", "c"), ("<a", "b<", "c"), ("a", "a", "b"), ("", "a", "b")]:
        with pytest.raises(ValueError):
            fim.frame_texts(docs, markers=markers)
