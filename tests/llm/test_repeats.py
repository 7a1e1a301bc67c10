"""Repeated-passage removal against a brute-force search over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from hotjoin.llm import spans
from hotjoin.llm.substring_dedup import remove_repeated_passages
from hotjoin.llm.suffix_dedup import remove_repeated_strings


def brute(docs, window, keep_first):
    """Which units to keep of each (id, units)."""
    seen = {}
    for i, units in docs:
        for at in range(len(units) - window + 1):
            seen.setdefault(tuple(units[at : at + window]), []).append((i, at))
    out = []
    for i, units in docs:
        keep = [True] * len(units)
        for at in range(len(units) - window + 1):
            places = seen[tuple(units[at : at + window])]
            if (i, at) > min(places) if keep_first else len(places) > 1:
                keep[at : at + window] = [False] * window
        out.append((i, [u for u, k in zip(units, keep, strict=True) if k], keep.count(False)))
    return out


def made_up_texts(seed):
    """Texts of few distinct words with copied passages, near copies, repeats within a text and runs
    of one word; also null, empty and blank texts."""
    r = random.Random(seed)
    word = lambda: r.choice(["a", "é", "the", "of", "cat", "dog", "sea"]) + str(r.randrange(30))
    passages = [[word() for _ in range(r.randrange(5, 60))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [r.choice(passages) if r.random() < 0.5 else [word() for _ in range(r.randrange(30))] for _ in range(r.randrange(5))]
        tokens = [w for p in parts for w in p]
        if tokens and r.random() < 0.3:
            tokens[r.randrange(len(tokens))] = "edited"
        texts.append(r.choice([" ", "\n", " \t"]).join(tokens))
    return [*texts, None, "", " \n ", "x " * 50, "x " * 70, texts[0], texts[0], "long " + " ".join(word() for _ in range(3000))]


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    texts = made_up_texts(seed)
    df = spark.createDataFrame([(i * 7 % 1000, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in remove_repeated_passages(df.repartition(5), window=8).collect()}
    want = brute(sorted((i * 7 % 1000, (t or "").split()) for i, t in enumerate(texts)), 8, True)
    assert {i: (r.deduped.text, r.deduped.n_removed, r.runs) for i, r in got.items()} == {i: (" ".join(k), n, "mine") for i, k, n in want}


@pytest.mark.parametrize("keep_first", [False, True])
def test_strings_match_brute_force(spark, keep_first):
    texts = made_up_texts(3)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.deduped for r in remove_repeated_strings(df.repartition(5), length=40, keep_first=keep_first).collect()}
    want = brute([(i, (t or "").encode()) for i, t in enumerate(texts)], 40, keep_first)
    assert {i: (bytes(r.content), r.n_removed) for i, r in got.items()} == {i: (bytes(k), n) for i, k, n in want}
    assert all(sum(s.end - s.begin for s in r.spans) == r.n_removed for r in got.values())


def test_strings_and_passages_are_found_together(spark):
    """All that a repeated string or passage covers goes, but for parts of words at its ends."""
    texts = made_up_texts(4)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.deduped for r in remove_repeated_strings(df.repartition(5), length=40, words=9).collect()}
    contents = [(t or "").encode() for t in texts]

    def repeated(docs, window):
        windows = [[tuple(u[at : at + window]) for at in range(len(u) - window + 1)] for u in docs]
        count = Counter(w for ws in windows for w in ws)
        return [[at for at, w in enumerate(ws) if count[w] > 1] for ws in windows]

    strings, passages = repeated(contents, 40), repeated([c.split() for c in contents], 9)
    for i, content in enumerate(contents):
        places = [m.span() for m in re.finditer(rb"\S+", content)]
        by_words = {b for at in passages[i] for b in range(places[at][0], places[at + 8][1])}
        by_bytes = {b for at in strings[i] for b in range(at, at + 40)}
        cut = {b for s in got[i].spans for b in range(s.begin, s.end)}
        assert by_words <= cut <= by_words | by_bytes
        assert all(cut.issuperset(range(a, e)) for at in strings[i] for a, e in places if at < a and e < at + 40)


def test_long_texts_are_cut_into_overlapping_pieces(spark, monkeypatch):
    monkeypatch.setattr(spans, "PIECE", 100)
    assert sum(b - a - 7 for p in spans.pieces(spans.np.array([1000, 3, 8, 99]), 8) for _, a, b in p) == 993 + 1 + 92


def test_odd_rows(spark):
    """Null and repeated ids don't mix texts up; an empty table stays empty."""
    text = " ".join(str(i) for i in range(30))
    df = spark.createDataFrame([(None, text), (None, "other words"), (1, text), (1, text), (2, None)], "doc_id long, text string")
    kept = sorted((str(r.doc_id), r.deduped.text) for r in remove_repeated_passages(df).collect())
    assert kept == sorted([("1", ""), ("1", ""), ("2", ""), ("None", text), ("None", "other words")])
    assert remove_repeated_passages(df.limit(0)).count() == 0
    assert remove_repeated_strings(df.limit(0)).count() == 0
