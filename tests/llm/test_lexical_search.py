"""Lexical search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from hotjoin.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def every_score(docs, items, k):
    """Ranked rows by brute force; docs and items: pairs of id and text."""
    counted = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in plain_terms(text) if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])]
    return out


def made_up_texts(r, n, longest):
    words = [f"{a}{b}" for a in ("the", "É", "x9", "中", "Da") for b in range(60)]
    return [r.choice(" ,\n -").join(r.choice(words[: r.choice((20, 100, 300))]) for _ in range(r.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("chars", [2000, 10**6])
def test_matches_scoring_everything(spark, monkeypatch, chars):
    r = random.Random(8)
    texts = [None, "", "?!", "the0", *made_up_texts(r, 400, 60), " ".join(made_up_texts(r, 300, 60))]
    docs = [(2000 - i, t) for i, t in enumerate(texts + texts[50:60] * 9)] + [(None, texts[60]), (1900, texts[100]), (1900, texts[100])]
    items = [(1, None), (2, ""), (3, "nowhere"), (None, texts[70]), (5, texts[71]), (5, texts[71]), *enumerate(made_up_texts(r, 40, 30), 10), (99, texts[55] * 3)]
    monkeypatch.setattr(ls, "BLOCK_CHARS", chars)
    got = ls.rank_documents(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, every_score(docs, items, 10)))


def test_no_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert ls.rank_documents(some.limit(0), items).count() == 0
    assert ls.rank_documents(some, items.limit(0)).count() == 0
    assert ls.rank_documents(some, items).first()[:3] == (1, 1, 1)


def test_whole_batches_are_pruned():
    r = random.Random(1)
    weight = ls.np.array([100] * 20 + [5000] * 400)
    topic = lambda t: sorted({r.randrange(20) for _ in range(8)} | {20 + 20 * t + r.randrange(20) for _ in range(9)})
    row = lambda t, scale: (lambda x: (x, weight[x] if scale else ls.np.full(len(x), 500000)))(ls.np.array(topic(t)))
    _, items = ls.tree([row(i % 20, True) for i in range(60)], weight)
    order, docs = ls.tree([row(i % 20, False) for i in range(2000)], weight)
    ranking = ls.Ranking(items, 10, len(weight))
    ranking.add(order, docs)
    assert all(len(b) == 10 for b in ranking.best)
    assert ranking.compared < 60 * 2000 / 4
