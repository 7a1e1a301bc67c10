"""Url rules, shards, licenses and benchmark leaks against plain Python over small made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hotjoin.llm import decontamination, url_filter
from hotjoin.llm.decontamination import find_leaks
from hotjoin.llm.license_scan import NOTICES, find_licenses
from hotjoin.llm.license_texts import TEXTS
from hotjoin.llm.sharding import deal_to_shards
from hotjoin.llm.url_filter import RULES, judge_urls


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(r), r, v) for r, v in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[len(r.split("/")[0]) :])]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


@pytest.mark.parametrize("many", [False, True])
def test_urls_match_plain_rules(spark, many):
    r = random.Random(4)
    part = lambda: r.choice(["com", "net", "example", "www", "EN", "blog", "ü"])
    rules = [(f"{'.'.join(part().lower() for _ in range(r.randrange(1, 4)))}/{part()[: r.randrange(4)]}", r.choice(["allow", "block"])) for _ in range(300)] if many else list(RULES)
    urls = [None, "", "no url", "://", "http://com", "https://COM/", "http://example.com/en/?x=/net/es/", "a://b://example.com/en/", "http://xexample.com/en/", "http://www.example.com/en/a#b", "http://x.net/fr/"]
    urls += [f"http://{'.'.join(part() for _ in range(r.randrange(1, 5)))}{r.choice(['', '/', '/' + part() + '/', '?q', '#/en/'])}" for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, keys string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in got} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert {x["keys"] for x in got} == {"mine"}


def test_no_pages_or_no_rules(spark):
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).select(F.xxhash64("id").alias("one"), F.xxhash64("id", "id").alias("two"), "id")
    levels = url_filter.cascade(keys.filter("id % 50 = 0").select("one", "two"), keys.select("one", "two"))
    rows = keys.toPandas()
    assert (url_filter.listed_by(levels)(rows.one.to_numpy(), rows.two.to_numpy()) == (rows.id % 50 == 0)).all()
    assert len(levels) > 1


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 500])
def test_shards_are_even_gapless_and_reproducible(spark, monkeypatch, rows):
    monkeypatch.setattr("hotjoin.llm.sharding.BUCKET_ROWS", 40)
    df = spark.range(rows).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit("text").alias("text"), F.lit(1).alias("slot"), F.lit("mine").alias("order"))
    shards = {}
    for x in deal_to_shards(df, ["doc_id", "text"], 24).collect():
        shards.setdefault(x.shard, []).append(x.slot)
    sizes = [len(shards.get(s, [])) for s in range(24)]
    assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    ids = lambda d: {x.doc_id: (x.shard, x.slot) for x in deal_to_shards(d, ["doc_id", "text"], 24).collect() if x.doc_id is not None}
    assert ids(df) == ids(df.repartition(7))


def test_licenses_match_a_search_at_every_word(spark):
    r = random.Random(8)
    filler = lambda n: " ".join(r.choice(["the", "work", "under", "MIT", "license", "dog"]) for _ in range(n))
    texts = [None, "", "MIT", "Released under the MIT License", *(f"{filler(r.randrange(90))}. {r.choice(list(NOTICES.values()))}\n{filler(r.randrange(60))}" for _ in range(60))]
    edited = NOTICES["MPL-2.0"].replace("This Source", "The source")
    texts += [f"{filler(30)} {edited} {filler(9)} {NOTICES['MIT'].upper()}"]
    plain = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda t: {tuple(t[i : i + 5]) for i in range(len(t) - 4)}
    want = set()
    for i, t in enumerate(texts):
        places = {}
        for name, notice in NOTICES.items():
            words, own = plain(t), grams(plain(notice))
            for at in range(len(words)):
                share = len(own & grams(words[at : at + len(plain(notice))])) / len(own)
                if share >= 0.8:
                    places.setdefault(at + (share < 1), []).append((share, name))
        full = {n for found in places.values() for s, n in found if s == 1}
        want |= {(i, n) for n in full}
    got = {(x.id, x.license): x for x in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert want <= set(got)
    assert {k for k in got if got[k].containment == 1} == want
    assert (len(texts) - 1, "MPL-2.0") in got and len(got) == len(want) + 1
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_texts_and_headers_are_found_with_small_edits(spark):
    """Each text names its own license only, also if a holder's name or a few words differ."""
    edit = lambda t: t.replace("copyright holder nor", "Example Society nor").replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD")
    texts = [(name, f"Copyright 2020 Example. This library {edit(t)} Some more words follow here.") for name, given in TEXTS.items() for t in given]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert sorted((x.id, x.license) for x in find_licenses(df).collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_tiles_cover_reordered_passages(spark, monkeypatch):
    item = [f"w{i}" for i in range(40)]
    other = [f"o{i}" for i in range(30)]
    noise = [f"n{i}" for i in range(100)]
    docs = {
        1: noise + item + noise,
        2: item[20:] + noise + item[:20],
        3: item[:20] + noise,
        4: item[:3] + noise + item[3:7],
        5: [w.upper() + "," for w in item] + other,
        6: other[::-1],
        7: item[:18] + ["edited"] + item[19:],
    }
    rows = [(i, " ".join(t)) for i, t in docs.items()] + [(8, None), (9, ""), (None, " ".join(item))]
    items = [(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")]
    df, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {(x.id, x.item_id): (round(x.coverage, 3), x.n_tiles) for x in find_leaks(df, bench).collect()}
    want = {(1, 1): (1, 1), (2, 1): (1, 2), (5, 1): (1, 1), (5, 2): (1, 1), (7, 1): (0.975, 2), (None, 1): (1, 1)}
    assert found() == want
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    assert found() == want
    assert find_leaks(df.limit(0), bench).count() == find_leaks(df, bench.limit(0)).count() == 0


def test_tiles_don_t_overlap():
    r = random.Random(3)
    for _ in range(200):
        a, b = ([r.choice("abc") for _ in range(r.randrange(30))] for _ in range(2))
        words = [decontamination.plain_words(" ".join(x)) for x in (a, b)]
        found = decontamination.tiles(*words, 3)
        for side, text in ((0, a), (1, b)):
            assert max(Counter(t[side] + k for t in found for k in range(t[2])).values(), default=1) == 1
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in found)
        left = [[x if not any(t[s] <= i < t[s] + t[2] for t in found) else f"{s}{i}" for i, x in enumerate(text)] for s, text in ((0, a), (1, b))]
        assert not {tuple(left[0][i : i + 3]) for i in range(len(a) - 2)} & {tuple(left[1][i : i + 3]) for i in range(len(b) - 2)}
