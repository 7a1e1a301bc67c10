"""SimHash groups against comparing every pair of small made-up texts."""

import random

import numpy as np
import xxhash

from hotjoin.llm import simhash_dedup
from hotjoin.llm.components import components


def plain_fingerprint(text, shingle=3):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(tokens[i : i + shingle]) for i in range(max(1, len(tokens) - shingle + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, monkeypatch):
    r = random.Random(5)
    base = [[r.choice("ÉT the of Cat sea dog run".split()) + str(r.randrange(50)) for _ in range(400)] for _ in range(12)]
    texts = [None, "", " \n", "one", "two words", "Two words"]
    for _ in range(150):
        tokens = list(r.choice(base))
        for _ in range(r.randrange(3)):
            tokens[r.randrange(400)] = "edited"
        texts.append(" ".join(tokens))
    df = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    monkeypatch.setattr(simhash_dedup, "BLOCK", 3)
    got = {x.id: x for x in simhash_dedup.near_duplicates(df).collect()}
    prints = {1000 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: x.fp % (1 << 64) for i, x in got.items()} == prints
    root = {i: i for i in prints}
    for _ in range(50):
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: x.component_id for i, x in got.items()} == root
    assert len(set(root.values())) > 10


def test_close_pairs_for_several_radii():
    r = np.random.default_rng(1)
    left = r.integers(-(2**63), 2**63, 70)
    right = np.concatenate([left ^ (np.int64(1) << r.integers(0, 60)) ^ (np.int64(1) << r.integers(0, 60)) ^ extra for extra in (0, 1 << 61, 7 << 60)])
    for radius in range(7):
        want = {(i, j) for i, a in enumerate(left.tolist()) for j, b in enumerate(right.tolist()) if ((a ^ b) % (1 << 64)).bit_count() <= radius}
        assert set(zip(*map(np.ndarray.tolist, simhash_dedup.close_pairs(left, right, radius)), strict=True)) == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    got = {x.node: x.root for x in components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b c"), (3, "a b c"), (4, "")], "doc_id long, text string")
    assert sorted(map(str, ((x.id, x.component_id) for x in simhash_dedup.near_duplicates(df).collect()))) == sorted(map(str, [(None, 3), (None, 4), (3, 3), (3, 3), (4, 4)]))
    assert simhash_dedup.near_duplicates(df.limit(0)).count() == 0
