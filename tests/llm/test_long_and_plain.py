"""Operators on one very long text, and measures against the plainest way to work them out."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from hotjoin.llm import decontamination, sharding
from hotjoin.llm.chat_format import format_conversations
from hotjoin.llm.license_scan import find_licenses
from hotjoin.llm.license_texts import TEXTS
from hotjoin.llm.quality_rules import QualityLimits, judge, quality
from hotjoin.llm.simhash_dedup import near_duplicates
from hotjoin.llm.substring_dedup import remove_repeated_passages
from hotjoin.llm.suffix_dedup import remove_repeated_strings
from tests.llm.test_simhash_dedup import plain_fingerprint

SHARED = " ".join(f"s{i}" for i in range(60_000))
LONG = f"{' '.join(f'a{i}' for i in range(60_000))} A{SHARED}B {' '.join(f'b{i}' for i in range(60_000))}"


@pytest.fixture(scope="module")
def docs(spark):
    license_text = next(iter(TEXTS["MIT"]))
    return spark.createDataFrame([(1, f"{LONG} {license_text}"), (2, f"X{SHARED}Y")], "doc_id long, text string")


def test_repeats_in_long_texts(docs):
    passages = {r.doc_id: r.deduped for r in remove_repeated_passages(docs).collect()}
    # The first and last word differ.
    assert (passages[1].n_removed, passages[2].n_removed, passages[2].text) == (0, 59_998, "Xs0 s59999Y")
    clashing = docs.withColumns({c: F.lit("mine") for c in ("runs", "key", "kind", "deduped")})
    strings = {r.doc_id: r for r in remove_repeated_strings(clashing).collect()}
    assert {i: r.deduped.n_removed for i, r in strings.items()} == {1: len(SHARED), 2: len(SHARED)}
    assert bytes(strings[2].deduped.content) == b"XY" and {(r.runs, r.key, r.kind) for r in strings.values()} == {("mine",) * 3}


def test_finds_in_long_texts(spark, docs):
    assert [(r.id, r.license) for r in find_licenses(docs).collect()] == [(1, "MIT")]
    items = spark.createDataFrame([(7, " ".join(f"b{i}" for i in range(59_900, 60_000)))], "item_id long, text string")
    assert [(r.id, r.coverage) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 1.0)]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.id: r.fp % (1 << 64) for r in near_duplicates(docs).collect()} == {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.n for r in docs.select("doc_id", quality(F.col("text")).n_words.alias("n")).collect()} == {i: len(t.split()) for i, t in texts.items()}


def test_a_long_reply_is_learnt_whole(spark):
    # A made-up conversation.
    turns = spark.createDataFrame([(1, 0, "user", "Hello"), (1, 1, "assistant", LONG)], "conv_id long, turn int, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted[row.loss_start : row.loss_start + row.loss_length].startswith(LONG)


def test_sizes_and_checksums_of_shards(spark, scratch):
    texts = [None, "", "a", "é\n" * 1000, "a", "\U0001f600"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sharding.document_shards(spark, scratch).collect()
    want = {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == want
    assert sorted(24 * r.slot + r.shard for r in got) == list(range(len(texts)))


def plain_tiles(item, text, least):
    """Greedy tiling by comparing all places, longest matches first."""
    free = [[True] * len(item), [True] * len(text)]
    found = []
    for n in range(min(len(item), len(text)), least - 1, -1):
        for i in range(len(item) - n + 1):
            for j in range(len(text) - n + 1):
                if item[i : i + n] == text[j : j + n] and all(free[0][i : i + n]) and all(free[1][j : j + n]):
                    free[0][i : i + n] = free[1][j : j + n] = [False] * n
                    found.append((i, j, n))
    return found


def test_tiles_are_those_of_plain_greedy_tiling():
    r = random.Random(9)
    for _ in range(300):
        item, text = ([r.choice("abcd"[: r.randrange(2, 5)]) for _ in range(r.randrange(25))] for _ in range(2))
        words = [decontamination.plain_words(" ".join(x)) for x in (item, text)]
        assert decontamination.tiles(*words, 3) == plain_tiles(item, text, 3)


def plain_verdict(text, limits):
    """Whether a text keeps within all limits, by counting each n-gram."""
    words = (text or "").encode().split()
    size = lambda tokens: sum(len(w.decode()) for w in tokens)

    def inside(n, which):
        grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        return [w for k, w in enumerate(words) if any(which(grams, i) for i in range(max(0, k - n + 1), min(k + 1, len(grams))))]

    lines = (text or "").split("\n")
    return (
        len(words) >= limits.least_words
        and 100 * len(inside(3, lambda g, i: g.count(g[i]) > 1)) <= limits.repeat_percent * len(words)
        and all(size(inside(n, lambda g, i: g[i] in g[:i])) <= share * size(words) for n, share in limits.ngram_shares.items())
        and size(w for i, x in enumerate(lines) if x in lines[:i] for w in x.encode().split()) <= limits.line_share * size(words)
        and sum((text or "").count(c) for c in "#*$%&|<>") <= limits.symbol_share * len(words)
    )


def test_verdicts_match_plain_counting():
    r = random.Random(5)
    texts = [None, ""]
    for _ in range(250):
        tokens = [f"é{r.randrange(400)}" + "#" * (r.random() < 0.07) for _ in range(r.randrange(40, 90))]
        copy, at = r.randrange(14), r.randrange(30)
        tokens += tokens[at : at + copy]
        lines = [" ".join(tokens[i : i + 6]) for i in range(0, len(tokens), 6)]
        texts.append("\n".join(lines + lines[: r.randrange(4)]))
    verdicts = [judge(t, QualityLimits())["kept"] for t in texts]
    assert verdicts == [plain_verdict(t, QualityLimits()) for t in texts]
    assert 40 < sum(verdicts) < 200
