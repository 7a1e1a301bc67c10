"""Quality measures against plain counting."""

import random
import re

from pyspark.sql import functions as F

from hotjoin.llm.quality_rules import QualityLimits, judge, quality


def plain(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    inside = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    return {
        "n_words": len(tokens), "word_chars": sum(map(len, tokens)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside),
        "base_failed": len(tokens) < 50 or 100 * len(inside) > 50 * len(tokens),
    }


def test_measures_match_plain_counting():
    r = random.Random(2)
    texts = [None, "", " \n\n ", "a", "a b", "a a a a a a", "é\n\né\né \nb"]
    texts += ["".join(r.choice(["é", "the", "of", "#", "x$", " "]) + str(r.randrange(k)) + r.choice([" ", "\n", " ", "\t"]) for _ in range(r.randrange(150))) for k in (1, 3, 30) for _ in range(60)]
    for t in texts:
        got = judge(t, QualityLimits())
        assert {k: got[k] for k in plain(t)} == plain(t), t


def test_repetition_rejects_and_clean_text_stays(spark):
    clean = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"again{i}" for i in range(12))
    rows = [(1, clean), (2, f"{clean} {" ".join([passage] * 6)}"), (3, clean + "\none more line here" * 20), (4, None), (5, clean.replace(" ", " # "))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {x.doc_id: x.kept for x in df.select("doc_id", quality(F.col("text")).kept.alias("kept")).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert df.limit(0).select(quality(F.col("text"))).count() == 0
