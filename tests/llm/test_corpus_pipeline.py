"""The pipeline on small made-up documents whose fate is known."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    r = random.Random(6)
    text = lambda n: " ".join(f"{r.choice('abcdefghé')}{r.randrange(9999)}" for _ in range(n))
    clean, near, passage, item = text(300), text(400), text(90), text(30)
    docs = {
        1: clean,
        2: "short",
        3: None,
        4: "the same line\n" * 100,
        5: near,
        6: near + " end",
        7: near,
        8: f"{text(100)} {passage} {text(100)}",
        9: f"{text(100)} {passage} {text(100)}",
        10: f"{text(100)} {item} {text(100)}",
    }
    rows = [(i, t, "xx", "made-up", len(t or "")) for i, t in docs.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[0]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {x.doc_id: x.text for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 5, 8, 9}
    assert (out[1], out[5], out[8]) == (clean, near, docs[8])
    assert passage[10:-10] not in out[9] and len(out[9]) < len(docs[9]) - len(passage.encode()) + 60


def test_repeated_passages_go_however_short_their_words(spark, tmp_path):
    """51 words repeat, here of one letter each; 50 words may, and so may passages that only touch."""
    r = random.Random(7)
    text = lambda n, letters=5: " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(letters)) for _ in range(n))
    long, short, left, right = text(51, 1), text(50, 1), text(30), text(30)
    parts = {1: (long, short), 2: (left, "between"), 3: (right, "other"), 4: (long.replace(" ", "\n", 9), short), 5: (left, right)}
    around = {i: (text(40), text(40), text(40)) for i in parts}
    docs = {i: f"{a} {x} {b} {y} {c}" if i < 5 else f"{a} {x} {y} {b} {c}" for (i, (x, y)), (a, b, c) in zip(parts.items(), around.values(), strict=True)}
    df = spark.createDataFrame([(i, t, len(t)) for i, t in docs.items()], "doc_id long, text string, n_chars long")
    got = {x.doc_id: x.text for x in corpus_pipeline.cut_repeated_strings(spark, df, str(tmp_path)).collect()}
    a, b, c = around[4]
    assert got == docs | {4: f"{a}  {b} {short} {c}"}


def test_every_stage_takes_odd_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, Verdict int"
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df = spark.createDataFrame([(None, None, None, None, None, "k", 1), (1, "", "x", None, 3, None, 2), (1, "", "x", None, 3, None, 2)], schema)
    for _, stage in corpus_pipeline.STAGES:
        for docs in (df, df.limit(0)):
            got = stage(spark, docs, str(tmp_path))
            assert stage is corpus_pipeline.encode_texts or got.columns == df.columns
            assert got.count() <= docs.count()
