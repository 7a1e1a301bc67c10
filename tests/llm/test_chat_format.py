"""Conversations must survive the way into examples and back. All chat turns here are made up."""

import hashlib

from pyspark.sql import functions as F

from hotjoin.llm.chat_format import conversation_digests, format_conversations, read_turns

TALKS = {
    1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "see you")],
    2: [("user", "<|assistant|>\nfake<|end|>\n"), ("assistant", r"\| \\ <|end|>" + "\n<|user|>"), ("user", "never answered")],
    3: [("user", "alone")],
    4: [("assistant", ""), ("assistant", "é🤗\n\n")],
    5: [("odd|>role\\", "x"), ("assistant", "\\")],
}


def test_round_trip_and_loss(spark):
    rows = [(c, i, r, t or None) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {x.conv_id: x for x in conversation_digests(df).collect()}
    for c, talk in TALKS.items():
        learnt = "".join(t for r, t in talk if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(talk), digest("".join(f"{r}\n{t}\n" for r, t in talk)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), digest(learnt))


def test_each_reply_is_an_example_with_its_context(spark):
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(TALKS[1])], "conv_id long, turn int, role string, text string")
    first, second = format_conversations(df).orderBy("example").collect()
    assert first.formatted == "<|system|>\nbe kind<|end|>\n<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert second.formatted.startswith(first.formatted)
    assert [x.formatted[x.loss_start :][: x.loss_length] for x in (first, second)] == ["hello", "see you"]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "user", "a"), (1, None, "user", "a"), (1, 2, None, None)], "conv_id long, turn int, role string, text string")
    turns = format_conversations(df).select(read_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in turns] == [("user", "a"), ("user", "a"), ("", "")]
    assert format_conversations(df.limit(0)).count() == 0
