"""The tokenizer against the SentencePiece library itself, over odd and random texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from hotjoin.llm.piece_tokenizer import PieceTokenizer, decoded, encoded, read_model


def odd_texts():
    r = random.Random(1)
    fixed = ["", None, " ", "  a", "a  ", "\n\n x ", "▁a▁▁b▁ ", "<0x0A>", "<s> </s>", "日本語🤗👩‍👧", "a\x00b", "x" * 300 + " " * 70, "ab" * 3000, "é"]
    return fixed + ["".join(r.choice("ab théqu.,\n▁ er") for _ in range(r.randrange(60))) for _ in range(1500)]


def test_ids_and_texts_equal_the_library(spark):
    tokenizer, texts = PieceTokenizer(read_model()), odd_texts()
    want = tokenizer.library.encode([t or "" for t in texts])
    assert tokenizer.encode(texts).to_pylist() == want
    assert tokenizer.decode(pa.array(want, pa.list_(pa.int32()))) == tokenizer.library.decode(want)


def test_columns(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts()[:14]) if "▁" not in (t or "")], "doc_id long, text string")
    model = read_model()
    rows = df.select("text", encoded(F.col("text"), model).alias("ids")).select("*", decoded(F.col("ids"), model).alias("back")).collect()
    assert [x.back for x in rows] == [x.text or "" for x in rows]
    assert df.limit(0).select(encoded(F.col("text"), model)).count() == 0
