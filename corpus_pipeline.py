"""From raw documents to token ids: drop poor and doubled documents, cut repeated strings, drop what holds
benchmark items, and encode the rest.

Each stage works on all that the one before has kept, and its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotjoin.llm.common import free_name, row_key, stored
from hotjoin.llm.decontamination import find_leaks
from hotjoin.llm.piece_tokenizer import encoded_and_decoded, read_model
from hotjoin.llm.quality_rules import quality
from hotjoin.llm.simhash_dedup import near_duplicates
from hotjoin.llm.suffix_dedup import remove_repeated_strings
from hotjoin.sources import tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept; null and very short texts go."""
    verdict = free_name(docs, "verdict")
    return docs.withColumn(verdict, quality(F.col("text")).kept).filter(F.col(verdict)).drop(verdict)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; null ids come first."""
    key = free_name(docs, "key")
    first = near_duplicates(docs).groupBy("group").agg(F.min(F.struct("id", "key")).alias("first")).select(F.col("first.key").alias(key))
    keyed = docs.withColumn(key, row_key(["doc_id", "text"]))
    # A row that was given twice has one key.
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without what an earlier place holds too: strings of 400 bytes or more and
    passages of over 50 words. Null and empty texts stay as they are."""
    cut = free_name(docs, "cut")
    found = remove_repeated_strings(docs, words=51, keep_first=True, whole_characters=True, out=cut)
    text = F.when(F.col(cut).n_removed > 0, F.col(cut).content.cast("string")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark, those with a null or empty text among them."""
    key = free_name(docs, "key")
    leaks = find_leaks(docs, tables.load(spark, folder, "benchmark")).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, row_key(["doc_id", "text"])).join(leaks, key, "left_anti").drop(key)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text that they stand for. A null or empty text has no ids."""
    return docs.select("doc_id", encoded_and_decoded(F.col("text"), read_model()).alias("t")).select("doc_id", "t.ids", "t.text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = tables.load(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
