"""Cleans a table of documents and turns it into tokens, stage by stage.

``run(spark, folder)`` reads ``documents.parquet``, ``labels.parquet`` and
``benchmark.parquet`` in `folder`.  Each stage's result is written before the
next one reads it, so a lost executor or a new start costs one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.decontamination import benchmark_hits, without_spans
from listing_analytics.llm.labels import training_rows
from listing_analytics.llm.line_chunks import without_repeated_chunks
from listing_analytics.llm.near_duplicates import near_duplicates
from listing_analytics.llm.queries import THRESHOLD, TOXICITY_FOLDS, TOXICITY_HELD_OUT
from listing_analytics.llm.tokens import encode_and_decode
from listing_analytics.llm.toxicity import fit_toxicity, with_toxicity
from listing_analytics.workspace import run_folder


def _without_emptied(before: DataFrame, after: DataFrame) -> DataFrame:
    """`after` with its n_chars made right, without the texts of which nothing but white space was left over."""
    counted = after.withColumn("n_chars", F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return counted.where(~F.col("changed") | F.col("text").rlike(r"\S")).select(before.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that the toxicity model, learnt from the labelled ones, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(spark, training_rows(docs, labels, "toxic", TOXICITY_FOLDS, TOXICITY_HELD_OUT))
    return with_toxicity(spark, docs, model).where(F.col("toxicity") < THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages of whole lines that an earlier document holds; a document of nothing else goes."""
    return _without_emptied(docs, without_repeated_chunks(spark, docs).withColumn("changed", F.col("removed_lines") > 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return docs.join(near_duplicates(spark, docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out the words that stand in a benchmark passage; a document of nothing else goes."""
    hits = benchmark_hits(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    old = docs.withColumn("changed", F.xxhash64("text"))
    return _without_emptied(docs, without_spans(old, hits).withColumn("changed", F.col("changed") != F.xxhash64("text")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed, and the text that they decode to."""
    return encode_and_decode(spark, docs).select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder` and returns the tokens."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
