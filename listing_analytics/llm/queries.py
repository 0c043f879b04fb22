"""Ready-made jobs over a folder of Parquet tables: documents, labels, benchmark and pages; the last two take their rows as an argument."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.llm import sharding
from listing_analytics.llm.chat_template import digests
from listing_analytics.llm.decontamination import benchmark_hits
from listing_analytics.llm.labels import fold, training_rows
from listing_analytics.llm.licenses import license_report
from listing_analytics.llm.line_chunks import without_repeated_chunks
from listing_analytics.llm.near_duplicates import near_duplicates
from listing_analytics.llm.quality import fit_quality, with_quality
from listing_analytics.llm.reply_trees import conversations
from listing_analytics.llm.site_style import main_texts
from listing_analytics.llm.tokens import encode_and_decode
from listing_analytics.llm.whitening import distance_from_identity, fit_whitening, whitened
from listing_analytics.workspace import run_folder

SHARDS = 8
#: Scores from here on count as the label.
THRESHOLD = 0.3
#: Folds of the labelled documents, and the one that is kept for testing, by label.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2
#: Components that whitened embeddings have at most.
COMPONENTS = 32


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates(spark, _table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document: where they stand, which licenses they name and how surely."""
    return license_report(_table(spark, folder, "documents"))


def shared_line_chunks_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of whole lines that an earlier document holds."""
    return without_repeated_chunks(spark, _table(spark, folder, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    sizes = sharding.slot_sizes(records, "doc_id", "size")
    path = run_folder(spark, "shards") + "/slot_map"
    sharding.store_map(spark, path, sharding.edited_map(sharding.new_map(sizes, SHARDS), sizes, SHARDS), sizes)
    placed = sharding.sharded(records, sharding.stored_map(spark, path), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a benchmark passage, and which items it holds."""
    hits = benchmark_hits(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = encode_and_decode(spark, _table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, learnt from the labelled ones outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = fit_quality(training_rows(documents, _table(spark, folder, "labels"), "quality", QUALITY_FOLDS, QUALITY_HELD_OUT))
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    scored = with_quality(spark, documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))


def whitened_components(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """The leading whitened components of `vectors` (vec_id and vector, an array of whole numbers), one row each.

    `deviation` is the squared distance from the mean times the squared number
    of rows; it is exact, and null if it doesn't fit 64 bits.
    """
    model = fit_whitening(vectors, "vector", COMPONENTS)
    n = F.lit(model.moments.rows).cast("long")
    sums = F.lit(model.moments.sums).cast("array<long>")
    offsets = F.zip_with("vector", sums, lambda x, total: F.try_subtract(F.try_multiply(n, F.coalesce(x, F.lit(0))), total))
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = whitened(vectors.withColumn("deviation", deviation), "vector", model)
    error = distance_from_identity(found, "whitened")
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place"))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def conversation_digests(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back: digests of its turns and of the text that trains a model.

    `turns` has conv_id, turn, role and text; each turn answers the one before
    it, and a null turn comes first.
    """
    placed = turns.select(F.col("conv_id").alias("tree"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("message"), "role", "text")
    before = F.lag("message").over(Window.partitionBy("tree").orderBy("message"))
    replies = placed.select("tree", "message").distinct().select("tree", "message", before.alias("parent"), F.lit(0).alias("score"))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(texts: pd.Series, trained: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([digests(text, [(span["start"], span["end"]) for span in spans]) for text, spans in zip(texts, trained, strict=True)])

    return conversations(spark, placed, replies).select(F.col("tree").alias("conv_id"), read_back("text", "trained").alias("read")).select("conv_id", "read.*")
