"""Running keyword counts per text file as lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.text import contains_keyword
from listing_analytics.operators.lines import DEFAULT_KEYWORD
from listing_analytics.streaming.batches import batch_output, file_stream, read_batches


def keyword_counts_stream(lines: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Running totals per file: a stateful streaming aggregation.

    Counts are combined partially in each task and kept in the state
    store between batches.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(contains_keyword("value", keyword)).alias("matching"),
    )


def count_keyword_lines_as_they_arrive(
    spark: SparkSession, source: str, schema, folder: str, keyword: str = DEFAULT_KEYWORD, files_per_batch: int = 8
) -> DataFrame:
    """Keep per-file counts current as files of lines arrive; returns the latest counts.

    Each batch writes the files whose counts changed; the current count of
    a file is the one from its latest batch.
    """
    counts = keyword_counts_stream(file_stream(spark, source, schema, files_per_batch=files_per_batch), keyword)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_output(f"{folder}/counts", batch_id))

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return latest_counts(spark, f"{folder}/counts")


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest count of every file among the committed batches."""
    rows = read_batches(spark, folder)
    newest = Window.partitionBy("file_name").orderBy(F.col("batch").desc())
    return (
        rows.withColumn("rank", F.row_number().over(newest))
        .where(F.col("rank") == 1)
        .select("file_name", F.col("total").cast("bigint"), F.col("matching").cast("bigint"))
    )
