"""The price jobs, composed from the operators.

Main job: clean listings on eleven columns, derive age, min-max scale four
measures over all clean rows, split by a hash of the VIN, fit the elastic
net on the training rows, score the held-out rows, then validate,
de-duplicate and append new VINs to the predictions table.

Every step is a DataFrame transformation.  Only the scaling ranges (8
numbers), the fitted terms and a model's stored coefficients ever reach
the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators import cleaning, features, model, publish, tables
from listing_analytics.schema import PREDICTION_COLUMNS, PREDICTIONS_DDL, RAW_FEATURES, SCALED_FEATURES, SCALED_INPUTS
from listing_analytics.sources.files import read_listings_csv
from listing_analytics.workspace import run_folder

log = logging.getLogger(__name__)

SCALED_MODEL_ID = 1
RAW_MODEL_ID = 2


@contextmanager
def parsed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Keep `df` (clean, narrow rows) for the passes of one job, then release it.

    Parsing text measures is the costly part of cleaning; jobs that read
    the clean rows several times (ranges, fit, scoring) parse them once.
    Lost blocks are recomputed from the source, so executor loss is safe.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def clean_and_scale(listings: DataFrame, ranges: Mapping | None = None, extra=(), clean: DataFrame | None = None) -> DataFrame:
    """Rows clean on eleven columns with age and four scaled measures.

    Ranges default to those of all clean rows, training and test alike.
    Pass `clean` to reuse rows already cleaned by ``cleaning.clean_listings``.
    """
    if clean is None:
        clean = cleaning.clean_listings(listings, "eleven", extra=extra)
    return features.minmax_scale(clean, SCALED_INPUTS, ranges)


def clean_raw(listings: DataFrame) -> DataFrame:
    """Rows clean on the eight measures; identifiers may be null."""
    return cleaning.clean_listings(listings, "eight")


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the hashed VIN split."""
    return features.hash_split(rows, "vin")


def scored_test_rows(listings: DataFrame, terms: DataFrame, ranges: Mapping | None = None, extra=()) -> DataFrame:
    """Held-out clean rows scored with the stored scaled model."""
    _, test = split_rows(clean_and_scale(listings, ranges, extra))
    return model.score_with_terms(test, terms, SCALED_MODEL_ID, SCALED_FEATURES)


def raw_scored_test_rows(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Held-out rows clean on eight measures, scored with the stored raw model."""
    _, test = split_rows(clean_raw(listings))
    return model.score_with_terms(test, terms, RAW_MODEL_ID, RAW_FEATURES)


def fit_scaled(listings: DataFrame, **params):
    """Fit the scaled-feature model on the training rows.

    Returns the model and the clean, scaled rows it was fitted from.
    """
    rows = clean_and_scale(listings)
    train, _ = split_rows(rows)
    return model.fit_price_model(train, SCALED_FEATURES, **params), rows


def fit_raw(listings: DataFrame, **params):
    """Fit the raw-feature model on the training rows clean on eight measures."""
    rows = clean_raw(listings)
    train, _ = split_rows(rows)
    return model.fit_price_model(train, RAW_FEATURES, **params), rows


def publish_rows(
    spark: SparkSession,
    conformed: DataFrame,
    stored: DataFrame | None,
    target: str,
    run: str,
    order=("listing_id",),
    name: str | None = None,
) -> DataFrame:
    """Append the new valid VINs of `conformed` to the Parquet folder `target`.

    Rows appended to `target` by earlier runs count as stored, so a rerun
    appends nothing; so do those of the optional table `stored`.  The run folder receives, in one pass over the input, every
    checked row under ``checked/outcome=<accepted or reason>`` (the
    rejected ones are the quarantine).  The new rows are written once,
    straight into their own partition ``<target>/run=<name>``, named after
    the run folder by default: it did
    not exist when the stored VINs were listed, so appending cannot change
    what this run compares against.  Returns the appended rows as written.
    """
    checked = f"{run}/checked"
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    kept = dict.fromkeys(["vin", "make_name", "model_name", "prediction", "price", "difference", "predictors", "age", *order])
    staged = conformed.select(*kept, "reject_reason", outcome.alias("outcome"))
    staged.write.partitionBy("outcome").parquet(checked)
    # The schema is given so a batch with no rows reads back as empty.
    accepted = spark.read.schema(staged.schema).parquet(checked).where(F.col("outcome") == "accepted").drop("outcome")
    known = [t.select("vin") for t in (stored, _existing(spark, target)) if t is not None]
    current = reduce(DataFrame.unionByName, known) if known else None
    name = name or run.rstrip("/").rsplit("/", 1)[-1].replace("=", "-")
    appended = f"{target}/run={name}"
    # The VIN column of the staged rows is a cheap source of the batch's keys.
    publish.publishable_rows(accepted, current, order, batch_keys=accepted.select("vin")).write.parquet(appended)
    return spark.read.parquet(appended)


def create_predictions_table(spark: SparkSession, target: str, rows: DataFrame | None = None) -> None:
    """Create a predictions table, with its column types, in the folder `target`; one that exists stays as it is.

    It starts with `rows`, which count as run 0, or empty.
    """
    if not tables.has_data(spark, target):
        first = spark.createDataFrame([], PREDICTIONS_DDL) if rows is None else rows.select(*PREDICTION_COLUMNS)
        first.write.parquet(f"{target}/run=0")


def next_run(spark: SparkSession, target: str) -> int:
    """The number after that of the newest run folder in `target`, whether or not that run appended anything."""
    place = spark._jvm.org.apache.hadoop.fs.Path(target)
    names = [status.getPath().getName() for status in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]
    return 1 + max((int(name[4:]) for name in names if name.startswith("run=") and name[4:].isdigit()), default=0)


def train_and_publish(
    spark: SparkSession, listings: DataFrame, target: str | None = None, stored: DataFrame | None = None, random: bool = False
) -> DataFrame:
    """Main job: fit on the training listings and append the held-out ones' predictions to a standing table.

    `target` is the table's folder, created on first use; by default each
    run starts a new one.  VINs in it, or in the optional table `stored`, are
    not appended again.  `random` splits the rows at random instead of by a
    hash of the VIN.  Returns the appended rows; ``predictions_table`` reads
    the whole table.
    """
    run = run_folder(spark, "train_score_publish")
    target = target or f"{run}/predictions"
    create_predictions_table(spark, target)
    with parsed_once(cleaning.clean_listings(listings, "eleven")) as clean:
        rows = clean_and_scale(None, clean=clean)
        train, test = features.random_split(rows, (0.7, 0.3)) if random else split_rows(rows)
        fitted = model.fit_price_model(train, SCALED_FEATURES)
        model.model_terms(spark, fitted, SCALED_FEATURES).write.parquet(f"{run}/model_terms")
        log.info("price model: coefficients %s, intercept %s", fitted.coefficients, fitted.intercept)
        conformed = publish.conform_rows(model.score_with_model(test, fitted, SCALED_FEATURES))
        return publish_rows(spark, conformed, stored, target, run, name=str(next_run(spark, target)))


def publish_export(spark: SparkSession, paths: str | Sequence[str], target: str) -> DataFrame:
    """Main job from a headered CSV export into the standing table in `target`; returns the rows it appended.

    Each export is scaled, split and fitted on its own.  Publishing it again
    appends nothing.
    """
    listings = read_listings_csv(spark, paths)
    return train_and_publish(spark, listings.withColumn("listing_id", F.col("listing_id").try_cast("bigint")), target)


def predictions_table(spark: SparkSession, target: str) -> DataFrame:
    """Every row appended to `target` by any run, in the table's columns."""
    return spark.read.parquet(target).select(*PREDICTION_COLUMNS)


def predictions_by_run(spark: SparkSession, target: str) -> DataFrame:
    """The table with the number of the run that appended each row; 0 for those it started with."""
    return spark.read.parquet(target).select(*PREDICTION_COLUMNS, F.col("run").cast("int").alias("run"))


def quarantined(spark: SparkSession, run: str) -> DataFrame:
    """Rows a publishing run rejected, with their reason."""
    return spark.read.parquet(f"{run}/checked").where(F.col("outcome") != "accepted")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at `path`, or None before its first write."""
    return spark.read.parquet(path) if tables.has_data(spark, path) else None
