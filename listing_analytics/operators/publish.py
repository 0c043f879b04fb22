"""Validating, de-duplicating and appending scored rows to the predictions table.

The predictions table has typed, size-limited columns and a unique VIN.
Rows are checked against those limits first, so an invalid row never
hides a valid later one; then one row per VIN is kept; then VINs that are
already stored are skipped (an insert-only merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import is_finite
from listing_analytics.functions.text import features_text
from listing_analytics.schema import (
    DIFFERENCE_FLOOR,
    NAME_WIDTH,
    PREDICTION_COLUMNS,
    PREDICTORS_WIDTH,
    SCALED_FEATURES,
    VIN_WIDTH,
)

#: Keys of a batch that are sent to every task at most, some 40 bytes each.
MOST_SENT_KEYS = 20_000


def accuracy_value(prediction="prediction", price="price"):
    """100 minus the absolute percentage error, rounded half up to 2 decimals.

    100 is a perfect prediction; the value turns negative once the error
    exceeds the price.  A zero price gives null instead of failing, and so
    does a result that is not a finite number.  Returned as a double.
    """
    p, y = F.col(prediction), F.col(price)
    raw = (F.lit(1.0) - F.try_divide(F.abs(p - y), y)) * F.lit(100.0)
    return F.when(is_finite(raw), F.round(raw, 2))


def accuracy(prediction="prediction", price="price"):
    """:func:`accuracy_value` as an exact decimal with 2 places."""
    return accuracy_value(prediction, price).try_cast("decimal(38,2)")


def with_accuracy(df: DataFrame, output: str = "perc_diff") -> DataFrame:
    """Add the accuracy of ``prediction`` against ``price``."""
    return df.withColumn(output, accuracy())


def with_predictors(df: DataFrame, features: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Add ``predictors``: the feature values as text, each followed by a space."""
    return df.withColumn("predictors", features_text(features))


def reject_reason(
    features: Sequence[str] = SCALED_FEATURES,
    difference: str = "__accuracy",
):
    """The first reason a scored row can't be stored, or null when it fits.

    `difference` names the unrounded-type (double) accuracy column, so an
    accuracy too large for a decimal still reads as an overflow.  The
    stored column holds 5 digits with 2 decimals, so magnitudes of 1000
    or more can't be stored.
    """
    numbers = ["prediction", "price", *features]
    finite = F.lit(True)
    for c in numbers:
        finite = finite & F.coalesce(is_finite(c), F.lit(False))
    too_long = (
        (F.length("vin") > VIN_WIDTH)
        | (F.length("make_name") > NAME_WIDTH)
        | (F.length("model_name") > NAME_WIDTH)
        | (F.length("predictors") > PREDICTORS_WIDTH)
    )
    return (
        F.when(~finite, F.lit("not_finite"))
        .when(F.col(difference).isNull(), F.lit("null_difference"))
        .when(F.abs(F.col(difference)) >= -DIFFERENCE_FLOOR, F.lit("difference_overflow"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))
    )


def conform_rows(scored: DataFrame, features: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Add ``difference``, ``predictors`` and ``reject_reason`` to scored rows."""
    with_text = with_predictors(scored, features).withColumn("__accuracy", accuracy_value())
    checked = with_text.withColumn("reject_reason", reject_reason(features))
    return checked.withColumn("difference", F.col("__accuracy").try_cast("decimal(38,2)")).drop("__accuracy")


def reason_counts(conformed: DataFrame) -> DataFrame:
    """Rows per outcome: 'accepted' or the reason they were rejected."""
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return conformed.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def first_row_per_key(df: DataFrame, key: str = "vin", order: Sequence[str] = ("listing_id",)) -> DataFrame:
    """One row per key: the first by `order`.

    Spark plans ``row_number() == 1`` as a group limit that already keeps a
    single row per key inside each task before the shuffle, so a key that
    holds a large share of the rows does not flood one task.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def as_prediction_rows(accepted: DataFrame) -> DataFrame:
    """Map accepted scored rows onto the predictions table's columns and types."""
    return accepted.select(
        F.col("vin"),
        F.col("model_name").alias("model"),
        F.col("prediction").try_cast("decimal(38,2)").alias("prediction"),
        F.col("price").cast("double").alias("price"),
        F.col("difference").try_cast("decimal(5,2)").alias("difference"),
        F.col("predictors"),
        F.col("make_name").alias("make"),
        F.round("age").cast("int").alias("age"),
    )


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str = "vin", batch_keys: DataFrame | None = None) -> DataFrame:
    """Rows of `batch` whose key is not in `stored` (an insert-only merge).

    Keys are shuffled for this, never collected: the planner takes a single
    column of a compressed table for small and would send millions of keys
    through the driver.  The stored table grows with every run while a batch
    is often small, so callers that can read the batch's keys cheaply (a
    column of staged rows) pass them as `batch_keys`.  Up to `MOST_SENT_KEYS`
    of them are sent to the stored table, which is then scanned without being
    shuffled, and the batch is anti-joined with the few keys found there.
    """
    if batch_keys is None or batch_keys.count() > MOST_SENT_KEYS:
        return batch.join(stored.select(key).hint("merge"), on=key, how="left_anti")
    keys = batch_keys.select(key).where(F.col(key).isNotNull()).distinct()
    present = stored.select(key).join(F.broadcast(keys), on=key, how="left_semi")
    return batch.join(present, on=key, how="left_anti")


def publishable_rows(
    conformed: DataFrame,
    stored: DataFrame | None = None,
    order: Sequence[str] = ("listing_id",),
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Accepted rows, one per VIN (first by `order`), minus stored VINs.

    `batch_keys`, when given, is a cheap source of the batch's VINs (see
    :func:`new_keys_only`).
    """
    accepted = conformed.where(F.col("reject_reason").isNull())
    firsts = first_row_per_key(accepted, "vin", list(order))
    rows = as_prediction_rows(firsts)
    return new_keys_only(rows, stored, batch_keys=batch_keys) if stored is not None else rows


def merged_predictions(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The predictions table after an insert-only merge, tagged by source."""
    old = stored.select(*PREDICTION_COLUMNS).withColumn("source", F.lit("stored"))
    added = new_keys_only(new_rows.select(*PREDICTION_COLUMNS), stored).withColumn("source", F.lit("new"))
    return old.unionByName(added)
