"""Studies of the price models: fits without outliers, weekly backtests, comparisons and prices by make."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import is_finite
from listing_analytics.operators import cleaning, features, model, reports
from listing_analytics.operators.least_squares import (
    Moments,
    fit_elastic_net,
    fit_without_outliers,
    is_outlier,
    least_squares_slopes,
    moments,
    root_mean_squared_error,
)
from listing_analytics.operators.medians import exact_medians
from listing_analytics.plans import pricing
from listing_analytics.schema import FEATURE_SETS, IDENTIFIERS, MEASURES, RAW_FEATURES, SCALED_FEATURES
from listing_analytics.sources.files import file_number
from listing_analytics.workspace import run_folder

log = logging.getLogger(__name__)

#: A model fitted on fewer rows says nothing about the next week.
LEAST_TRAINING_ROWS = 1000
OUTLIER_LIMIT = 3.0

#: Penalties to try, and the parts of the training rows that are predicted in turn.
REG_PARAMS, ELASTIC_NET_PARAMS = (0.3, 30.0, 300.0), (0.0, 0.8, 1.0)
FOLDS = 5


def finite_rows(rows: DataFrame) -> DataFrame:
    """Rows whose measures are all finite."""
    keep = F.lit(True)
    for measure in MEASURES:
        keep = keep & is_finite(measure)
    return rows.where(keep)


def refit_without_implausible_prices(spark: SparkSession, listings: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Fits the raw price model again and again without the training listings whose price doesn't fit the others.

    Returns those listings with the round that removed them and the price that
    the final model expects.  The run folder keeps them as ``quarantine``, the
    final model as ``model_terms``, and the held-out errors of the first and the
    final fit as ``evaluation``.
    """
    run = run_folder(spark, "refit_without_outliers")
    parsed = features.with_hash_split(finite_rows(pricing.clean_raw(listings))).select("listing_id", "vin", *MEASURES, "split")
    with pricing.parsed_once(parsed) as rows:
        train = rows.where(F.col("split") == "train")
        models, removed = fit_without_outliers(train, RAW_FEATURES, limit)
        if not models:
            raise ValueError("no training rows: every listing was incomplete or held out")
        models[-1].terms(spark).write.parquet(f"{run}/model_terms")
        log.info("price model after %d rounds: coefficients %s, intercept %s", len(models), models[-1].coefficients, models[-1].intercept)
        test = rows.where(F.col("split") == "test")
        errors = [reports.model_evaluation(test.withColumn("prediction", m.prediction())).withColumn("fit", F.lit(name)) for name, m in (("first", models[0]), ("final", models[-1]))]
        errors[0].unionByName(errors[1]).write.parquet(f"{run}/evaluation")
        gone = train.withColumn("round", removed).where(F.col("round").isNotNull())
        gone.select("listing_id", "vin", "price", models[-1].prediction().alias("expected_price"), "round").write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def backtest_weekly_retraining(spark: SparkSession, listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Per arrival week: the median error of a model fitted on all earlier weeks, and that of the stored model.

    One aggregate gives the statistics of every week; running totals of them
    give every week's model.  A listing that arrives later can't change an
    earlier error.  Files without a number are left out.
    """
    path = f"{run_folder(spark, 'weekly_backtest')}/weeks"
    numbered = listings.withColumn("arrival_week", file_number(F.col("source_file"))).where(F.col("arrival_week").isNotNull())
    # The stored model's features are scaled by the ranges of all clean listings, with a file number or not.
    ranges = features.scaling_ranges(cleaning.clean_listings(listings, "eleven"))
    clean = finite_rows(cleaning.clean_listings(numbered, "eleven", extra=("arrival_week",)))
    with pricing.parsed_once(clean.select("arrival_week", *MEASURES, "age")) as rows:
        weeks = rows.groupBy("arrival_week").agg(moments(RAW_FEATURES).alias("m")).orderBy("arrival_week").collect()  # 100,000 weeks at most
        total, models = None, []
        for week in weeks:
            fitted = fit_elastic_net(total, RAW_FEATURES) if total and total.n >= LEAST_TRAINING_ROWS else None
            own = Moments.of(week["m"])
            models.append((week["arrival_week"], total.n if total else 0, own.n, list(fitted.coefficients) if fitted else None, fitted.intercept if fitted else None))
            total = total + own if total else own
        by_week = spark.createDataFrame(models, "arrival_week int, n_train long, n_scored long, coefficients array<double>, intercept double")
        scored = model.score_with_terms(features.minmax_scale(rows, ranges=ranges), terms, pricing.SCALED_MODEL_ID, SCALED_FEATURES)
        refitted = sum((F.col("coefficients")[i] * F.col(name) for i, name in enumerate(RAW_FEATURES)), F.col("intercept"))
        errors = scored.join(F.broadcast(by_week), "arrival_week").select(
            "arrival_week", F.abs(refitted - F.col("price")).alias("refitted_error"), F.abs(F.col("prediction") - F.col("price")).alias("stored_error")
        )
        medians = exact_medians(errors, ["arrival_week"], ["refitted_error", "stored_error"])
        medians.join(F.broadcast(by_week), "arrival_week").select("arrival_week", "n_train", "n_scored", "refitted_error", "stored_error").write.parquet(path)
    return spark.read.parquet(path)


def adjusted_price_by_make(spark: SparkSession, listings: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Per make: listings, mean price, and the price of a car with average features, by a least-squares fit with an amount per make.

    Listings whose price the outlier-free model finds implausible are left out.
    The features' coefficients follow from how rows differ from the means of
    their make, so there is no column per make and a make of any size is one
    row of partial sums.
    """
    path = f"{run_folder(spark, 'price_by_make')}/makes"
    parsed = features.with_hash_split(finite_rows(pricing.clean_raw(listings))).select("vin", "make_name", "model_name", *MEASURES, "split")
    with pricing.parsed_once(parsed) as rows:
        models, _ = fit_without_outliers(rows.where(F.col("split") == "train"), RAW_FEATURES, limit)
        complete = cleaning.drop_incomplete(rows, ["vin", "make_name", "model_name"])
        plausible = complete.where(~is_outlier(models[-1], limit)) if models else complete
        plausible.groupBy("make_name").agg(moments(RAW_FEATURES).alias("m")).write.parquet(path)
    makes = spark.read.parquet(path)
    n = F.col("m.n")
    size = len(RAW_FEATURES) + 1
    within = [F.sum(F.col("m.covariances")[i] * n) / F.sum(n) for i in range(size * (size + 1) // 2)]
    means = [F.sum(F.col("m.means")[i] * n) / F.sum(n) for i in range(size)]
    pooled = Moments.of(makes.agg(F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("n"), F.array(*means).alias("means"), F.array(*within).alias("covariances")).alias("m")).first()["m"])
    slopes = least_squares_slopes(pooled.covariances)
    adjusted = F.col("m.means")[size - 1]
    for i, slope in enumerate(slopes):
        adjusted = adjusted - F.lit(float(slope)) * (F.col("m.means")[i] - F.lit(float(pooled.means[i])))
    return makes.select("make_name", n.alias("n"), F.col("m.means")[size - 1].alias("mean_price"), adjusted.alias("adjusted_price"))


def compare_price_models(spark: SparkSession, listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Errors of the scaled and the raw model, as stored and as fitted anew, on the same held-out listings."""
    path = f"{run_folder(spark, 'model_comparison')}/errors"
    with pricing.parsed_once(cleaning.clean_listings(listings, "eleven").select("vin", *MEASURES, "age")) as clean:
        train, test = pricing.split_rows(finite_rows(pricing.clean_and_scale(None, clean=clean)))
        found = train.agg(*[moments(columns).alias(name) for name, columns in FEATURE_SETS.items()]).first()
        scored = test
        for name, model_id in (("scaled", pricing.SCALED_MODEL_ID), ("raw", pricing.RAW_MODEL_ID)):
            scored = model.score_with_terms(scored, terms, model_id, FEATURE_SETS[name], f"{name}_stored")
            scored = scored.withColumn(f"{name}_fitted", fit_elastic_net(Moments.of(found[name]), FEATURE_SETS[name]).prediction())
        each = [F.struct(F.lit(name).alias("feature_set"), F.lit(origin).alias("origin"), F.col(f"{name}_{origin}").alias("prediction")) for name in FEATURE_SETS for origin in ("stored", "fitted")]
        off = F.col("prediction") - F.col("price")
        rows = scored.select("price", F.explode(F.array(*each)).alias("model")).select("price", "model.*").select(
            "feature_set", "origin", off.alias("off"), ((1 - F.abs(F.try_divide(off, F.col("price")))) * 100).alias("median_accuracy")
        )
        keys = ["feature_set", "origin"]
        sums = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"), F.avg(F.abs("off")).alias("mean_abs_error"))
        sums.join(exact_medians(rows, keys, ["median_accuracy"]), keys).write.parquet(path)
    return spark.read.parquet(path)


def tune_price_model(spark: SparkSession, listings: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Cross-validated error of the scaled price model for each pair of penalties in `REG_PARAMS` and `ELASTIC_NET_PARAMS`.

    Training listings with an implausible price are left out.  One aggregate
    gives the statistics of each fold; fits on the other folds and their errors
    on the fold follow from these alone.  The run folder keeps the best pair's
    model, fitted on all folds, as ``model_terms`` and its errors as
    ``evaluation``.
    """
    run = run_folder(spark, "tuned_price_model")
    with pricing.parsed_once(pricing.clean_raw(listings).select("vin", "make_name", "model_name", *MEASURES)) as raw:
        usable = features.with_hash_split(finite_rows(raw)).where(F.col("split") == "train")
        _, removed = fit_without_outliers(usable, RAW_FEATURES, limit)
        complete = cleaning.derive_age(cleaning.drop_incomplete(raw, IDENTIFIERS))
        rows = features.with_hash_split(finite_rows(pricing.clean_and_scale(None, clean=complete)))
        plausible = rows.where((F.col("split") == "test") | removed.isNull())
        fold = F.when(F.col("split") == "train", F.col("bucket") % FOLDS)
        found = {r["fold"]: Moments.of(r["m"]) for r in plausible.groupBy(fold.alias("fold")).agg(moments(SCALED_FEATURES).alias("m")).collect()}
    held_out = found.pop(None, None)
    if not found:
        raise ValueError("no training rows: every listing was incomplete or held out")
    n, errors = sum(part.n for part in found.values()), {}
    for pair in product(REG_PARAMS, ELASTIC_NET_PARAMS):
        squares = 0.0
        for number, part in found.items():
            others = [other for k, other in found.items() if k != number] or [part]
            fitted = fit_elastic_net(reduce(Moments.__add__, others), SCALED_FEATURES, *pair)
            squares += part.n * root_mean_squared_error(part, fitted.coefficients, fitted.intercept) ** 2
        errors[pair] = (squares / n) ** 0.5
    best = min(errors, key=errors.get)
    final = fit_elastic_net(reduce(Moments.__add__, found.values()), SCALED_FEATURES, *best)
    test_error = root_mean_squared_error(held_out, final.coefficients, final.intercept) if held_out else None
    log.info("best penalties %s: held-out error %s", best, test_error)
    final.terms(spark).write.parquet(f"{run}/model_terms")
    spark.createDataFrame([(*best, final.rmse, test_error)], "reg_param double, elastic_net_param double, rmse double, held_out_rmse double").write.parquet(f"{run}/evaluation")
    return spark.createDataFrame([(*pair, n, error) for pair, error in errors.items()], "reg_param double, elastic_net_param double, n long, rmse double")


def price_incomplete_listings(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Predicted prices of the listings that lack a value, each gap filled with the median of similar cars.

    Similar are clean listings of the same make and model, else of the same
    make, else all.  The row's own price has no part in it.
    """
    typed = cleaning.cast_measures(listings)
    complete = cleaning.is_complete(typed, cleaning.RULES["eleven"])
    clean = typed.where(complete)
    filled = typed.where(~complete)
    levels = (["make_name", "model_name"], ["make_name"], [])
    for keys in levels:  # a row for each make and model at most
        medians = exact_medians(clean, keys, RAW_FEATURES)
        medians = medians.select(*[F.col(k).alias(f"__{k}") for k in keys], *[F.col(c).alias(f"__{len(keys)}_{c}") for c in RAW_FEATURES])
        same = reduce(Column.__and__, [F.col(k) == F.col(f"__{k}") for k in keys], F.lit(True))
        filled = filled.join(F.broadcast(medians), same, "left").drop(*[f"__{k}" for k in keys])
    own = {c: F.when(is_finite(c), F.col(c)) for c in RAW_FEATURES}
    n_filled = reduce(Column.__add__, [F.when(value.isNull(), 1).otherwise(0) for value in own.values()])
    values = [F.coalesce(value, *[F.col(f"__{len(keys)}_{c}") for keys in levels]).alias(c) for c, value in own.items()]
    whole = cleaning.derive_age(filled.select("listing_id", "vin", n_filled.alias("n_filled"), *values))
    scaled = features.minmax_scale(whole, ranges=features.scaling_ranges(clean))
    return model.score_with_terms(scaled, terms, pricing.SCALED_MODEL_ID, SCALED_FEATURES).select("listing_id", "vin", "n_filled", "prediction")
