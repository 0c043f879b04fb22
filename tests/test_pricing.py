"""Cleaning, scaling, splitting, fitting, scoring and publishing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from listing_analytics.operators import browse, cleaning, features, model, publish
from listing_analytics.plans import pricing, queries
from listing_analytics.schema import SCALED_FEATURES


def test_drop_incomplete_keeps_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (1.0,)], "x double")
    assert sorted(r.x for r in cleaning.drop_incomplete(df, ["x"]).collect()) == [1.0, float("inf")]


def test_derive_age(spark):
    df = spark.createDataFrame([(2015.0,), (2021.0,), (2022.0,)], "year double")
    assert [r.age for r in cleaning.derive_age(df).collect()] == [6.0, 0.0, -1.0]


def test_missing_column_fails_early(spark, sf0001):
    listings = spark.read.parquet(f"{sf0001}/listings.parquet").drop("price")
    with pytest.raises(ValueError, match="price"):
        cleaning.clean_listings(listings)


def test_minmax_scale_edges(spark):
    df = spark.createDataFrame([(0.0, 7.0), (1.0, 7.0), (16.0, 7.0)], "a double, b double")
    got = features.minmax_scale(df, ["a", "b"]).collect()
    assert [r.a_Scaled for r in got] == [0.0, 0.062, 1.0]
    assert [r.b_Scaled for r in got] == [0.5, 0.5, 0.5]


def test_minmax_scale_matches_mllib_scaler_with_python_round(spark, sf001):
    clean = cleaning.clean_listings(spark.read.parquet(f"{sf001}/listings.parquet"))
    ours = features.minmax_scale(clean, ["mileage"]).select("listing_id", "mileage_Scaled")
    vec = VectorAssembler(inputCols=["mileage"], outputCol="v").transform(clean)
    scaled = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec)
    theirs = {r.listing_id: round(r.s, 3) for r in scaled.select("listing_id", vector_to_array("s")[0].alias("s")).collect()}
    assert all(theirs[r.listing_id] == r.mileage_Scaled for r in ours.collect())


def test_hash_split_is_disjoint_complete_and_partition_free(spark, sf001):
    clean = cleaning.clean_listings(spark.read.parquet(f"{sf001}/listings.parquet"))
    a = features.with_hash_split(clean).select("listing_id", "vin", "split")
    b = features.with_hash_split(clean.repartition(7)).select("listing_id", "vin", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == clean.count()
    assert a.groupBy("vin").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def test_random_split_assigns_every_row_once(spark, sf001):
    rows = pricing.clean_raw(spark.read.parquet(f"{sf001}/listings.parquet"))
    tagged = features.with_random_split(rows, (0.7, 0.3), 42)
    counts = {r.split: r.n for r in features.split_sizes(tagged).collect()}
    assert sum(counts.values()) == rows.count()
    assert abs(counts["train"] / sum(counts.values()) - 0.7) < 0.05


def _converged_by_coordinate_descent(x: np.ndarray, y: np.ndarray, lam: float = 0.3, alpha: float = 0.8):
    """Independent elastic-net optimum on standardized features and label."""
    mu, sd = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    z = (x - mu) / sd
    t = (y - my) / sy
    n, p = z.shape
    w = np.zeros(p)
    for _ in range(5000):
        for j in range(p):
            r = t - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - lam * alpha / sy, 0) / (1 + lam * (1 - alpha) / sy)
    coef = w * sy / sd
    return coef, my - coef @ mu


def test_ten_iteration_fit_is_near_the_optimum(spark, sf001):
    clean = cleaning.clean_listings(spark.read.parquet(f"{sf001}/listings.parquet"))
    train, _ = pricing.split_rows(pricing.clean_and_scale(None, clean=clean))
    data = np.array(train.select(*SCALED_FEATURES, "price").collect(), dtype=float)
    x, y = data[:, :7], data[:, 7]
    coef, intercept = _converged_by_coordinate_descent(x, y)
    best = np.sqrt(np.mean((y - x @ coef - intercept) ** 2))
    fitted = model.fit_price_model(train, SCALED_FEATURES)
    ours = model.training_rmse(train, SCALED_FEATURES, fitted.coefficients.toArray(), fitted.intercept)
    assert ours <= best * 1.01
    converged = model.fit_converged_price_model(train, SCALED_FEATURES)
    got = np.append(converged.coefficients.toArray(), converged.intercept)
    want = np.append(coef, intercept)
    assert np.allclose(got, want, rtol=1e-3, atol=1e-6)


def test_expression_scoring_equals_model_transform(spark, sf001):
    fitted, rows = pricing.fit_raw(spark.read.parquet(f"{sf001}/listings.parquet"))
    a = model.score_with_model(rows.select("listing_id", *model_features()), fitted, model_features(), "p1")
    b = model.transform_with_model(a, fitted, model_features(), "p2")
    diffs = b.select(F.max(F.abs(F.col("p1") - F.col("p2")) / F.greatest(F.abs("p2"), F.lit(1.0)))).first()[0]
    assert diffs < 1e-9


def model_features():
    from listing_analytics.schema import RAW_FEATURES

    return RAW_FEATURES


def test_save_twice_fails_and_reload_scores_the_same(spark, sf0001, tmp_path):
    rows = queries.save_and_reload_model(spark, sf0001)
    assert rows.where(~F.col("same")).count() == 0
    fitted, _ = pricing.fit_raw(spark.read.parquet(f"{sf0001}/listings.parquet"))
    model.save_model(fitted, str(tmp_path / "m"))
    with pytest.raises(Exception):
        model.save_model(fitted, str(tmp_path / "m"))
    assert model.load_model(str(tmp_path / "m")).intercept == fitted.intercept


def _scored(spark, rows):
    # Made-up scored rows: one per accuracy edge case.
    ddl = (
        "listing_id bigint, vin string, make_name string, model_name string, prediction double, price double, "
        + ", ".join(f"{c} double" for c in SCALED_FEATURES)
    )
    return spark.createDataFrame([r + (0.5, 0.5, 0.5, 0.5, 3.0, 1.0, 10.0) for r in rows], ddl)


def test_accuracy_and_reject_reasons(spark):
    cases = [
        (1, "A", "M", "X", 20000.0, 20000.0),
        (2, "B", "M", "X", 18000.0, 20000.0),
        (3, "C", "M", "X", 22000.0, 20000.0),
        (4, "D", "M", "X", 29000.0, 10000.0),
        (5, "E", "M", "X", -1000.0, 10000.0),
        (6, "F", "M", "X", 11999.9, 1000.0),
        (7, "G", "M", "X", 12000.0, 1000.0),
        (8, "H", "M", "X", 5000.0, 0.0),
        (9, "V000000000000000XX", "M", "X", 100.0, 100.0),
        (10, "J", "M", "X", float("nan"), 100.0),
    ]
    got = {r.listing_id: (r.difference, r.reject_reason) for r in publish.conform_rows(_scored(spark, cases)).collect()}
    assert float(got[1][0]) == 100.0 and float(got[2][0]) == 90.0 and float(got[3][0]) == 90.0
    assert float(got[4][0]) == -90.0 and float(got[5][0]) == -10.0
    assert float(got[6][0]) == -999.99 and got[6][1] is None
    assert got[7][1] == "difference_overflow"
    assert got[8] == (None, "null_difference")
    assert got[9][1] == "too_long"
    assert got[10][1] == "not_finite"


def test_first_valid_row_wins_and_stored_vins_stay(spark):
    # Made-up scored rows: VIN "A" twice, the first with a zero price; "S" already stored.
    rows = [(1, "A", "M", "X", 5000.0, 0.0), (2, "A", "M", "X", 100.0, 100.0), (3, "S", "M", "X", 1.0, 1.0)]
    conformed = publish.conform_rows(_scored(spark, rows))
    stored = spark.createDataFrame([("S",)], "vin string")
    out = publish.publishable_rows(conformed, stored).collect()
    assert [(r.vin, float(r.price)) for r in out] == [("A", 100.0)]


def test_publishing_twice_appends_nothing(spark, sf0001, tmp_path):
    listings = spark.read.parquet(f"{sf0001}/listings.parquet")
    conformed = publish.conform_rows(pricing.scored_test_rows(listings, spark.read.parquet(f"{sf0001}/model_terms.parquet")))
    stored = spark.read.parquet(f"{sf0001}/stored_predictions.parquet")
    target = str(tmp_path / "predictions")
    first = pricing.publish_rows(spark, conformed, stored, target, str(tmp_path / "run1")).count()
    second = pricing.publish_rows(spark, conformed, stored, target, str(tmp_path / "run2")).count()
    assert first > 0 and second == 0
    assert spark.read.parquet(target).count() == first
    quarantined = pricing.quarantined(spark, str(tmp_path / "run1")).count()
    accepted = spark.read.parquet(str(tmp_path / "run1" / "checked")).where("outcome = 'accepted'").count()
    assert quarantined + accepted == conformed.count()


def test_main_job_publishes_each_vin_once_to_a_standing_table(spark, sf0001, tmp_path):
    listings = spark.read.parquet(f"{sf0001}/listings.parquet")
    stored = spark.read.parquet(f"{sf0001}/stored_predictions.parquet")
    target = str(tmp_path / "predictions")
    pricing.create_predictions_table(spark, target)
    empty = pricing.predictions_table(spark, target)
    assert empty.count() == 0 and dict(empty.dtypes)["difference"] == "decimal(5,2)"

    first = [r.vin for r in pricing.train_and_publish(spark, listings, target, stored).collect()]
    assert first and len(first) == len(set(first))
    assert not set(first) & {r.vin for r in stored.select("vin").collect()}
    test = pricing.split_rows(pricing.clean_and_scale(listings))[1]
    assert set(first) <= {r.vin for r in test.select("vin").collect()}

    assert pricing.train_and_publish(spark, listings, target, stored).count() == 0
    page = browse.page(pricing.predictions_table(spark, target), limit=len(first) + 1).collect()
    assert sorted(r.vin for r in page) == sorted(first)


def test_fit_on_no_rows_is_a_clear_error(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} double" for c in [*SCALED_FEATURES, "price"]))
    with pytest.raises(ValueError, match="no training rows"):
        model.fit_price_model(empty, SCALED_FEATURES)


def test_stored_model_must_match_the_features(spark, sf0001):
    terms = spark.read.parquet(f"{sf0001}/model_terms.parquet")
    rows = pricing.clean_raw(spark.read.parquet(f"{sf0001}/listings.parquet"))
    with pytest.raises(ValueError, match="not the features"):
        model.score_with_terms(rows, terms, 2, list(reversed(model_features())))
    with pytest.raises(ValueError, match="intercept"):
        model.score_with_terms(rows, terms, 99, model_features())
