"""Fits from mergeable statistics, exact medians and the model studies, against plain NumPy versions."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import least_squares as ls
from listing_analytics.operators import features, medians, model
from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.operators.features import with_hash_split
from listing_analytics.plans import model_studies, pricing, queries
from listing_analytics.schema import RAW_FEATURES, SCALED_FEATURES


@pytest.fixture(scope="module")
def clean(spark, sf001):
    """Finite rows complete on eleven columns, with their split and arrival file."""
    rows = clean_listings(spark.read.parquet(f"{sf001}/listings.parquet"), "eleven", extra=("source_file",))
    return with_hash_split(model_studies.finite_rows(rows)).toPandas()


def _elastic_net(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimises the penalised squared error over all rows by proximal gradient steps."""
    spread, s = x.std(axis=0), y.std()
    spread = np.where(spread > 0, spread, 1)
    z, target = (x - x.mean(axis=0)) / spread, y - y.mean()
    gram, pull = z.T @ z / len(z), z.T @ target / len(z)
    step, w = 1 / (np.linalg.eigvalsh(gram).max() + 0.06 / s), np.zeros(x.shape[1])
    for _ in range(20_000):
        moved = w - step * (gram @ w - pull + 0.06 / s * w)
        w = np.sign(moved) * np.maximum(np.abs(moved) - 0.24 * step, 0)
    return w / spread, y.mean() - (w / spread) @ x.mean(axis=0)


def test_moments_add_up(spark):
    random = np.random.default_rng(1)
    values = random.normal(size=(90, 3)) * [1, 50, 1e4] + [1e6, 0, 3e4]
    rows = spark.createDataFrame([(i % 3, *map(float, v)) for i, v in enumerate(values)], "part int, a double, b double, price double")
    parts = [ls.Moments.of(r["m"]) for r in rows.groupBy("part").agg(ls.moments(["a", "b"]).alias("m")).collect()]
    nothing = ls.Moments.of(rows.where("part > 9").agg(ls.moments(["a", "b"]).alias("m")).first()["m"])
    total = nothing + parts[0] + parts[1] + nothing + parts[2]
    assert total.n == 90
    assert np.allclose(total.means, values.mean(axis=0))
    assert np.allclose(total.covariances, np.cov(values.T, bias=True), rtol=1e-6)


def test_fit_equals_the_converged_regression(spark, sf001):
    rows = model_studies.finite_rows(pricing.clean_raw(spark.read.parquet(f"{sf001}/listings.parquet")))
    ours = ls.fit_elastic_net(ls.Moments.of(rows.agg(ls.moments(RAW_FEATURES).alias("m")).first()["m"]), RAW_FEATURES)
    theirs = model.fit_converged_price_model(rows, RAW_FEATURES)
    assert np.allclose(ours.coefficients, theirs.coefficients.toArray(), rtol=1e-3)
    assert ours.rmse == pytest.approx(theirs.summary.rootMeanSquaredError, rel=1e-6)
    assert [r.term for r in ours.terms(spark).orderBy("position").collect()] == [*RAW_FEATURES, "intercept"]


def test_fits_of_degenerate_rows(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 9.0), (2.0, 5.0, 9.0)], "a double, b double, price double")
    constant = ls.fit_elastic_net(ls.Moments.of(rows.agg(ls.moments(["a", "b"]).alias("m")).first()["m"]), ["a", "b"])
    assert (constant.coefficients, constant.intercept, constant.rmse) == ((0.0, 0.0), 9.0, 0.0)
    models, removed = ls.fit_without_outliers(rows, ["a", "b"])
    assert len(models) == 1 and rows.where(removed.isNotNull()).count() == 0
    assert ls.fit_without_outliers(rows.limit(0), ["a", "b"])[0] == []


def test_exact_medians(spark, monkeypatch):
    monkeypatch.setattr(medians, "ACCURACY", 100)  # so that ranges are wider than one value
    random = np.random.default_rng(3)
    groups = {"even": random.normal(size=5000).tolist(), "odd": random.exponential(size=4001).tolist(), "ties": [1.0] * 3000 + [2.0] * 3000, "two": [1.0, 4.0], "one": [7.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("one", None), (None, 3.0)]
    got = {r.g: r.v for r in medians.exact_medians(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], ["v"]).collect()}
    assert got == {g: pytest.approx(statistics.median(values), abs=1e-15) for g, values in groups.items()} | {"none": None, None: 3.0}


def test_outlier_rounds_equal_numpy(spark, sf001):
    rows = model_studies.finite_rows(pricing.clean_raw(spark.read.parquet(f"{sf001}/listings.parquet")))
    train = with_hash_split(rows).where(F.col("split") == "train").toPandas()
    x, y, rounds = train[RAW_FEATURES].to_numpy(), train["price"].to_numpy(), np.zeros(len(train), int)
    number, unsure = 0, np.zeros(len(train), bool)
    while True:
        number, left = number + 1, rounds == 0
        w, b = _elastic_net(x[left], y[left])
        off = np.abs(y - x @ w - b)
        limit = 3 * np.sqrt(np.mean(off[left] ** 2))
        unsure |= left & (np.abs(off / limit - 1) < 1e-7)
        if not (left & (off > limit)).any():
            break
        rounds[left & (off > limit)] = number
    assert not unsure.any()
    got = queries.refit_without_implausible_prices(spark, sf001).toPandas()
    gone = train[rounds > 0].assign(round=rounds[rounds > 0], expected=(x @ w + b)[rounds > 0])
    assert sorted(zip(got["listing_id"], got["round"])) == sorted(zip(gone["listing_id"], gone["round"]))
    assert np.allclose(got.sort_values("listing_id")["expected_price"], gone.sort_values("listing_id")["expected"], rtol=1e-4, atol=1)


def test_backtest_equals_fits_of_earlier_weeks(spark, sf001, clean):
    clean = clean.assign(week=clean["source_file"].str.extract(r"^part-([0-9]{5})")[0].astype(float))
    got = queries.backtest_weekly_retraining(spark, sf001).toPandas().set_index("arrival_week")
    assert sorted(got.index) == sorted(clean["week"].dropna().unique())
    for week in sorted(got.index)[::6]:
        before, now = clean[clean["week"] < week], clean[clean["week"] == week]
        assert (got.loc[week, "n_train"], got.loc[week, "n_scored"]) == (len(before), len(now))
        if len(before) < 1000:
            assert np.isnan(got.loc[week, "refitted_error"])
            continue
        w, b = _elastic_net(before[RAW_FEATURES].to_numpy(), before["price"].to_numpy())
        assert got.loc[week, "refitted_error"] == pytest.approx(np.median(np.abs(now[RAW_FEATURES].to_numpy() @ w + b - now["price"])), rel=1e-3)


def test_later_arrivals_leave_earlier_errors_alone(spark, sf001):
    listings, terms = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("listings", "model_terms"))
    whole = {r.arrival_week: r.refitted_error for r in model_studies.backtest_weekly_retraining(spark, listings, terms).collect()}
    early = model_studies.backtest_weekly_retraining(spark, listings.where("source_file < 'part-00015'"), terms).collect()
    assert len(early) > 9
    assert all(r.refitted_error == pytest.approx(whole[r.arrival_week]) for r in early)


def test_adjusted_prices_equal_a_fit_with_a_column_per_make(spark, sf001, clean):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    train = with_hash_split(model_studies.finite_rows(pricing.clean_raw(listings))).where(F.col("split") == "train")
    final = ls.fit_without_outliers(train, RAW_FEATURES)[0][-1]
    x, y = clean[RAW_FEATURES].to_numpy(), clean["price"].to_numpy()
    fits = np.abs(y - x @ np.array(final.coefficients) - final.intercept) <= 3 * final.rmse
    x, y, makes = x[fits], y[fits], clean["make_name"][fits]
    names = sorted(makes.unique())
    design = np.hstack([(makes.to_numpy()[:, None] == np.array(names)).astype(float), x - x.mean(axis=0)])
    expected = dict(zip(names, np.linalg.lstsq(design, y, rcond=None)[0]))
    got = queries.adjusted_price_by_make(spark, sf001).toPandas()
    assert dict(zip(got["make_name"], got["adjusted_price"])) == {name: pytest.approx(price, rel=1e-7) for name, price in expected.items()}
    assert np.average(got["adjusted_price"], weights=got["n"]) == pytest.approx(y.mean())


def test_model_comparison_equals_numpy(spark, sf001, clean):
    got = queries.compare_price_models(spark, sf001).toPandas().set_index(["feature_set", "origin"])
    train, test = clean[clean["split"] == "train"], clean[clean["split"] == "test"]
    terms = {r.term: r.value for r in spark.read.parquet(f"{sf001}/model_terms.parquet").where("model_id = 2").collect()}
    fitted = _elastic_net(train[RAW_FEATURES].to_numpy(), train["price"].to_numpy())
    for origin, (w, b), near in (("stored", (np.array([terms[f] for f in RAW_FEATURES]), terms["intercept"]), 1e-9), ("fitted", fitted, 1e-3)):
        off = test[RAW_FEATURES].to_numpy() @ w + b - test["price"].to_numpy()
        row, priced = got.loc["raw", origin], test["price"].to_numpy() != 0
        accuracy = (1 - np.abs(off[priced] / test["price"].to_numpy()[priced])) * 100
        assert row["n"] == len(test)
        assert [row["rmse"], row["mean_abs_error"], row["median_accuracy"]] == pytest.approx([np.sqrt(np.mean(off**2)), np.mean(np.abs(off)), np.median(accuracy)], rel=near)
    assert set(got.index) == {(f, o) for f in ("raw", "scaled") for o in ("stored", "fitted")}


def test_cross_validation_equals_numpy(spark, sf001, clean):
    got = {(r.reg_param, r.elastic_net_param): (r.n, r.rmse) for r in queries.tune_price_model(spark, sf001).collect()}
    assert len(got) == 9
    gone = {r.listing_id for r in queries.refit_without_implausible_prices(spark, sf001).collect()}
    rows = clean[(clean["split"] == "train") & ~clean["listing_id"].isin(gone)].copy()
    for name, (low, high) in features.scaling_ranges(clean_listings(spark.read.parquet(f"{sf001}/listings.parquet"), "eleven")).items():
        rows[f"{name}_Scaled"] = ((rows[name] - low) / (high - low)).round(3)
    x, y, fold = rows[SCALED_FEATURES].to_numpy(), rows["price"].to_numpy(), rows["bucket"].to_numpy() % 5
    squares = 0.0
    for number in range(5):
        w, b = _elastic_net(x[fold != number], y[fold != number])
        squares += ((x[fold == number] @ w + b - y[fold == number]) ** 2).sum()
    assert got[0.3, 0.8] == (len(rows), pytest.approx((squares / len(rows)) ** 0.5, rel=1e-3))
