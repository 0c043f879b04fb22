"""Elastic-net price regression: fitting, reporting terms and scoring.

Fitting uses MLlib's LinearRegression.  With seven features it takes the
normal-equation route: one distributed pass builds the 8 x 8 Gram matrix
(partial sums per task, combined by tree aggregation), and the elastic-net
iterations then run on that small matrix.  Only those statistics and the
fitted terms ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.features import assemble_features
from listing_analytics.schema import (
    CONVERGED_MAX_ITER,
    CONVERGED_TOL,
    ELASTIC_NET_PARAM,
    LABEL,
    MAX_ITER,
    REG_PARAM,
)

TERMS_DDL = "position int, term string, value double"


def price_regression(
    features: Sequence[str],
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net_param: float = ELASTIC_NET_PARAM,
    tol: float = 1e-6,
    label: str = LABEL,
):
    """The elastic-net estimator: squared error, intercept, standardized features."""
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        tol=tol,
        standardization=True,
        fitIntercept=True,
    )


def fit_price_model(train: DataFrame, features: Sequence[str], **params):
    """Fit the price regression of `label` on `features` in the given order.

    An empty training set raises ValueError: there is nothing to fit.
    """
    label = params.get("label", LABEL)
    if train.select(label).isEmpty():
        raise ValueError("no training rows: every listing was incomplete or held out")
    assembled = assemble_features(train.select(*features, label), features)
    return price_regression(features, **params).fit(assembled)


def fit_converged_price_model(train: DataFrame, features: Sequence[str], **params):
    """Fit the same regression until it converges, so its terms repeat."""
    params.setdefault("max_iter", CONVERGED_MAX_ITER)
    params.setdefault("tol", CONVERGED_TOL)
    return fit_price_model(train, features, **params)


def model_terms(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Coefficients by position 0..n-1, then the intercept at position n."""
    coefficients = model.coefficients.toArray().tolist()
    if len(coefficients) != len(features):
        raise ValueError("model and feature list differ in length")
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(features, coefficients))]
    rows.append((len(features), "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, TERMS_DDL)


def stored_terms(terms: DataFrame, model_id: int, features: Sequence[str]) -> tuple[list[float], float]:
    """Coefficients, in the order of `features`, and intercept of one stored model.

    They are fetched to the driver and baked into the scoring expression.  No
    more rows are fetched than tell whether the model has just these features.
    """
    rows = (
        terms.where(F.col("model_id") == model_id)
        .select("position", "term", "value")
        .dropDuplicates(["position", "term"])
        .orderBy(F.col("position").asc_nulls_first())
        .limit(len(features) + 2)
        .collect()
    )
    found = [(r["position"], r["term"]) for r in rows if r["position"] is not None]
    intercepts = [r["value"] for r in rows if r["position"] is None]
    if len(intercepts) != 1:
        raise ValueError(f"model {model_id} needs exactly one intercept, found {len(intercepts)}")
    if found != list(enumerate(features)):
        raise ValueError(f"model {model_id} has terms {found}, not the features {list(features)}")
    return [r["value"] for r in rows if r["position"] is not None], intercepts[0]


def linear_prediction(features: Sequence[str], coefficients: Sequence[float], intercept: float):
    """w0*x0 + w1*x1 + ... added left to right, then the intercept, as doubles."""
    if len(features) != len(coefficients):
        raise ValueError("features and coefficients differ in length")
    total = None
    for name, w in zip(features, coefficients):
        product = F.lit(float(w)) * F.col(name)
        total = product if total is None else total + product
    return (total if total is not None else F.lit(0.0)) + F.lit(float(intercept))


def score_with_terms(df: DataFrame, terms: DataFrame, model_id: int, features: Sequence[str], output: str = "prediction") -> DataFrame:
    """Add a prediction from a stored model's coefficients.

    The coefficients become literals, so scoring is one generated
    expression with no join and no vector column.
    """
    return df.withColumn(output, linear_prediction(features, *stored_terms(terms, model_id, features)))


def score_with_model(df: DataFrame, model, features: Sequence[str], output: str = "prediction") -> DataFrame:
    """Add a prediction from a fitted model's coefficients as an expression."""
    coefficients = model.coefficients.toArray().tolist()
    return df.withColumn(output, linear_prediction(features, coefficients, model.intercept))


def transform_with_model(df: DataFrame, model, features: Sequence[str], output: str = "prediction") -> DataFrame:
    """Score with the model object itself (vector assembly and MLlib's dot)."""
    assembled = assemble_features(df, features, "__features")
    return model.setFeaturesCol("__features").setPredictionCol(output).transform(assembled).drop("__features")


def save_model(model, path: str) -> None:
    """Save a fitted model into a new folder; an existing folder is an error.

    Nothing already at `path` is ever replaced.
    """
    model.write().save(path)


def load_model(path: str):
    """Load a model saved by :func:`save_model`."""
    from pyspark.ml.regression import LinearRegressionModel

    return LinearRegressionModel.load(path)


def training_rmse(df: DataFrame, features: Sequence[str], coefficients: Sequence[float], intercept: float, label: str = LABEL) -> float:
    """Root mean squared training error of a linear model, in one pass."""
    residual = F.col(label) - linear_prediction(features, coefficients, intercept)
    return df.agg(F.sqrt(F.avg(residual * residual))).first()[0]
