"""Linear price models from mergeable statistics.

Row count, means and covariances of the features and the price are all that a
linear fit needs.  Spark combines them in one aggregate, partly in each task,
and those of two sets of rows add up to those of both.  So a model can be
fitted for any group, or for a running total of groups, without going through
the rows again; the solver works on one small matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.model import TERMS_DDL, linear_prediction
from listing_analytics.schema import ELASTIC_NET_PARAM, LABEL, REG_PARAM


def moments(features: Sequence[str], label: str = LABEL) -> Column:
    """An aggregate column with what :class:`Moments` holds, over columns without nulls."""
    columns = [*features, label]
    pairs = [F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    return F.struct(F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, columns)).alias("means"), F.array(*pairs).alias("covariances"))


@dataclass(frozen=True)
class Moments:
    """Row count, means and covariances (divisor n) of the features and, last, the label."""

    n: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, row: Row) -> Moments:
        """The value of a :func:`moments` column; zeros for no rows."""
        means = np.array([m or 0.0 for m in row["means"]])
        covariances = np.zeros((len(means), len(means)))
        covariances[np.triu_indices(len(means))] = [c or 0.0 for c in row["covariances"]]
        return cls(row["n"], means, np.triu(covariances) + np.triu(covariances, 1).T)

    def __add__(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        share, gap = other.n / n, other.means - self.means
        within = self.covariances * (1 - share) + other.covariances * share
        return Moments(n, self.means + gap * share, within + np.outer(gap, gap) * share * (1 - share))


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by feature, the intercept, and the root mean squared error over the rows of the fit."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    rmse: float

    def prediction(self) -> Column:
        """The predicted price as a column expression."""
        return linear_prediction(self.features, self.coefficients, self.intercept)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Coefficients by position, then the intercept, as a table."""
        named = [*zip(self.features, self.coefficients, strict=True), ("intercept", self.intercept)]
        return spark.createDataFrame([(i, name, float(value)) for i, (name, value) in enumerate(named)], TERMS_DDL)


def root_mean_squared_error(found: Moments, coefficients: Sequence[float], intercept: float) -> float:
    """The error of a linear model over the rows that `found` sums up, which need not be those of its fit."""
    w = np.append(-np.asarray(coefficients), 1.0)  # the error is linear in the features and the label
    return float(np.sqrt(max(w @ found.covariances @ w, 0.0) + (w @ found.means - intercept) ** 2))


def least_squares_slopes(covariances: np.ndarray) -> np.ndarray:
    """Coefficients that minimise the squared error, without a penalty; the smallest ones if several do."""
    spread = np.sqrt(np.diag(covariances)[:-1])
    spread[spread == 0] = 1.0  # a constant feature gets no coefficient either way
    scaled = covariances[:-1, :-1] / np.outer(spread, spread)
    return np.linalg.lstsq(scaled, covariances[:-1, -1] / spread, rcond=1e-12)[0] / spread


def fit_elastic_net(found: Moments, features: Sequence[str], reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM) -> LinearModel:
    """The elastic-net regression that MLlib converges to, by coordinate descent on the correlations.

    Features are standardized for the penalty, the intercept is free, and a
    constant feature gets a coefficient of 0.
    """
    spread = np.sqrt(np.diag(found.covariances))
    used = np.flatnonzero(spread[:-1] > 0) if spread[-1] > 0 else np.array([], int)
    weights = np.zeros(len(features))
    if len(used):
        alike = (found.covariances / np.outer(np.where(spread > 0, spread, 1.0), np.where(spread > 0, spread, 1.0)))[np.ix_(used, used)]
        towards = found.covariances[used, -1] / spread[used]
        lasso, ridge = reg_param * elastic_net_param, reg_param * (1 - elastic_net_param) / spread[-1]
        w = np.zeros(len(used))
        for _ in range(100_000):
            before = w.copy()
            for j in range(len(used)):
                pull = towards[j] - alike[j] @ w + w[j]
                w[j] = np.sign(pull) * max(abs(pull) - lasso, 0.0) / (1.0 + ridge)
            if np.abs(w - before).max() <= 1e-12 * spread[-1]:
                break
        weights[used] = w / spread[used]
    intercept = float(found.means[-1] - weights @ found.means[:-1])
    return LinearModel(tuple(features), tuple(map(float, weights)), intercept, root_mean_squared_error(found, weights, intercept))


def is_outlier(model: LinearModel, limit: float, label: str = LABEL) -> Column:
    """Whether a price lies more than `limit` root mean squared errors off its prediction.

    Errors that come from rounding alone are none, so a perfect fit has no outliers.
    """
    off = F.abs(F.col(label) - model.prediction())
    return off > F.greatest(F.lit(limit * model.rmse), F.abs(F.col(label)) * 1e-9 + 1e-9)


def fit_without_outliers(rows: DataFrame, features: Sequence[str], limit: float = 3.0) -> tuple[list[LinearModel], Column]:
    """Fits, leaves out rows whose price doesn't fit, and fits again, until no row has to go.

    Returns the model of each round, the last of which removed nothing, and the
    round that removed a row, from 1, as a column expression (null: it stayed).
    Each round is one aggregate over `rows`, which callers keep parsed.  No rows
    give no model.
    """
    models: list[LinearModel] = []
    removed, left = F.lit(None).cast("int"), None
    while True:
        found = Moments.of(rows.where(removed.isNull()).agg(moments(features).alias("m")).first()["m"])
        if found.n == left or not found.n:
            return models, removed
        models.append(fit_elastic_net(found, features))
        removed = F.coalesce(removed, F.when(is_outlier(models[-1], limit), F.lit(len(models))))
        left = found.n
