"""Whitening of embedding vectors: uncorrelated components of variance 1, the most telling first.

Each task sums up its own rows, so only one small matrix per task is shuffled
and a single one, as wide as a vector, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.spectrum import leading_eigenpairs
from listing_analytics.llm.vectors import is_usable, matrix


@dataclass
class Moments:
    """Number of rows, their mean, and their covariance with divisor `rows`; `sums` has each dimension's exact sum if entries are whole."""

    rows: int
    sums: list[int]
    mean: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """What to subtract from a vector and what to multiply it by; `explained` is each component's share of the variance."""

    moments: Moments
    directions: np.ndarray
    explained: np.ndarray


def _sums(vectors: DataFrame, column: str, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, sums and sums of products of the vectors minus `centre`."""
    width = len(centre)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch.column(0), width) - centre])
            total += rows.T @ rows
        yield pa.record_batch({"place": np.arange(total.size), "amount": total.ravel()})

    parts = vectors.select(column).mapInArrow(partial, "place long, amount double")
    found = parts.groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
    total = np.zeros((width + 1) ** 2)
    total[found["place"]] = found["amount"]
    total = total.reshape(width + 1, width + 1)
    return round(total[0, 0]), total[0, 1:], total[1:, 1:]


def moments(vectors: DataFrame, column: str) -> Moments:
    """Mean and covariance of an array column without nulls; the mean is taken off before anything is multiplied."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    rows, sums, _ = _sums(vectors, column, np.zeros(width))
    centre = np.rint(sums / max(rows, 1))
    rows, sums, products = _sums(vectors, column, centre)
    rest = sums / max(rows, 1)
    exact = [round(s) + rows * int(c) for s, c in zip(sums, centre, strict=True)]
    return Moments(rows, exact, centre + rest, products / max(rows, 1) - np.outer(rest, rest))


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The leading principal components of the usable vectors, scaled to variance 1.

    Vectors that are null or have null or infinite entries take no part; one
    that is shorter than the others counts as filled up with zeros.  There are
    fewer components than asked for if the vectors vary in fewer directions,
    and none for an empty table or equal vectors.
    """
    found = moments(vectors.where(is_usable(column)), column)
    values, directions = leading_eigenpairs(found.covariance, components)
    return Whitening(found, directions / np.sqrt(values)[:, None], values / max(np.trace(found.covariance), np.finfo(float).tiny))


def whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The usable rows of `vectors` with `whitened`, an array of the components; a column of that name is replaced."""
    mean, turned = model.moments.mean, model.directions.T

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (matrix(batch, len(mean)) - mean) @ turned
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return vectors.where(is_usable(column)).withColumn("whitened", F.arrow_udf(project, "array<double>")(F.col(column)))


def distance_from_identity(vectors: DataFrame, column: str) -> float:
    """The largest difference between the covariance of an array column and the identity matrix; 0 without components."""
    covariance = moments(vectors, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
