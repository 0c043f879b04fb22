"""Vectors held in array columns, as matrices inside Python tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = F.exists(F.col(vector), lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column as doubles; a vector shorter than `width` is filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) == len(column) * width:
        return values.reshape(len(column), width)
    filled = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
