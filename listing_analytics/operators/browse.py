"""Browsing and searching published predictions, one page at a time.

A page is a top-k by make (binary text order, nulls last) then VIN, so
Spark plans it as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge.  Numbering happens after
the limit, on at most k rows.  Very long pages are numbered by a global
sort instead (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.text import percent_label
from listing_analytics.operators.ranking import first_rows
from listing_analytics.schema import PAGE_COLUMNS, PAGE_LIMIT, PAGE_STEP, SEARCH_PLACEHOLDER


def page_order() -> list:
    """Make ascending (binary text order, nulls last), then VIN."""
    return [F.col("make").asc_nulls_last(), F.col("vin").asc_nulls_last()]


def page_size(size) -> int:
    """A page size as a non-negative integer; anything else raises ValueError.

    Accepts an int or text of digits with optional surrounding spaces.
    """
    if isinstance(size, bool):
        raise ValueError(f"page size must be a non-negative integer, got {size!r}")
    if isinstance(size, int):
        value = size
    elif isinstance(size, str) and size.strip().isdigit() and size.strip().isascii():
        value = int(size.strip())
    else:
        raise ValueError(f"page size must be a non-negative integer, got {size!r}")
    if value < 0:
        raise ValueError(f"page size must be a non-negative integer, got {size!r}")
    return value


def search_filter(term: str | None) -> str | None:
    """The model a search term filters on, or None for an unfiltered page."""
    if term is None or term == "" or term == SEARCH_PLACEHOLDER:
        return None
    return term


def filter_by_model(predictions: DataFrame, model: str) -> DataFrame:
    """Rows whose model equals `model` exactly; the term is a literal value."""
    return predictions.where(F.col("model") == F.lit(model))


def with_accuracy_label(df: DataFrame) -> DataFrame:
    """Add ``accuracy_text``, the absolute accuracy as a percent label."""
    return df.withColumn("accuracy_text", percent_label("difference"))


def page(predictions: DataFrame, term: str | None = None, limit=PAGE_LIMIT) -> DataFrame:
    """One result page: optional exact model filter, ordered, limited, numbered."""
    return _page(predictions, search_filter(term), page_size(limit))


def _page(predictions: DataFrame, model: str | None, size: int) -> DataFrame:
    rows = filter_by_model(predictions, model) if model is not None else predictions
    return with_accuracy_label(first_rows(rows, page_order(), size)).select(*PAGE_COLUMNS)


def first_page(predictions: DataFrame, limit=PAGE_LIMIT) -> DataFrame:
    """The opening page: no filter, the first `limit` rows by make."""
    return page(predictions, None, limit)


def load_more(predictions: DataFrame, term: str | None = None, limit=PAGE_LIMIT, times: int = 1, step: int = PAGE_STEP) -> DataFrame:
    """The page grown by `step` rows `times` times; the whole longer prefix.

    `term` is the stored one, so any text but the empty one is a model name.
    """
    return _page(predictions, term or None, page_size(limit) + step * page_size(times))


def display_accuracy(predictions: DataFrame) -> DataFrame:
    """Every row's signed accuracy next to its absolute percent label."""
    return predictions.select("vin", "difference", percent_label("difference").alias("accuracy_text"))
