"""Keyword search over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.text import contains_keyword

DEFAULT_KEYWORD = "python"


def keyword_lines(lines: DataFrame, keyword: str = DEFAULT_KEYWORD, column: str = "value") -> DataFrame:
    """Lines whose lower-cased text contains `keyword`, also inside words."""
    return lines.where(contains_keyword(column, keyword))


def keyword_line_counts(lines: DataFrame, keyword: str = DEFAULT_KEYWORD, column: str = "value", by=()) -> DataFrame:
    """All lines and keyword lines, counted in a single pass.

    With `by`, one row per group; otherwise one row for the whole input.
    """
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(contains_keyword(column, keyword)).alias("matching"),
    ]
    return lines.groupBy(*by).agg(*aggs) if by else lines.agg(*aggs)
