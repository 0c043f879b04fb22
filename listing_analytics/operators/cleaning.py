"""Cleaning raw listings: pruning columns, parsing measures, dropping gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import parse_double
from listing_analytics.schema import (
    AS_OF_YEAR,
    ELEVEN_COLUMNS,
    IDENTIFIERS,
    MEASURES,
    UNUSED_COLUMNS,
)

# Cleaning rules: the main job needs identifiers and measures, the raw
# model only the measures.
RULES = {"eleven": ELEVEN_COLUMNS, "eight": MEASURES}


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail early, naming every missing column, instead of deep in a plan."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def drop_unused_columns(df: DataFrame, names: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove the named columns when present, keeping the rest in order."""
    return df.drop(*names)


def cast_measures(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    keep: Sequence[str] = ("listing_id", *IDENTIFIERS),
) -> DataFrame:
    """Keep `keep` unchanged and parse each measure from text to a double.

    Text that is not a number becomes null rather than failing the job.
    """
    require_columns(df, [*keep, *measures])
    return df.select(*keep, *[parse_double(m).alias(m) for m in measures])


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Whether a row has a value, and no NaN, in all of `columns`; infinity is a value.

    For a floating-point column the test is ``NOT isnan(coalesce(x, NaN))``:
    one reference to `x`, so when Catalyst pushes a filter below the
    projection that parses `x`, the parse is repeated once rather than twice.
    """
    types = dict(df.dtypes)
    keep = F.lit(True)
    for c in columns:
        if types[c] in ("double", "float"):
            keep = keep & ~F.isnan(F.coalesce(F.col(c), F.lit(float("nan"))))
        else:
            keep = keep & F.col(c).isNotNull()
    return keep


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, or a NaN measure, in any of `columns`; repeated rows are kept."""
    return df.where(is_complete(df, columns))


def derive_age(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add ``age = as_of_year - year`` as a double; it may be negative."""
    return df.withColumn("age", F.lit(float(as_of_year)) - F.col("year"))


def clean_listings(
    df: DataFrame, rule: str = "eleven", as_of_year: int = AS_OF_YEAR, extra: Sequence[str] = ()
) -> DataFrame:
    """Parse the measures and keep rows complete under `rule`.

    ``eleven`` requires the identifiers and measures and adds ``age``;
    ``eight`` requires only the measures (the raw model's input).
    `extra` columns are carried through unchanged.
    """
    if rule not in RULES:
        raise ValueError(f"unknown cleaning rule {rule!r}")
    require_columns(df, ["listing_id", *ELEVEN_COLUMNS, *extra])
    typed = cast_measures(df, keep=("listing_id", *IDENTIFIERS, *extra))
    clean = drop_incomplete(typed, RULES[rule])
    return derive_age(clean, as_of_year) if rule == "eleven" else clean


def preview(df: DataFrame, columns: Sequence[str], n: int = 5, order_by: str | None = None) -> DataFrame:
    """A quick look at `n` rows; with `order_by` the rows are repeatable."""
    narrowed = df.select(*columns)
    if order_by is not None:
        narrowed = narrowed.orderBy(order_by)
    return narrowed.limit(n)
