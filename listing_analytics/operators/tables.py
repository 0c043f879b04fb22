"""Listings kept as text tables keyed by VIN, and changes to their layout.

Values are stored as text so no parsing rule can lose a row.  The key must
be present and short; other values must fit their declared width.  Rows
that don't fit are set aside with a reason, never cut, and never stop the
load.  One row per VIN is kept: the first by listing id, and a VIN that is
already stored keeps its old row, so reruns add nothing.

Layout changes use Spark's catalog: adding columns is ``ALTER TABLE ... ADD
COLUMNS``; dropping or re-declaring columns rewrites the table into a new
location and swaps the catalog entry over to it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.cleaning import drop_unused_columns
from listing_analytics.operators.publish import first_row_per_key, new_keys_only
from listing_analytics.schema import (
    STORED_TEXT_COLUMNS,
    TEXT_KEY_WIDTH,
    TEXT_VALUE_WIDTH,
    TEXT_WIDE_VALUE_WIDTH,
    UNUSED_COLUMNS,
)
from listing_analytics.workspace import unique_name

ORDER_COLUMN = "__listing_order"


def timestamp_text(c: str) -> F.Column:
    """A timestamp as ISO-8601 text in UTC with microseconds, e.g.
    ``2021-01-09T21:24:06.111157Z``, whatever the session's time zone.

    It is put together from the microseconds since 1970, so hours that a time
    zone skips or repeats don't matter.
    """
    micros, day = F.unix_micros(c), 86_400_000_000
    date = F.date_from_unix_date(F.floor(micros / F.lit(day)).cast("int")).cast("string")
    rest = F.pmod(micros, F.lit(day))
    hours, minutes, seconds = (F.floor(rest / F.lit(unit)) for unit in (3_600_000_000, 60_000_000, 1_000_000))
    text = F.format_string("%sT%02d:%02d:%02d.%06dZ", date, hours, minutes % 60, seconds % 60, rest % 1_000_000)
    return F.when(F.col(c).isNotNull(), text)


def as_text(df: DataFrame, keep_order: bool = True) -> DataFrame:
    """Every column cast to text, nulls kept as null.

    Numbers print as decimal digits and timestamps as UTC ISO-8601 text.
    With `keep_order`, the numeric listing id is carried along in a helper
    column so "first row" means the smallest id, not the smallest text.
    """
    cols = [
        (timestamp_text(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name).cast("string")).alias(f.name)
        for f in df.schema.fields
    ]
    if keep_order and "listing_id" in df.columns:
        cols.append(F.col("listing_id").cast("bigint").alias(ORDER_COLUMN))
    return df.select(*cols)


def pruned_text_rows(listings: DataFrame, drop: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Listings without the unused columns, every value as text."""
    return as_text(drop_unused_columns(listings, drop))


def text_reject_reason(
    df: DataFrame,
    key: str = "vin",
    key_width: int = TEXT_KEY_WIDTH,
    value_width: int = TEXT_VALUE_WIDTH,
):
    """Why a text row can't be stored, or null when it fits."""
    values = [c for c, t in df.dtypes if c not in (key, ORDER_COLUMN) and t == "string"]
    too_long = F.lit(False)
    for c in values:
        too_long = too_long | F.coalesce(F.length(c) > value_width, F.lit(False))
    return (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(F.length(key) > key_width, F.lit("key_too_long"))
        .when(too_long, F.lit("value_too_long"))
    )


def conform_text_rows(df: DataFrame, key: str = "vin", value_width: int = TEXT_VALUE_WIDTH) -> DataFrame:
    """Add ``reject_reason`` to text rows."""
    return df.withColumn("reject_reason", text_reject_reason(df, key, value_width=value_width))


def new_text_rows(
    conformed: DataFrame,
    stored: DataFrame | None = None,
    key: str = "vin",
    order: Sequence[str] = (ORDER_COLUMN,),
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Accepted rows, the first per key by `order` (listing id), minus stored keys."""
    accepted = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    firsts = first_row_per_key(accepted, key, list(order))
    return new_keys_only(firsts, stored, key, batch_keys) if stored is not None else firsts


def store_text_rows(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    location: str,
    checked: str,
    key: str = "vin",
    value_width: int = TEXT_WIDE_VALUE_WIDTH,
    order: Sequence[str] = (ORDER_COLUMN,),
) -> None:
    """Append text rows to `table`, creating it at `location` if needed.

    One pass over the input writes every row to the new folder `checked`
    under ``outcome=<accepted or reason>``; the rejected outcomes are the
    quarantine.  Then only accepted rows with keys not yet stored are
    appended, so the load can be rerun or resumed.  The table's files are
    listed before the append starts, so reading it while appending is safe.
    """
    conformed = conform_text_rows(rows.drop("reject_reason"), key, value_width)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    staged = conformed.withColumn("outcome", outcome).drop("reject_reason")
    staged.write.partitionBy("outcome").parquet(checked)
    # The schema is given so a batch with no rows reads back as empty.
    accepted = spark.read.schema(staged.schema).parquet(checked).where(F.col("outcome") == "accepted").drop("outcome")
    exists = spark.catalog.tableExists(table)
    stored = spark.table(table) if exists else None
    fresh = new_text_rows(accepted.withColumn("reject_reason", F.lit(None)), stored, key, order, accepted.select(key))
    if exists:
        append_by_name(spark, fresh.drop(ORDER_COLUMN), table)
    else:
        fresh.drop(ORDER_COLUMN).write.option("path", location).saveAsTable(table)


def has_data(spark: SparkSession, location: str) -> bool:
    """Whether Parquet data has been written at `location`."""
    try:
        spark.read.parquet(location).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def ensure_table(spark: SparkSession, table: str, location: str) -> bool:
    """Register the data at `location` as `table` if needed; True if the table exists.

    Lets a new process resume a load whose catalog entry it never saw.
    """
    if spark.catalog.tableExists(table):
        return True
    if not has_data(spark, location):
        return False
    spark.catalog.createTable(table, path=location, source="parquet")
    return True


def text_layout(names: Sequence[str], width: int, key: str = "vin", key_width: int = TEXT_KEY_WIDTH) -> list[tuple[str, str]]:
    """(name, SQL type) of a table that holds every value as text of limited length."""
    return [(name, f"VARCHAR({key_width if name == key else width})") for name in names]


def create_typed_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], location: str) -> None:
    """Declare `table` with (name, SQL type) columns, empty, at `location`; a table that exists stays as it is, rows and all.

    A VARCHAR(n) column makes Spark refuse longer text on every later write.
    """
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")


def described_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per column as the catalog declares it: position, column_name, data_type, max_length of text, and the table's n_rows."""
    declared = spark.sql(f"DESCRIBE TABLE {table}").collect()[: len(spark.table(table).columns)]
    length = [re.fullmatch(r"varchar\((\d+)\)", row["data_type"]) for row in declared]
    rows = [(i, row["col_name"], "string" if n else row["data_type"], int(n[1]) if n else None) for i, (row, n) in enumerate(zip(declared, length), 1)]
    described = spark.createDataFrame(rows, "position int, column_name string, data_type string, max_length int")
    return described.withColumn("n_rows", F.lit(spark.table(table).count()).cast("bigint"))


def append_by_name(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append `rows` to `table`, matching columns by name rather than position.

    Target columns the rows lack are written as null; rows with a column
    the target lacks are refused.
    """
    target = spark.table(table).schema
    extra = [c for c in rows.columns if c not in target.names]
    if extra:
        raise ValueError(f"{table} has no columns {', '.join(extra)}")
    aligned = [
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    rows.select(*aligned).write.insertInto(table)


def add_columns(spark: SparkSession, table: str, names: Sequence[str]) -> DataFrame:
    """Append text columns, null in every row; names already present are skipped.

    Names are compared ignoring case, as Spark resolves columns.
    """
    existing = {c.lower() for c in spark.table(table).columns}
    fresh, seen = [], set()
    for name in names:
        if name.lower() not in existing and name.lower() not in seen:
            fresh.append(name)
            seen.add(name.lower())
    if fresh:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{n}` STRING' for n in fresh)})")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def swap_in(spark: SparkSession, table: str, rows: DataFrame, location: str, ddl: str | None = None) -> DataFrame:
    """Write `rows` into a new table at `location` and give it `table`'s name.

    The old table is renamed aside (to ``<table>__previous_<id>``) only
    after the new data is fully written; nothing is dropped or deleted, so
    the old data stays available.  With `ddl`, the new table is declared
    with those column types first.
    """
    staged = unique_name(f"{table}__next")
    if ddl is None:
        rows.write.option("path", location).saveAsTable(staged)
    else:
        spark.sql(f"CREATE TABLE {staged} ({ddl}) USING parquet LOCATION '{location}'")
        rows.write.insertInto(staged)
    spark.sql(f"ALTER TABLE {table} RENAME TO {unique_name(table + '__previous')}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return spark.table(table)


def drop_columns(spark: SparkSession, table: str, names: Sequence[str], location: str) -> DataFrame:
    """Rewrite `table` without `names` (absent names are ignored) and swap it in."""
    return swap_in(spark, table, spark.table(table).drop(*names), location)


def drop_stored_text_columns(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Remove the free-text description and option list from a stored table."""
    return drop_columns(spark, table, STORED_TEXT_COLUMNS, location)


def widen_columns(
    spark: SparkSession,
    table: str,
    location: str,
    key: str = "vin",
    key_width: int = TEXT_KEY_WIDTH,
    width: int = TEXT_WIDE_VALUE_WIDTH,
) -> DataFrame:
    """Re-declare every non-key column as VARCHAR(width) in a rewritten table.

    Values that don't fit are rejected with their row rather than cut;
    the declared types make Spark check every later write as well.
    """
    current = spark.table(table)
    others = [c for c in current.columns if c != key]
    ddl = ", ".join([f"`{key}` VARCHAR({key_width}) NOT NULL"] + [f"`{c}` VARCHAR({width})" for c in others])
    fits = F.col(key).isNotNull() & (F.length(key) <= key_width)
    for c in others:
        fits = fits & F.coalesce(F.length(c) <= width, F.lit(True))
    return swap_in(spark, table, current.where(fits).select(key, *others), location, ddl)
