"""Reading and writing listings and text files.

Listings arrive as headered CSV exports whose columns are all text.  Free
text (descriptions) may hold commas, doubled quotes and newlines, so the
reader parses quoted fields across lines by default.  That makes each
file a single input split, which is why exports come as many part files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marks nulls on read.  Spark's default null marker is the empty string,
# which would also turn a quoted empty field ("") into null; with this
# marker only an unquoted empty field is null.
NULL_MARK = "\u0000"

# Five-digit file number in a part file's name: part-NNNNN-<uuid>-c000.csv.
FILE_NUMBER_PATTERN = r"^part-([0-9]{5})"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_number(path_col) -> F.Column:
    """The five-digit part number at the start of a file name, as an int."""
    return F.regexp_extract(path_col, FILE_NUMBER_PATTERN, 1).try_cast("int")


def read_listings_csv(spark: SparkSession, paths, multi_line: bool = True, **options) -> DataFrame:
    """Headered listings CSV with every column as nullable text.

    Header names are kept as written and extra columns are tolerated.
    Quoted fields may contain commas, doubled quotes and newlines.  An
    empty unquoted field reads as null and a quoted empty field as the
    empty string; spaces are kept byte for byte.  `options` are the
    reader's own, or a `schema` in place of the header's names.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("nullValue", NULL_MARK)
    if multi_line:
        reader = reader.option("multiLine", True).option("escape", '"')
    if "schema" in options:
        reader = reader.schema(options.pop("schema"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(paths)


def numbered_paths(folder: str, numbers: Iterable[int]) -> list[str]:
    """Glob patterns of the part files with the given numbers."""
    return [f"{folder.rstrip('/')}/part-{n:05d}-*" for n in sorted(set(numbers))]


def read_listing_files(spark: SparkSession, folder: str, numbers: Iterable[int], **options) -> DataFrame:
    """The chosen numbered part files as one table, with ``file_no``.

    Only the named files are listed and read; each file's header is
    skipped.  A number with no file is an error, as a missing export is.
    """
    df = read_listings_csv(spark, numbered_paths(folder, numbers), **options)
    return df.withColumn("file_no", file_number(F.col("_metadata.file_name")))


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """One row per line, without its line feed; empty lines and carriage returns are kept."""
    return spark.read.text(paths, lineSep="\n")


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV part files to a new folder; an existing folder is an error.

    Fields holding a comma, quote or newline are quoted with quotes
    doubled, nulls are written as empty fields, and leading or trailing
    spaces are kept (Spark trims them on write by default).
    """
    (
        df.write.mode("errorifexists")
        .option("header", header)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_with_schema(spark: SparkSession, path: str, columns: Sequence[str], header: bool = False) -> DataFrame:
    """Read back a CSV folder with the given text columns."""
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(ddl)
        .option("header", header)
        .option("nullValue", NULL_MARK)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
