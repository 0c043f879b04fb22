"""Removing passages that documents share.

A passage is a run of whole lines: one long line, or several lines of some
length together.  From every line on, and from every line back, the shortest
run that is a passage is taken and hashed.  These runs depend on nothing but
their own lines, so a repeated passage holds the same ones wherever it stands
and whatever surrounds it, and together they cover all its lines.  Of equal
runs the first one, by document id and place, stays, and the others are cut
out.  So each line that goes still stands in an earlier place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.workspace import run_folder

#: Several lines are a passage from so many characters on; shorter ones stay wherever they repeat: headings, signatures and blank lines.
LEAST_CHARS = 80
#: One line is a passage from so many words on, or so many characters, as some scripts put no spaces between words.
LONG_WORDS, LONG_CHARS = 50, 300
#: A run whose lines weigh so much together is a passage.  Each line weighs 1 at least, so no run has more lines.
FULL = LEAST_CHARS + 1


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bound(value: Column, use) -> Column:
    """`use` of a value that is computed once, however often `use` names it."""
    return F.transform(F.array(value), use).getItem(0)


def _weight(line: Column) -> Column:
    """FULL for a long line; else its characters and line feed, but less than FULL."""
    chars = F.length(line)
    # So many words have at least as many characters, and a space between each two.
    wordy = (chars >= 2 * LONG_WORDS - 1) & (F.size(F.split(F.trim(line), r"\s+")) >= LONG_WORDS)
    return F.when((chars >= LONG_CHARS) | wordy, F.lit(FULL)).otherwise(F.least(chars + 1, F.lit(FULL - 1)))


def _lines_to_fill(weights: Column) -> Column:
    """How many of the first weights make a passage; null if all of them don't."""
    start = F.struct(F.lit(0).alias("weight"), F.lit(0).alias("lines"))

    def step(run: Column, weight: Column) -> Column:
        return F.when(run["weight"] >= FULL, run).otherwise(F.struct((run["weight"] + weight).alias("weight"), (run["lines"] + 1).alias("lines")))

    return F.aggregate(weights, start, step, lambda run: F.when(run["weight"] >= FULL, run["lines"]))


def line_chunks(text: Column) -> Column:
    """The shortest passages from each line of a text on and back: array of (first line from 0, number of lines, digest)."""

    def of_lines(lines: Column) -> Column:
        weights, digests = F.transform(lines, _weight), F.transform(lines, lambda line: F.sha2(line, 256))
        return _bound(F.struct(weights.alias("weights"), digests.alias("digests")), of_facts)

    def of_facts(facts: Column) -> Column:
        weights = facts["weights"]

        def onward(place: Column, most: int) -> Column:
            return _lines_to_fill(F.slice(weights, place + 1, most))

        def back(place: Column, most: int) -> Column:
            first = F.greatest(place - most + 1, F.lit(0))
            return _lines_to_fill(F.reverse(F.slice(weights, first + 1, place - first + 1)))

        # Two lines mostly do; only where they don't are more looked at.  A run is one number here, so that equal ones are quickly found.
        places = F.sequence(F.lit(0), F.size(weights) - 1)
        width = FULL + 1
        ahead = F.transform(places, lambda p: p.cast("long") * width + F.coalesce(*[onward(p, most) for most in (2, 8, FULL)]))
        behind = F.transform(places, lambda p: _bound(F.coalesce(*[back(p, most) for most in (2, 8, FULL)]), lambda n: (p - n + 1).cast("long") * width + n))
        runs = F.array_distinct(F.array_compact(F.concat(ahead, behind)))

        def chunk(run: Column) -> Column:
            first, lines = F.floor(run / width).cast("int"), F.pmod(run, F.lit(width)).cast("int")
            digest = F.unhex(F.sha2(F.array_join(F.slice(facts["digests"], first + 1, lines), ""), 256))
            return F.struct(first.alias("first"), lines.alias("lines"), digest.alias("digest"))

        return F.transform(runs, chunk)

    return _bound(_lines(text), of_lines)


def repeated_chunks(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, first, lines) of every passage that an earlier document, or an earlier place, holds as well.

    `version` is a hash of the text that tells apart rows with the same id.
    A passage that overlaps its own first occurrence isn't a repetition.
    """
    folder = run_folder(spark, "line_chunks")
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), line_chunks(F.col(text_column)).alias("chunks"))
    found = rows.select("id", "version", F.explode("chunks").alias("chunk")).select("id", "version", "chunk.*")
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    originals = found.groupBy("digest").agg(F.min(F.struct("id", "version", "first")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same_text = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("version") == F.col("original.version"))
    again = ~same_text | (F.col("first") >= F.col("original.first") + F.col("lines"))
    return found.join(originals, "digest").where(again).select("id", "version", "first", "lines")


def without_repeated_chunks(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`documents` with repeated passages cut out of the text, and removed_lines, the number of lines that went.

    A text that holds nothing else becomes empty.  Null stays null; equal rows
    with the same id count as one document and keep the same text; rows
    without an id come before all others.
    """
    removed = repeated_chunks(spark, documents, id_column, text_column)
    spans = removed.groupBy("id", "version").agg(F.collect_set(F.struct("first", "lines")).alias("spans"))
    every = F.flatten(F.transform("spans", lambda c: F.sequence(c["first"], c["first"] + c["lines"] - 1)))
    spans = spans.select("id", "version", F.array_distinct(every).alias("__gone"))
    keyed = documents.withColumn("__version", F.xxhash64(text_column))
    same = F.col(id_column).eqNullSafe(F.col("id")) & (F.col("__version") == F.col("version"))
    joined = keyed.join(spans, same, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(_lines(F.col(text_column))) - 1), "__gone")
    lines = _bound(_lines(F.col(text_column)), lambda every: F.array_join(F.transform(kept, lambda k: F.get(every, k)), "\n"))
    return joined.select(
        *[F.col(f"`{c}`") if c != text_column else F.when(F.col("__gone").isNull(), F.col(c)).otherwise(lines).alias(c) for c in documents.columns if c != "removed_lines"],
        F.when(F.col("__gone").isNull(), F.lit(0)).otherwise(F.size("__gone")).alias("removed_lines"),
    )
