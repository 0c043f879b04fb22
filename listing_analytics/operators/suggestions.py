"""Which known name a misspelt one probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: str) -> Column:
    """Without white space at its ends, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def nearest_names(texts: DataFrame, names: DataFrame, edits: int = 2) -> DataFrame:
    """For each of `texts` (text) the nearest of `names` (name, weight) within `edits` single-character changes: text, suggestion, distance.

    Both are compared trimmed and in lower case; among names equally near, the
    one with the greatest weight wins, then the first in binary order.  Texts
    without such a name, and null texts, have no row.

    A name is cut into one piece more than there may be edits, so one piece
    stands unchanged in the text, moved by `edits` places at most.  Texts and
    names are joined on these pieces, and only such pairs are compared.
    """
    shifts = F.expr(f"sequence(-{edits}, {edits})")
    piece = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")

    def bound(number: Column) -> Column:
        return F.floor(number * F.col("length") / (edits + 1)).cast("int")

    def cut(of: str, shift: Column) -> Column:
        return F.substring(of, F.col("start") + shift + 1, F.col("end") - F.col("start"))

    def pieces(rows: DataFrame) -> DataFrame:
        return rows.select("*", piece).withColumns({"start": bound(F.col("piece")), "end": bound(F.col("piece") + 1)})

    known = names.where("name IS NOT NULL").withColumn("plain_name", _plain("name"))
    known = pieces(known.withColumn("length", F.char_length("plain_name"))).withColumn("part", cut("plain_name", F.lit(0)))
    asked = texts.where("text IS NOT NULL").select("text").distinct().withColumn("plain_text", _plain("text"))
    asked = pieces(asked.withColumn("length", F.explode(F.transform(shifts, lambda s: F.char_length("plain_text") + s))).where("length >= 0"))
    asked = asked.withColumn("shift", F.explode(shifts)).where("start + shift >= 0").withColumn("part", cut("plain_text", F.col("shift")))
    asked = asked.select("text", "plain_text", "length", "piece", "part").distinct()

    pairs = asked.join(known.select("name", "weight", "plain_name", "length", "piece", "part"), ["length", "piece", "part"])
    near = pairs.withColumn("distance", F.levenshtein("plain_text", "plain_name", edits)).where("distance >= 0")
    best = near.groupBy("text").agg(F.min(F.struct("distance", (-F.col("weight")).alias("rank"), "name")).alias("best"))
    return best.select("text", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
