"""License notices in texts, found by ordered signature rules.

A text that holds no word of a signature's gate is passed over, and of the others only the
signatures whose keyword it holds are tried.  Where detections overlap, one
that lies inside a detection of higher priority is suppressed.  All steps are
column expressions; places are counted in words.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.license_rules import CONFIDENCE, Rule, gate, rules

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_count(text: Column) -> Column:
    """The number of words (runs of ASCII letters, digits and non-ASCII characters); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(every: list[Rule]) -> Column:
    """The rules as one constant: for each keyword, its rules with their numbers."""
    families: dict[str, list[dict]] = {}
    for number, rule in enumerate(every):
        item = {"rule": number, "label": rule.label, "tier": rule.tier, "base": rule.base, "pattern": f"(?i) {rule.pattern}(?= )"}
        families.setdefault(rule.keyword, []).append(item)
    table = [{"keyword": keyword, "rules": held} for keyword, held in families.items()]
    return F.from_json(F.lit(json.dumps(table)), "array<struct<keyword:string,rules:array<struct<rule:int,label:string,tier:int,base:boolean,pattern:string>>>>")


def license_detections(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, version, rule, label, tier, base, start, end, kept): one row for each place where a signature matches.

    `start` and `end` count words, from 0 and exclusive.  `kept` is false for a
    detection inside one of higher priority: a lower tier, or an earlier or
    longer one of its own tier.  `base` marks the phrases that count in any
    case.  `version` is a hash of the text; equal rows with the same id give
    their detections once.
    """
    some = documents.where(F.col(text_column).rlike(gate())).select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("version"),
        F.concat(F.lit(" "), F.trim(F.regexp_replace(text_column, _BETWEEN, " ")), F.lit(" ")).alias("words"),
    )
    lower = F.lower("words")
    held = F.flatten(F.transform(F.filter(_rule_table(rules()), lambda f: F.contains(lower, f["keyword"])), lambda f: f["rules"]))
    tried = some.select("id", "version", "words", F.explode(held).alias("r")).select("id", "version", "words", "r.*")
    matches = F.regexp_extract_all("words", "pattern", F.lit(0))
    parts = F.slice(F.split("words", F.col("pattern"), -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(parts, matches, lambda part, match: F.struct(_spaces(part).alias("skipped"), _spaces(match).alias("length")))
    places = tried.select("id", "version", "rule", "label", "tier", "base", F.posexplode(pairs).alias("n", "place")).select("*", "place.*").drop("place").distinct()

    # Rows of a text are brought together once, for both windows.
    so_far = Window.partitionBy("id", "version", "rule").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("skipped") + F.col("length")).over(so_far)
    spans = places.repartition("id", "version").withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    earlier = Window.partitionBy("id", "version").orderBy("start", F.desc("end"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = {f"reach_{tier}": F.max(F.when(F.col("tier") == tier, F.col("end"))).over(earlier) for tier in range(len(CONFIDENCE))}
    inside = F.lit(False)
    for tier in range(len(CONFIDENCE)):
        inside = inside | ((F.col("tier") >= tier) & (F.coalesce(f"reach_{tier}", F.lit(-1)) >= F.col("end")))
    return spans.withColumns(reach).select("id", "version", "rule", "label", "tier", "base", "start", "end", (~inside).alias("kept"))


def license_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: its words, the places of the base phrases, the labels found and how sure the best one is.

    n_base, first_word and last_word cover all places of the base phrases;
    `labels` adds those of the detections that were kept.  A text without a
    detection, null included, has no labels and score 0.
    """
    found = license_detections(documents, id_column, text_column)
    base, kept = F.col("base"), F.col("kept") | F.col("base")
    sure = F.element_at(F.array(*map(F.lit, CONFIDENCE)), F.col("tier") + 1)
    summed = found.groupBy("id", "version").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(kept, F.col("label"))).alias("labels"),
        F.max(F.when(kept, sure)).alias("score"),
    )
    every = documents.select(F.col(id_column), F.xxhash64(text_column).alias("__version"), word_count(F.col(text_column)).alias("n_words"))
    joined = every.join(summed, F.col(id_column).eqNullSafe(F.col("id")) & (F.col("__version") == F.col("version")), "left")
    listed = {name: F.coalesce(F.array_join(F.array_sort(name), ","), F.lit("")) for name in ("base_labels", "labels")}
    return joined.withColumns(listed).select(
        id_column, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word", "base_labels", "labels", F.coalesce("score", F.lit(0.0)).alias("score")
    )
