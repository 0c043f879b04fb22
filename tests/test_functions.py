"""Parsing, exact rounding and text expressions."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from listing_analytics.functions.numbers import parse_double, round_half_even_exact
from listing_analytics.functions.text import features_text, percent_label, split_bucket


def test_parse_double_accepts_numbers_only(spark):
    # Made-up measure texts covering clean, padded, exponent and junk forms.
    texts = [" 12 ", "1e3", "1,000", "", "--", "NaN", "Infinity", "12d", "0x10", "1.0E7", "$12,500", ".5", "5.", "+3", "\t7\n", None, "nan", "1_000"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.v for r in df.select("s", parse_double("s").alias("v")).collect()}
    assert got[" 12 "] == 12.0 and got["1e3"] == 1000.0 and got["1.0E7"] == 1e7
    assert got[".5"] == 0.5 and got["5."] == 5.0 and got["+3"] == 3.0 and got["\t7\n"] == 7.0
    assert math.isnan(got["NaN"]) and got["Infinity"] == float("inf")
    for junk in ["1,000", "", "--", "12d", "0x10", "$12,500", None, "nan", "1_000"]:
        assert got[junk] is None, junk


def test_exact_rounding_edge_values(spark):
    df = spark.createDataFrame([(x,) for x in [0.0005, 0.0025, 0.0055, 0.0625, 0.0, 1.0, -0.0625]], "x double")
    got = [r.r for r in df.select(round_half_even_exact("x", 3).alias("r")).collect()]
    assert got == [0.001, 0.003, 0.005, 0.062, 0.0, 1.0, -0.062]


def test_exact_rounding_matches_python_round(spark):
    random.seed(7)
    values = [i / 20000 for i in range(20001)] + [random.uniform(-1e5, 1e5) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_even_exact("x", 3).alias("r")).collect()
    assert all(r.r == round(r.x, 3) for r in rows)


def test_exact_rounding_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (float("inf"),)], "x double")
    got = [r.r for r in df.select(round_half_even_exact("x", 3).alias("r")).collect()]
    assert math.isnan(got[0]) and got[1] is None and got[2] == float("inf")


def test_features_text_ends_with_space(spark):
    df = spark.createDataFrame([(0.0, 0.529, 5.0, -1.0)], "a double, b double, c double, d double")
    assert df.select(features_text(["a", "b", "c", "d"])).first()[0] == "0.0 0.529 5.0 -1.0 "


def test_percent_label(spark):
    df = spark.createDataFrame([(v,) for v in ["100.00", "-90.00", "87.50", "-999.99", "0.00", "10.05"]], "d string")
    got = [r[0] for r in df.select(percent_label(F.col("d").cast("decimal(5,2)"))).collect()]
    assert got == ["100%", "90%", "87.5%", "999.99%", "0%", "10.05%"]


def test_split_bucket_is_stable_and_null_safe(spark):
    # Made-up VIN.
    df = spark.createDataFrame([("V0000000000000107",), (None,), ("",)], "vin string")
    got = [r[0] for r in df.select(split_bucket("vin", "42:", 10000)).collect()]
    assert all(0 <= b < 10000 for b in got)
    assert got[1] == got[2]


def test_values_too_large_for_decimals_stay_as_they_are(spark):
    from listing_analytics.functions import numbers

    values = [1e17, -1e17, 1.7976931348623157e308, 9007199254740993.0, 123456789012.3456]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(numbers.round_half_even_exact("v", 3)).collect()] == [round(v, 3) for v in values]
