"""Cars compared with similar ones, and names found for misspelt ones, against plain versions on rows made up for the tests."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators.suggestions import nearest_names
from listing_analytics.plans import market


@pytest.mark.parametrize("block", [12, 10_000])
def test_similar_cars_in_one_large_group(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(market, "MILEAGE_BLOCK", block)
    random.seed(block)
    cars = [(f"V{i:03}", str(random.choice((0, 0, random.randrange(90)))), str(random.randrange(1, 50))) for i in range(300)]
    one = spark.read.parquet(f"{sf0001}/listings.parquet").limit(1).drop("vin", "mileage", "price")
    listings = one.withColumns({"make_name": F.lit("M"), "model_name": F.lit("X"), "year": F.lit("2020")})
    listings = listings.crossJoin(spark.createDataFrame(cars, "vin string, mileage string, price string"))
    got = {r.vin: (r.n_similar, r.similar_price) for r in market.similar_car_prices(listings).collect()}
    for vin, mileage, _ in cars:
        near = sorted((abs(float(m) - float(mileage)), v, float(p)) for v, m, p in cars if v != vin)[:10]
        assert got[vin] == (10, median(p for _, _, p in near))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_lose_none(spark):
    random.seed(5)
    names = sorted({"".join(random.choices("abé", k=random.randrange(9))) for _ in range(80)})
    texts = ["".join(random.choices("abé", k=random.randrange(11))) for _ in range(150)] + ["", " ABA\t", "'; DROP", None, "a" * 3000]
    weights = {name: i % 3 for i, name in enumerate(names)}
    rows = nearest_names(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([*weights.items(), (None, 9)], "name string, weight long"))
    expected = {}
    for text in {t for t in texts if t is not None}:
        distance, _, name = min((_edits(text.strip().lower(), name), -weights[name], name.encode()) for name in names)
        if distance <= 2:
            expected[text] = (name.decode(), distance)
    assert {r.text: (r.suggestion, r.distance) for r in rows.collect()} == expected
