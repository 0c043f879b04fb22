"""What the cars now on offer cost: each car's current listing, and how its price compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import is_finite
from listing_analytics.operators import cleaning, features, model, publish
from listing_analytics.operators.ranking import ordered_positions
from listing_analytics.plans import pricing
from listing_analytics.schema import ELEVEN_COLUMNS, SCALED_FEATURES

#: Mileages of one kind of car that are compared in one task.
MILEAGE_BLOCK = 10_000


def current_offers(listings: DataFrame) -> DataFrame:
    """The latest snapshot of each VIN, by scrape time, then listing id, as raw text.

    Each task keeps one row per VIN before the shuffle, so repeats and
    relistings of a car cost no more than one.
    """
    others = [c for c in ELEVEN_COLUMNS if c != "vin"]
    latest = F.max(F.struct("scraped_at", "listing_id", *others)).alias("offer")
    return listings.where(F.col("vin").isNotNull()).groupBy("vin").agg(latest).select("vin", "offer.*")


def underpriced_offers(listings: DataFrame, terms: DataFrame) -> DataFrame:
    """Cars offered below the price that the stored model predicts, numbered within each make by what a buyer saves.

    A car whose current offer can't be priced or published is left out; an
    older offer never stands in for it.  Ranks come from a global sort, so a
    make with most of the cars is spread over many tasks.
    """
    ranges = features.scaling_ranges(cleaning.clean_listings(listings, "eleven"))
    offers = pricing.clean_and_scale(current_offers(listings), ranges)
    scored = publish.conform_rows(model.score_with_terms(offers, terms, pricing.SCALED_MODEL_ID, SCALED_FEATURES))
    priced = scored.where(F.col("reject_reason").isNull()).withColumn("prediction", F.col("prediction").try_cast("decimal(38,2)"))
    saving = (F.col("prediction") - F.col("price").try_cast("decimal(38,2)")).cast("decimal(38,2)")
    cheap = priced.select("vin", "make_name", "model_name", "price", "prediction", saving.alias("saving")).where(F.col("saving") > 0)
    ranked = ordered_positions(cheap, [F.col("saving").desc(), F.col("vin").asc()], group="make_name", output="make_rank")
    return ranked.withColumn("make_rank", F.col("make_rank").cast("int"))


def similar_car_prices(listings: DataFrame, similar: int = 10) -> DataFrame:
    """Every priced car now on offer beside the `similar` cars of its make, model and year with the nearest mileage.

    Ties go to the smaller VIN.  similar_price is the median price of those
    cars, price_gap how much more this car costs; both are null without any.

    Cars of one kind with one mileage share their neighbours, so neighbours are
    looked up once for each mileage, among as many mileages on either side as
    cars are wanted.  Mileages are numbered by a global sort and cut into
    overlapping blocks, so a kind that holds most cars is spread over many tasks.
    """
    offers = cleaning.cast_measures(current_offers(listings), ("year", "mileage", "price"), ("vin", "make_name", "model_name"))
    usable = F.col("make_name").isNotNull() & F.col("model_name").isNotNull() & (F.col("price") > 0)
    for name in ("year", "mileage", "price"):
        usable = usable & is_finite(F.col(name))
    cars = offers.where(usable).select("vin", F.struct("make_name", "model_name", "year").alias("kind"), "mileage", "price")

    # One more than wanted, as a car isn't similar to itself.
    by_vin = Window.partitionBy("kind", "mileage").orderBy("vin")
    first = cars.withColumn("n", F.row_number().over(by_vin)).where(F.col("n") <= similar + 1)
    levels = first.groupBy("kind", "mileage").agg(F.collect_list(F.struct("mileage", "vin", "price")).alias("held"))
    placed = ordered_positions(levels, [F.col("mileage").asc()], group="kind", output="place")
    own, *others = [F.floor((F.col("place") + shift) / MILEAGE_BLOCK) for shift in (0, -similar, similar)]
    blocks = placed.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, *others))))
    around = Window.partitionBy("kind", "block").orderBy("place").rowsBetween(-similar, similar)
    near = blocks.withColumn("near", F.flatten(F.collect_list("held").over(around))).where("own = block")
    by_distance = F.array_sort(F.transform("near", lambda c: F.struct(F.abs(c["mileage"] - F.col("mileage")).alias("distance"), c["vin"].alias("vin"), c["price"].alias("price"))))
    nearest = near.select("kind", "mileage", F.slice(by_distance, 1, similar + 1).alias("near"))

    others = F.slice(F.filter("near", lambda c: c["vin"] != F.col("vin")), 1, similar)
    compared = cars.join(nearest, ["kind", "mileage"]).withColumn("prices", F.array_sort(F.transform(others, lambda c: c["price"])))
    n = F.size("prices")
    middle = (F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) / 2
    found = compared.select("vin", "price", n.alias("n_similar"), F.when(n > 0, middle).alias("similar_price"))
    return found.withColumn("price_gap", F.col("price") - F.col("similar_price"))
