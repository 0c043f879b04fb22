"""Typed and bucketed tables, the standing predictions table, current offers, damaged CSV files and ranges of arriving files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import browse, bucketed, features, tables
from listing_analytics.operators.cleaning import clean_listings
from listing_analytics.plans import loading, market, pricing, queries
from listing_analytics.sources import files, malformed
from listing_analytics.streaming.ranges import keep_scaling_ranges
from listing_analytics.workspace import unique_name


def test_typed_tables_are_described_and_kept(spark, sf0001, tmp_path):
    got = queries.create_empty_tables(spark, sf0001).toPandas()
    assert got.groupby("table_name").size().to_dict() == {"predictions": 8, "compact_predictions": 3, "listings_narrow": 29, "listings_wide": 15}
    assert got["n_rows"].eq(0).all()
    wide = got[got["table_name"] == "listings_wide"].set_index("column_name")
    assert (wide.loc["vin", "max_length"], wide.loc["price", "max_length"], wide.loc["price", "position"]) == (50, 300, 12)
    name = unique_name("typed")
    for _ in range(2):  # the second time the table holds a row already
        tables.create_typed_table(spark, name, [("vin", "VARCHAR(3)"), ("age", "INT")], str(tmp_path / "typed"))
        spark.sql(f"INSERT INTO {name} VALUES ('abc', 1)")
    assert [tuple(r) for r in tables.described_table(spark, name).collect()] == [(1, "vin", "string", 3, 2), (2, "age", "int", None, 2)]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {name} VALUES ('abcd', 1)")


def test_standing_table_takes_an_export_once(spark, sf0001, tmp_path):
    listings, target = spark.read.parquet(f"{sf0001}/listings.parquet"), str(tmp_path / "predictions")
    stored = spark.read.parquet(f"{sf0001}/stored_predictions.parquet").limit(50)
    files.write_csv(tables.as_text(listings, keep_order=False), str(tmp_path / "export"), header=True)
    pricing.create_predictions_table(spark, target, stored)
    appended = pricing.publish_export(spark, str(tmp_path / "export"), target).count()
    assert appended > 0 and pricing.publish_export(spark, str(tmp_path / "export"), target).count() == 0
    runs = pricing.predictions_by_run(spark, target)
    assert {r.run: r["count"] for r in runs.groupBy("run").count().collect()} == {0: 50, 1: appended}
    assert pricing.next_run(spark, target) == 3  # the run that appended nothing counts
    assert browse.page(pricing.predictions_table(spark, target), limit=20).count() == 20
    with pytest.raises(ValueError, match="price"):
        files.write_csv(tables.as_text(listings.drop("price"), keep_order=False), str(tmp_path / "short"), header=True)
        pricing.publish_export(spark, str(tmp_path / "short"), target)


def test_unclean_current_offer_is_not_replaced(spark, sf0001):
    listings = spark.read.parquet(f"{sf0001}/listings.parquet")
    cheap = market.underpriced_offers(listings, spark.read.parquet(f"{sf0001}/model_terms.parquet"))
    vin = cheap.orderBy("vin").first()["vin"]
    newer = listings.where(F.col("vin") == vin).limit(1).withColumns({"scraped_at": F.lit("2030-01-01").cast("timestamp"), "listing_id": F.lit(1).cast("long"), "price": F.lit("$1")})
    again = market.underpriced_offers(listings.unionByName(newer), spark.read.parquet(f"{sf0001}/model_terms.parquet"))
    assert again.where(F.col("vin") == vin).count() == 0
    assert again.count() == cheap.count() - 1


def test_timestamp_text_in_a_zone_that_skips_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moments = [dt.datetime(2021, 3, 14, h, 30, 0, 5, tzinfo=dt.timezone.utc) for h in range(5, 9)] + [dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [((m - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1),) for m in moments]
        times = spark.createDataFrame([*micros, (None,)], "u long").select(F.timestamp_micros("u").alias("t"))
        assert [r.x for r in times.select(tables.timestamp_text("t").alias("x")).collect()] == [m.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for m in moments] + [None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_malformed_records_are_set_aside_whole(spark, tmp_path):
    # Made up: quotes, line breaks and empty fields are fine, a lost or an added field isn't.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('vin,note,price\n1,"a, ""b""\nc",10\n2,20\n3,x,7,30\n4,,\n5,"x\ny"\n"6, 6","",1e1\n')
    good = malformed.set_aside(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.vin, r.note, r.price) for r in good.collect()) == [("1", 'a, "b"\nc', "10"), ("4", None, None), ("6, 6", "", "1e1")]
    bad = malformed.quarantined(spark, str(tmp_path / "out")).collect()
    assert sorted((r.file_name, r.reason, r.record) for r in bad) == [("a.csv", "too_long", "3,x,7,30"), ("a.csv", "too_short", "2,20"), ("a.csv", "too_short", '5,"x\ny"')]
    assert [tuple(r) for r in malformed.summary_by_file(spark, str(tmp_path / "out")).collect()] == [("a.csv", 6, 2, 1, 2, 20.0)]


def test_ranges_follow_the_files(spark, sf0001, tmp_path):
    listings = spark.read.parquet(f"{sf0001}/listings.parquet").withColumn("part", F.substring("source_file", 1, 10)).cache()
    parts = [r.part for r in listings.select("part").distinct().orderBy("part").collect()]
    source, folder = tmp_path / "arrivals", str(tmp_path / "state")
    source.mkdir()
    for wave in (parts[:5], parts[5:], parts[2:3]):  # the last one arrives again
        for part in wave:
            name = part if not (source / f"{part}.parquet").exists() else f"{part}-again"
            listings.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(source / f"{name}.parquet"))
        got = keep_scaling_ranges(spark, str(source / "*.parquet"), listings.drop("part").schema, folder, files_per_batch=3)
    assert got.count() == 4 * len(parts)
    last = {r.column_name: (r.min_value, r.max_value) for r in got.where(F.col("file_no") == int(parts[-1][5:])).collect()}
    assert last == features.scaling_ranges(clean_listings(listings, "eleven"))


def test_scoring_resumes_after_a_stop_between_the_two_tables(spark, sf0001, tmp_path, monkeypatch):
    listings, terms = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("listings", "model_terms"))
    exports = [listings.where("source_file < 'part-00020'"), listings.where("source_file >= 'part-00020'")]
    folder, name = str(tmp_path / "standing"), unique_name("standing")
    with monkeypatch.context() as stopped:
        stopped.setattr(pricing, "raw_scored_test_rows", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            loading.load_and_score_export(spark, exports[0], terms, folder, name)
    assert spark.table(name).count() > 0
    for export in (*exports, exports[1]):
        scored = loading.load_and_score_export(spark, export, terms, folder, name)
    whole = pricing.raw_scored_test_rows(spark.table(name), terms)
    assert sorted(r.predictions for r in scored.collect()) == sorted(r.prediction for r in whole.collect())
    assert {r.run for r in scored.select("run").distinct().collect()} == {1, 3}  # run 2 loaded the first export again
