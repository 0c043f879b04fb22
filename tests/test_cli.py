"""The command-line runner lists and runs the ready-made queries."""

from __future__ import annotations

import pytest

from listing_analytics.__main__ import main
from listing_analytics.plans import pricing
from listing_analytics.sources.files import write_csv


def test_runs_a_query_into_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "page")
    assert main(["browse_predictions_first_page", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 50


def test_publishes_a_csv_export_to_a_standing_table(spark, sf0001, tmp_path):
    export, target = str(tmp_path / "export"), str(tmp_path / "predictions")
    listings = spark.read.parquet(f"{sf0001}/listings.parquet")
    write_csv(listings, export, header=True)
    for run in ("first", "second"):
        assert main(["publish", export, "--target", target, "--output", str(tmp_path / run)]) == 0
    appended = spark.read.parquet(str(tmp_path / "first"))
    from_table = pricing.train_and_publish(spark, listings)
    assert sorted(r.vin for r in appended.collect()) == sorted(r.vin for r in from_table.collect())
    assert spark.read.parquet(str(tmp_path / "second")).count() == 0
    assert pricing.predictions_table(spark, target).count() == appended.count() > 0


def test_publishing_needs_a_target(sf0001):
    with pytest.raises(SystemExit):
        main(["publish", sf0001])
