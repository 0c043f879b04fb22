"""Text tables, file sources and sinks, and plan properties."""

from __future__ import annotations

import pytest

from listing_analytics.operators import lines, tables
from listing_analytics.plans import queries
from listing_analytics.plans.loading import listing_file_reader, load_files_in_turn
from listing_analytics.sources import files
from listing_analytics.workspace import unique_name


def test_csv_keeps_quoted_newlines_only_in_multiline_mode(spark, tmp_path):
    path = tmp_path / "listings.csv"
    # Made-up listing export with a quoted comma, a doubled quote and a newline.
    path.write_text('vin,description\nV1,"clean, ""one"" owner\nnew tires"\nV2, spaced \n', encoding="utf-8")
    rows = files.read_listings_csv(spark, str(path)).collect()
    assert [(r.vin, r.description) for r in rows] == [("V1", 'clean, "one" owner\nnew tires'), ("V2", " spaced ")]
    assert files.read_listings_csv(spark, str(path), multi_line=False).count() == 3


def test_csv_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    # Made-up values with padded text, a null, an empty string, quotes and a newline.
    df = spark.createDataFrame([("a ", None, 'x,"y"'), (" b", "", "line\nbreak")], "c1 string, c2 string, c3 string")
    out = str(tmp_path / "out")
    files.write_csv(df, out)
    with pytest.raises(Exception):
        files.write_csv(df, out)
    back = files.read_csv_with_schema(spark, out, df.columns)
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_lines_keep_empty_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("Python 3\n\nCPYTHON\njava\n", encoding="utf-8")
    df = files.read_text_lines(spark, str(tmp_path))
    assert df.count() == 4
    assert [r.value for r in lines.keyword_lines(df, "python").collect()] == ["Python 3", "CPYTHON"]
    assert lines.keyword_line_counts(df, "python").first().asDict() == {"total": 4, "matching": 2}


def test_text_store_rejects_and_keeps_first(spark, tmp_path):
    # Made-up listings: a null VIN, an over-long value, and one VIN twice.
    df = spark.createDataFrame(
        [(3, "A", "x"), (1, "A", "y"), (2, None, "z"), (4, "B", "w" * 301), (5, "a", "v")],
        "listing_id bigint, vin string, note string",
    )
    name = unique_name("t")
    tables.store_text_rows(spark, tables.as_text(df), name, str(tmp_path / "t"), str(tmp_path / "c1"))
    tables.store_text_rows(spark, tables.as_text(df), name, str(tmp_path / "t"), str(tmp_path / "c2"))
    got = sorted((r.vin, r.listing_id) for r in spark.table(name).collect())
    assert got == [("A", "1"), ("a", "5")]
    rejected = spark.read.parquet(str(tmp_path / "c1")).where("outcome <> 'accepted'")
    assert sorted(r.outcome for r in rejected.collect()) == ["null_key", "value_too_long"]


def test_add_drop_and_widen_columns(spark, tmp_path):
    # Made-up stored listing.
    df = spark.createDataFrame([(1, "A", "d", "o")], "listing_id bigint, vin string, description string, major_options string")
    name = unique_name("t")
    tables.store_text_rows(spark, tables.as_text(df), name, str(tmp_path / "t"), str(tmp_path / "c"))
    added = tables.add_columns(spark, name, ["trim_level", "VIN", "trim_level"])
    assert added.columns[-1] == "trim_level" and added.columns.count("vin") == 1
    dropped = tables.drop_stored_text_columns(spark, name, str(tmp_path / "t2"))
    assert "description" not in dropped.columns and dropped.count() == 1
    widened = tables.widen_columns(spark, name, str(tmp_path / "t3"))
    assert widened.count() == 1
    with pytest.raises(Exception):
        spark.createDataFrame([("B", "2", "x" * 301)], "vin string, listing_id string, trim_level string").write.insertInto(name)


def test_loading_resumes_after_a_stop(spark, sf001, tmp_path):
    reader = listing_file_reader(spark.read.parquet(f"{sf001}/listings.parquet"), range(10, 15), str(tmp_path / "staged"))
    name = unique_name("files")
    load_files_in_turn(spark, reader, range(10, 15), str(tmp_path / "a"), name, stop_after=2)
    resumed = load_files_in_turn(spark, reader, range(10, 15), str(tmp_path / "a"), name)
    whole = load_files_in_turn(spark, reader, range(10, 15), str(tmp_path / "b"), unique_name("files"))
    cols = ["vin", "listing_id", "file_no"]
    assert sorted(resumed.select(*cols).collect()) == sorted(whole.select(*cols).collect())
    from listing_analytics.plans.loading import rejected_rows

    assert rejected_rows(spark, str(tmp_path / "a")).count() == rejected_rows(spark, str(tmp_path / "b")).count()


def test_no_python_udf_in_batch_plans(spark, sf001):
    for name in ["clean_and_scale_listings", "conform_prediction_rows", "predictor_text", "replay_page_request_state"]:
        plan = getattr(queries, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = queries.derive_vehicle_age(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_first_row_per_vin_limits_before_the_shuffle(spark, sf001):
    plan = queries.first_row_per_vin(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_profile_counts_rows_and_columns(spark, sf0001):
    rows = queries.listing_table_profile(spark, sf0001).collect()
    assert rows[0].position == 1 and rows[0].n_cols == len(rows)
    assert any(r.column_name == "isCab" for r in rows)
    assert rows[0].n_rows == spark.read.parquet(f"{sf0001}/listings.parquet").count()


def test_merge_scans_stored_vins_without_shuffling_them(spark, sf001):
    from listing_analytics.operators import publish
    from listing_analytics.plans import pricing

    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    conformed = publish.conform_rows(pricing.scored_test_rows(listings, spark.read.parquet(f"{sf001}/model_terms.parquet")))
    accepted = conformed.where("reject_reason IS NULL")
    stored = spark.read.parquet(f"{sf001}/stored_predictions.parquet")
    rows = publish.publishable_rows(accepted, stored, batch_keys=accepted.select("vin"))
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    semi = [line for line in plan.split("\n") if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_large_batches_are_merged_without_collecting_keys(spark, tmp_path):
    from listing_analytics.operators import publish

    # Made-up VINs; every other one is stored already.
    spark.range(50_000).selectExpr("concat('VIN', id) AS vin").write.parquet(str(tmp_path / "batch"))
    spark.range(0, 60_000, 2).selectExpr("concat('VIN', id) AS vin").write.parquet(str(tmp_path / "stored"))
    batch, stored = (spark.read.parquet(str(tmp_path / name)) for name in ("batch", "stored"))
    for keys in (None, batch):
        rows = publish.new_keys_only(batch, stored, batch_keys=keys)
        assert {int(r.vin[3:]) for r in rows.collect()} == set(range(1, 50_000, 2))
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_partitioned_jdbc_read_needs_bounds(spark):
    from listing_analytics.sources.jdbc import read_jdbc

    # Made-up connection URL; the check fails before any connection is made.
    with pytest.raises(ValueError, match="lower_bound"):
        read_jdbc(spark, "jdbc:example://nowhere/db", "predictions", partition_column="age")
