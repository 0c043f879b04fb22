"""Ready-to-run queries over a data folder of Parquet tables.

Each function takes a session and the folder holding ``listings``,
``stored_predictions``, ``model_terms``, ``note_lines`` and
``page_requests`` and returns a DataFrame.  Jobs that store results write
them under the session's shared checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.numbers import round_half_even_exact
from listing_analytics.functions.text import features_text
from listing_analytics.operators import browse, bucketed, cleaning, features, lines, model, publish, requests, suggestions, tables
from listing_analytics.plans import market, model_studies, pricing
from listing_analytics.schema import (
    ELEVEN_COLUMNS,
    FEATURE_SETS,
    IDENTIFIERS,
    PREDICTIONS_DDL,
    RAW_FEATURES,
    SCALED_FEATURES,
    SCALED_INPUTS,
    STORED_TEXT_COLUMNS,
    TEXT_VALUE_WIDTH,
    TEXT_WIDE_VALUE_WIDTH,
    TYPED_COMPACT_PREDICTIONS,
    TYPED_PREDICTIONS,
    UNUSED_COLUMNS,
)
from listing_analytics.sources.files import table
from listing_analytics.workspace import run_folder, unique_name

log = logging.getLogger(__name__)

DEFAULT_SEARCH = "O'Lune"


def _listings(spark, folder):
    return table(spark, folder, "listings")


def _stored(spark, folder):
    return table(spark, folder, "stored_predictions")


def _terms(spark, folder):
    return table(spark, folder, "model_terms")


# Cleaning and features -------------------------------------------------


def clean_and_scale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings with age and four scaled measures; originals kept."""
    rows = pricing.clean_and_scale(_listings(spark, folder))
    scaled = [f"{c}_Scaled" for c in SCALED_INPUTS]
    return rows.select("listing_id", *ELEVEN_COLUMNS, "age", *scaled)


def cast_listing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The eight measures parsed to doubles; unparseable text is null."""
    return cleaning.cast_measures(_listings(spark, folder))


def drop_flag_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings without the sixteen unused columns."""
    return cleaning.drop_unused_columns(_listings(spark, folder))


def drop_incomplete_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by each cleaning rule, tagged by rule."""
    typed = cleaning.cast_measures(_listings(spark, folder))
    kept = [
        cleaning.drop_incomplete(typed, cols).select(F.lit(rule).alias("rule"), "listing_id", "vin")
        for rule, cols in cleaning.RULES.items()
    ]
    return kept[0].unionByName(kept[1])


def derive_vehicle_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age against 2021 for every row clean on eleven columns."""
    return cleaning.clean_listings(_listings(spark, folder), "eleven").select("listing_id", "year", "age")


def scaling_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of each scaled measure over all clean rows."""
    clean = cleaning.clean_listings(_listings(spark, folder), "eleven")
    return features.scaling_ranges_frame(clean, SCALED_INPUTS)


def minmax_scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four scaled measures of every clean row."""
    rows = pricing.clean_and_scale(_listings(spark, folder))
    return rows.select("listing_id", *[f"{c}_Scaled" for c in SCALED_INPUTS])


def round_vector_first(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled mileage packed as a one-element vector, then read back rounded.

    The assembler stores a zero as a sparse vector and anything else as a
    dense one, so both kinds are read.
    """
    clean = cleaning.clean_listings(_listings(spark, folder), "eleven")
    ranges = features.scaling_ranges(clean, ["mileage"])
    unrounded = clean.withColumn("mileage_unit", features.scaled_value("mileage", *ranges["mileage"]))
    packed = features.assemble_features(unrounded, ["mileage_unit"], "mileage_vector")
    first = packed.select("listing_id", vector_to_array("mileage_vector")[0].alias("first"))
    return first.select("listing_id", round_half_even_exact("first", 3).alias("value"))


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model features of each clean row as one ordered vector."""
    rows = pricing.clean_and_scale(_listings(spark, folder))
    packed = features.assemble_features(rows, SCALED_FEATURES)
    return packed.select("listing_id", vector_to_array("features").alias("features"), "price")


def hash_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and side of the hashed VIN split for every clean row."""
    clean = cleaning.clean_listings(_listings(spark, folder), "eleven")
    return features.with_hash_split(clean).select("listing_id", "vin", "bucket", "split")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the training and test sides."""
    clean = cleaning.clean_listings(_listings(spark, folder), "eleven")
    return features.split_sizes(features.with_hash_split(clean))


def random_split_no_key(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random 70/30 split of rows clean on the eight measures."""
    rows = pricing.clean_raw(_listings(spark, folder))
    return features.with_random_split(rows, (0.7, 0.3), 42).select("listing_id", "split")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five clean rows, the repeatable variant: the smallest listing ids."""
    rows = cleaning.clean_listings(_listings(spark, folder), "eleven")
    return cleaning.preview(rows, ["listing_id", "vin", "price", "age"], 5, order_by="listing_id")


def predictor_text(spark: SparkSession, folder: str) -> DataFrame:
    """The seven features of every clean row as one text value."""
    rows = pricing.clean_and_scale(_listings(spark, folder))
    return rows.select("listing_id", "vin", features_text(SCALED_FEATURES).alias("predictors"))


# Models -----------------------------------------------------------------


def fit_scaled_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the ten-iteration elastic net on the scaled features."""
    with pricing.parsed_once(cleaning.clean_listings(_listings(spark, folder), "eleven")) as clean:
        train, _ = pricing.split_rows(pricing.clean_and_scale(None, clean=clean))
        fitted = model.fit_price_model(train, SCALED_FEATURES)
    return model.model_terms(spark, fitted, SCALED_FEATURES)


def fit_converged_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of both feature sets, fitted until the optimiser converges."""
    with pricing.parsed_once(pricing.clean_raw(_listings(spark, folder))) as raw:
        # The scaled model's rows are those of the raw one that also have all identifiers.
        complete = cleaning.derive_age(cleaning.drop_incomplete(raw, IDENTIFIERS))
        frames = []
        for name, rows in (("scaled", pricing.clean_and_scale(None, clean=complete)), ("raw", raw)):
            train, _ = pricing.split_rows(rows)
            fitted = model.fit_converged_price_model(train, FEATURE_SETS[name])
            frames.append(model.model_terms(spark, fitted, FEATURE_SETS[name]).select(F.lit(name).alias("feature_set"), "*"))
    return frames[0].unionByName(frames[1])


def fit_raw_price_model_and_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the raw-feature model, time the fit alone, save it and report its terms."""
    rows = pricing.clean_raw(_listings(spark, folder))
    train, _ = pricing.split_rows(rows)
    with pricing.parsed_once(train.select(*RAW_FEATURES, "price")) as kept:
        kept.count()
        started = time.perf_counter()
        fitted = model.fit_price_model(kept, RAW_FEATURES)
        log.info("fitted the raw price model in %.3f s", time.perf_counter() - started)
    model.save_model(fitted, f"{run_folder(spark, 'raw_price_model')}/model")
    return model.model_terms(spark, fitted, RAW_FEATURES)


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score test rows with a fitted model and with its saved-and-loaded copy."""
    fitted, rows = pricing.fit_raw(_listings(spark, folder))
    path = f"{run_folder(spark, 'saved_model')}/model"
    model.save_model(fitted, path)
    reloaded = model.load_model(path)
    _, test = pricing.split_rows(rows)
    first = model.transform_with_model(test.select("listing_id", *RAW_FEATURES), fitted, RAW_FEATURES)
    both = model.transform_with_model(first, reloaded, RAW_FEATURES, "reloaded_prediction")
    return both.select(
        "listing_id",
        "prediction",
        "reloaded_prediction",
        F.col("prediction").eqNullSafe(F.col("reloaded_prediction")).alias("same"),
    )


def model_coefficient_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored models' terms in position order, intercept last."""
    terms = _terms(spark, folder).dropDuplicates(["model_id", "term"])
    return terms.select("model_id", "feature_set", "position", "term", "value").orderBy(
        "model_id", F.col("position").asc_nulls_last()
    )


def score_raw_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows clean on eight measures priced by the stored raw model."""
    scored = pricing.raw_scored_test_rows(_listings(spark, folder), _terms(spark, folder))
    return scored.select("listing_id", "price", "prediction")


def score_raw_compact_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Append compact raw-model predictions (no key) to their table."""
    scored = pricing.raw_scored_test_rows(_listings(spark, folder), _terms(spark, folder))
    compact = scored.select(
        F.col("prediction").alias("predictions"), "price", features_text(RAW_FEATURES).alias("predictors")
    )
    target = f"{run_folder(spark, 'compact_predictions')}/table"
    compact.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def score_test_rows_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out clean rows priced by the stored scaled model."""
    scored = pricing.scored_test_rows(_listings(spark, folder), _terms(spark, folder))
    return scored.select("listing_id", "vin", "price", "prediction")


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Scored held-out rows with their accuracy."""
    scored = pricing.scored_test_rows(_listings(spark, folder), _terms(spark, folder))
    return publish.with_accuracy(scored).select("listing_id", "vin", "prediction", "price", "perc_diff")


def feature_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """VIN, model, prediction, price and accuracy of scored held-out rows."""
    scored = pricing.scored_test_rows(_listings(spark, folder), _terms(spark, folder))
    return publish.with_accuracy(scored).select("vin", "model_name", "prediction", "price", "perc_diff")


def held_out_first_page(spark: SparkSession, folder: str) -> DataFrame:
    """First 50 held-out listings by make with learned predictions.

    The page is written to the run folder while the parsed rows are still
    held, so reading the result does not parse the listings again.
    """
    order = [F.col("make_name").asc_nulls_last(), F.col("vin").asc_nulls_last(), F.col("listing_id")]
    path = f"{run_folder(spark, 'held_out_first_page')}/page"
    with pricing.parsed_once(cleaning.clean_listings(_listings(spark, folder), "eleven")) as clean:
        train, test = pricing.split_rows(pricing.clean_and_scale(None, clean=clean))
        fitted = model.fit_price_model(train, SCALED_FEATURES)
        top = model.score_with_model(test, fitted, SCALED_FEATURES).orderBy(*order).limit(50)
        top.select(
            F.row_number().over(Window.orderBy(*order)).alias("idx"),
            "vin",
            F.col("make_name").alias("make"),
            F.col("model_name").alias("model"),
            "prediction",
            "price",
            publish.accuracy_value().alias("perc_diff"),
            "age",
        ).write.parquet(path)
    return spark.read.parquet(path)


def refit_without_implausible_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Training listings whose price doesn't fit the others, with the price that a fit without them expects."""
    return model_studies.refit_without_implausible_prices(spark, _listings(spark, folder))


def backtest_weekly_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival week, the median error of a model fitted on earlier weeks and of the stored model."""
    return model_studies.backtest_weekly_retraining(spark, _listings(spark, folder), _terms(spark, folder))


def adjusted_price_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """What an otherwise equal car costs from each make."""
    return model_studies.adjusted_price_by_make(spark, _listings(spark, folder))


def compare_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the stored and newly fitted price models on the same held-out listings."""
    return model_studies.compare_price_models(spark, _listings(spark, folder), _terms(spark, folder))


def tune_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of the scaled price model for nine pairs of penalties."""
    return model_studies.tune_price_model(spark, _listings(spark, folder))


def price_incomplete_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted prices of listings that lack a value, filled in from similar cars."""
    return model_studies.price_incomplete_listings(_listings(spark, folder), _terms(spark, folder))


# Publishing ----------------------------------------------------------


def _conformed_fixed(spark, folder, clean=None):
    listings = _listings(spark, folder)
    if clean is None:
        scored = pricing.scored_test_rows(listings, _terms(spark, folder))
    else:
        _, test = pricing.split_rows(pricing.clean_and_scale(None, clean=clean))
        scored = model.score_with_terms(test, _terms(spark, folder), pricing.SCALED_MODEL_ID, SCALED_FEATURES)
    return publish.conform_rows(scored)


def conform_prediction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored held-out row with the first reason it can't be stored."""
    return _conformed_fixed(spark, folder).select("listing_id", "vin", "difference", "reject_reason")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored held-out rows per publishing outcome."""
    return publish.reason_counts(_conformed_fixed(spark, folder))


def first_row_per_vin(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid scored row of each VIN."""
    accepted = _conformed_fixed(spark, folder).where(F.col("reject_reason").isNull())
    firsts = publish.first_row_per_key(accepted, "vin", ["listing_id"])
    return firsts.select("vin", "listing_id", "price", F.col("difference").cast("decimal(5,2)").alias("difference"))


def append_new_vins(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions table after an insert-only merge of the new batch."""
    stored = _stored(spark, folder)
    batch = publish.publishable_rows(_conformed_fixed(spark, folder))
    merged = publish.merged_predictions(stored, batch)
    target = f"{run_folder(spark, 'merged_predictions')}/table"
    merged.write.parquet(target)
    return spark.read.parquet(target).select("vin", "prediction", "price", "difference", "source")


def append_to_bucketed_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The insert-only merge into a table bucketed by VIN, which leaves the stored rows in place."""
    name, run = unique_name("bucketed_predictions"), run_folder(spark, "bucketed_predictions")
    bucketed.create_bucketed_table(spark, name, f"{PREDICTIONS_DDL}, source string", f"{run}/table")
    bucketed.merge_into_buckets(spark, _stored(spark, folder).withColumn("source", F.lit("stored")), name)
    bucketed.merge_into_buckets(spark, publish.publishable_rows(_conformed_fixed(spark, folder)).withColumn("source", F.lit("new")), name)
    return spark.table(name).select("vin", "prediction", "price", "difference", "source")


def publish_with_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish held-out rows scored by the stored scaled model; returns the appended rows."""
    run = run_folder(spark, "publish_fixed_model")
    with pricing.parsed_once(cleaning.clean_listings(_listings(spark, folder), "eleven")) as clean:
        conformed = _conformed_fixed(spark, folder, clean)
        return pricing.publish_rows(spark, conformed, _stored(spark, folder), f"{run}/predictions", run)


def train_score_publish_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Main job: fit on the hashed training split, publish new held-out VINs."""
    return pricing.train_and_publish(spark, _listings(spark, folder), stored=_stored(spark, folder))


def train_score_publish_prices_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Main job with an unseeded random 70/30 split."""
    return pricing.train_and_publish(spark, _listings(spark, folder), stored=_stored(spark, folder), random=True)


# Browsing --------------------------------------------------------------


def browse_predictions_first_page(spark: SparkSession, folder: str) -> DataFrame:
    """First 50 published predictions by make."""
    return browse.first_page(_stored(spark, folder), 50)


def search_predictions_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Search page for one model with 75 rows."""
    return browse.page(_stored(spark, folder), DEFAULT_SEARCH, 75)


def load_more_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The unfiltered page after two "load more" steps from 50 rows."""
    return browse.load_more(_stored(spark, folder), "", 50, times=2)


def filter_predictions_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Published predictions of one exact model name."""
    return browse.filter_by_model(_stored(spark, folder), DEFAULT_SEARCH)


def display_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored accuracy with its percent label."""
    return browse.display_accuracy(_stored(spark, folder))


def replay_page_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """State and page size of every logged request."""
    return requests.replay_page_requests(table(spark, folder, "page_requests"), _stored(spark, folder))


def answer_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every logged request's page."""
    return requests.answer_page_requests(table(spark, folder, "page_requests"), _stored(spark, folder))


def search_term_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted search texts with request and match counts."""
    return requests.search_term_match_counts(table(spark, folder, "page_requests"), _stored(spark, folder))


# Text lines ------------------------------------------------------------


def count_keyword_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All note lines and those mentioning python."""
    return lines.keyword_line_counts(table(spark, folder, "note_lines"), "python")


def keyword_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Note lines mentioning python."""
    return lines.keyword_lines(table(spark, folder, "note_lines"), "python").select("line_id", "value")


# Stored listings tables ------------------------------------------------


def _store_pruned(spark, folder, run):
    name = unique_name("listings_text")
    rows = tables.pruned_text_rows(_listings(spark, folder))
    tables.store_text_rows(spark, rows, name, f"{run}/listings_text", f"{run}/checked")
    return name


def prune_and_store_listings_text(spark: SparkSession, folder: str) -> DataFrame:
    """Store pruned listings as text, one row per VIN."""
    run = run_folder(spark, "listings_text")
    return spark.table(_store_pruned(spark, folder, run))


def load_listing_files_in_turn(spark: SparkSession, folder: str) -> DataFrame:
    """Load files 10 to 24 in turn into a text table, resumable."""
    from listing_analytics.plans.loading import load_files_in_turn, listing_file_reader

    run = run_folder(spark, "listing_files")
    numbers = range(10, 25)
    reader = listing_file_reader(_listings(spark, folder), numbers, f"{run}/staged")
    stored = load_files_in_turn(spark, reader, numbers, run)
    return stored.select("vin", "listing_id", "make_name", "model_name", "price", "file_no")


def create_empty_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four typed tables in a new database and describe them as the catalog does."""
    run, database = run_folder(spark, "typed_tables"), unique_name("listing_tables")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run}'")
    columns = _listings(spark, folder).columns
    layouts = {
        "predictions": TYPED_PREDICTIONS,
        "compact_predictions": TYPED_COMPACT_PREDICTIONS,
        "listings_narrow": tables.text_layout([c for c in columns if c not in STORED_TEXT_COLUMNS], TEXT_VALUE_WIDTH),
        "listings_wide": tables.text_layout([c for c in columns if c not in UNUSED_COLUMNS], TEXT_WIDE_VALUE_WIDTH),
    }
    described = []
    for name, layout in layouts.items():
        tables.create_typed_table(spark, f"{database}.{name}", layout, f"{run}/{name}")
        described.append(tables.described_table(spark, f"{database}.{name}").select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, described)


def add_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add trim_level and exterior_color to the stored text table."""
    run = run_folder(spark, "listings_text")
    name = _store_pruned(spark, folder, run)
    return tables.add_columns(spark, name, ["trim_level", "exterior_color"]).select(
        "vin", "listing_id", "trim_level", "exterior_color"
    )


def drop_stored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Remove description and major_options from a stored listings table."""
    run = run_folder(spark, "listings_full")
    name = unique_name("listings_full")
    _listings(spark, folder).write.option("path", f"{run}/v1").saveAsTable(name)
    narrowed = tables.drop_stored_text_columns(spark, name, f"{run}/v2")
    return narrowed.select("listing_id", "vin", "fleet", "source_file")


def widen_listing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Re-declare the stored text table's values as VARCHAR(300)."""
    run = run_folder(spark, "listings_text")
    name = _store_pruned(spark, folder, run)
    widened = tables.widen_columns(spark, name, f"{run}/widened")
    return widened.select("vin", "listing_id", "model_name", "price")


def write_pruned_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write pruned listings as headerless CSV and read them back."""
    from listing_analytics.sources.files import read_csv_with_schema, write_csv

    pruned = cleaning.drop_unused_columns(_listings(spark, folder))
    path = f"{run_folder(spark, 'pruned_csv')}/csv"
    write_csv(pruned, path)
    back = read_csv_with_schema(spark, path, pruned.columns)
    return back.select("listing_id", "vin", "make_name", "model_name", "price", "source_file")


def store_listings_as_text_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Append pruned listings as text to a table, matching columns by name."""
    run = run_folder(spark, "listings_by_name")
    rows = tables.as_text(cleaning.drop_unused_columns(_listings(spark, folder)), keep_order=False)
    accepted = rows.where(F.col("vin").isNotNull())
    name = unique_name("listings_by_name")
    # The target declares its columns in another order than the rows.
    ddl = ", ".join(f"`{c}` string" for c in sorted(rows.columns))
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{run}/table'")
    tables.append_by_name(spark, accepted, name)
    return spark.table(name).select("listing_id", "vin", "make_name", "price", "scraped_at")


def listing_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and schema of the listings table."""
    from listing_analytics.operators.profile import table_profile

    return table_profile(spark, _listings(spark, folder))



# Reports --------------------------------------------------------------


def find_underpriced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cars now offered below their predicted price, by what a buyer saves within each make."""
    return market.underpriced_offers(_listings(spark, folder), _terms(spark, folder))


def price_against_similar_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Every car now on offer against the median price of the ten most similar ones."""
    return market.similar_car_prices(_listings(spark, folder))


def suggest_models_for_failed_searches(spark: SparkSession, folder: str) -> DataFrame:
    """For every search text that matches no published model, the model that was probably meant."""
    failed = search_term_match_counts(spark, folder).where("matches = 0").select("model_search", "requests")
    models, _ = requests.model_counts(_stored(spark, folder))
    meant = suggestions.nearest_names(failed.select(F.col("model_search").alias("text")), models.select(F.col("model").alias("name"), F.col("matches").alias("weight")))
    return failed.join(meant.withColumnRenamed("text", "model_search"), "model_search", "left")
