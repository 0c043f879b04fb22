"""Column names, parameters and table layouts shared by the whole package."""

from __future__ import annotations

# The eight listing measures that are parsed to doubles, in the order used
# everywhere (the last one, price, is the regression label).
MEASURES = [
    "mileage",
    "city_fuel_economy",
    "engine_displacement",
    "horsepower",
    "year",
    "owner_count",
    "daysonmarket",
    "price",
]

# Text identifiers carried next to the measures.
IDENTIFIERS = ["vin", "make_name", "model_name"]

# Columns a listing must hold for the main job: identifiers and measures.
ELEVEN_COLUMNS = IDENTIFIERS + MEASURES

# Measures min-max scaled before fitting.
SCALED_INPUTS = ["mileage", "city_fuel_economy", "engine_displacement", "horsepower"]

# Model features in coefficient order, for the scaled and the raw model.
SCALED_FEATURES = [
    "mileage_Scaled",
    "city_fuel_economy_Scaled",
    "engine_displacement_Scaled",
    "horsepower_Scaled",
    "age",
    "owner_count",
    "daysonmarket",
]
RAW_FEATURES = [
    "mileage",
    "city_fuel_economy",
    "engine_displacement",
    "horsepower",
    "year",
    "owner_count",
    "daysonmarket",
]
FEATURE_SETS = {"scaled": SCALED_FEATURES, "raw": RAW_FEATURES}
LABEL = "price"

# Listing columns that carry no information for pricing and are dropped
# before listings are stored as text.
UNUSED_COLUMNS = [
    "bed",
    "bed_height",
    "bed_length",
    "cabin",
    "combine_fuel_economy",
    "is_certified",
    "fleet",
    "frame_damaged",
    "has_accidents",
    "isCab",
    "is_cpo",
    "salvage",
    "theft_title",
    "vehicle_damage_category",
    "description",
    "major_options",
]

# Free-text columns removed from a stored listings table.
STORED_TEXT_COLUMNS = ["description", "major_options"]

# Vehicle age is measured against this model year.
AS_OF_YEAR = 2021

# Hashed train/test split: md5 of SPLIT_SALT + vin, first 8 hex digits,
# modulo SPLIT_BUCKETS; buckets below TRAIN_BUCKETS are training rows.
SPLIT_SALT = "42:"
SPLIT_BUCKETS = 10000
TRAIN_BUCKETS = 7000

# Elastic-net settings of the price regression.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
CONVERGED_MAX_ITER = 1000
CONVERGED_TOL = 1e-14

# Published predictions table, in column order, with the storage limits
# each row must respect.
PREDICTION_COLUMNS = [
    "vin",
    "model",
    "prediction",
    "price",
    "difference",
    "predictors",
    "make",
    "age",
]
PREDICTIONS_DDL = (
    "vin string, model string, prediction decimal(38,2), price double, "
    "difference decimal(5,2), predictors string, make string, age int"
)
VIN_WIDTH = 17
NAME_WIDTH = 50
PREDICTORS_WIDTH = 200
DIFFERENCE_FLOOR = -1000

# The two predictions tables with their text lengths declared.
TYPED_PREDICTIONS = [
    ("vin", f"VARCHAR({VIN_WIDTH})"),
    ("model", f"VARCHAR({NAME_WIDTH})"),
    ("prediction", "DECIMAL(38,2)"),
    ("price", "DOUBLE"),
    ("difference", "DECIMAL(5,2)"),
    ("predictors", f"VARCHAR({PREDICTORS_WIDTH})"),
    ("make", f"VARCHAR({NAME_WIDTH})"),
    ("age", "INT"),
]
TYPED_COMPACT_PREDICTIONS = [("predictions", "DOUBLE"), ("price", "DOUBLE"), ("predictors", f"VARCHAR({PREDICTORS_WIDTH})")]

# Reasons a scored row can't be stored, in the order they are checked.
REJECT_REASONS = ["not_finite", "null_difference", "difference_overflow", "too_long"]

# Listings stored as text: the key may hold 50 characters, other values 200
# in the first layout and 300 once widened.
TEXT_KEY_WIDTH = 50
TEXT_VALUE_WIDTH = 200
TEXT_WIDE_VALUE_WIDTH = 300

# Browsing: the first page size, the step of "load more", and the
# placeholder text the search box submits when left untouched.
PAGE_LIMIT = 50
PAGE_STEP = 25
SEARCH_PLACEHOLDER = "Search Car Model..."

# More rows than any table holds: a page size above it shows the same rows.
LARGEST_PAGE = 10**15

# Page columns: rank, identifiers, prediction, price, signed accuracy, label, age.
PAGE_COLUMNS = [
    "idx",
    "vin",
    "make",
    "model",
    "prediction",
    "price",
    "difference",
    "accuracy_text",
    "age",
]
