WITH typed AS (
  SELECT listing_id, vin, make_name, model_name,
    TRY_CAST(regexp_extract(mileage, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS mileage,
    TRY_CAST(regexp_extract(city_fuel_economy, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS city_fuel_economy,
    TRY_CAST(regexp_extract(engine_displacement, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS engine_displacement,
    TRY_CAST(regexp_extract(horsepower, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS horsepower,
    TRY_CAST(regexp_extract(year, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS year,
    TRY_CAST(regexp_extract(owner_count, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS owner_count,
    TRY_CAST(regexp_extract(daysonmarket, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS daysonmarket,
    TRY_CAST(regexp_extract(price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS price
  FROM listings
), clean AS (
  SELECT *, 2021.0 - year AS age FROM typed
  WHERE vin IS NOT NULL AND make_name IS NOT NULL AND model_name IS NOT NULL AND mileage IS NOT NULL AND NOT isnan(mileage) AND city_fuel_economy IS NOT NULL AND NOT isnan(city_fuel_economy) AND engine_displacement IS NOT NULL AND NOT isnan(engine_displacement) AND horsepower IS NOT NULL AND NOT isnan(horsepower) AND year IS NOT NULL AND NOT isnan(year) AND owner_count IS NOT NULL AND NOT isnan(owner_count) AND daysonmarket IS NOT NULL AND NOT isnan(daysonmarket) AND price IS NOT NULL AND NOT isnan(price)
)
SELECT listing_id, year, age FROM clean
