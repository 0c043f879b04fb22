WITH typed AS (
  SELECT listing_id, scraped_at, vin, make_name, model_name,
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
), ranges AS (
  SELECT min(mileage) AS mn_mileage, max(mileage) AS mx_mileage,
    min(city_fuel_economy) AS mn_city_fuel_economy, max(city_fuel_economy) AS mx_city_fuel_economy,
    min(engine_displacement) AS mn_engine_displacement, max(engine_displacement) AS mx_engine_displacement,
    min(horsepower) AS mn_horsepower, max(horsepower) AS mx_horsepower
  FROM clean
), scaled AS (
  SELECT clean.*,
    printf('%.3f', CASE WHEN mx_mileage = mn_mileage THEN 0.5 ELSE (mileage - mn_mileage) * (1.0::DOUBLE / (mx_mileage - mn_mileage)) END)::DOUBLE AS mileage_Scaled,
    printf('%.3f', CASE WHEN mx_city_fuel_economy = mn_city_fuel_economy THEN 0.5 ELSE (city_fuel_economy - mn_city_fuel_economy) * (1.0::DOUBLE / (mx_city_fuel_economy - mn_city_fuel_economy)) END)::DOUBLE AS city_fuel_economy_Scaled,
    printf('%.3f', CASE WHEN mx_engine_displacement = mn_engine_displacement THEN 0.5 ELSE (engine_displacement - mn_engine_displacement) * (1.0::DOUBLE / (mx_engine_displacement - mn_engine_displacement)) END)::DOUBLE AS engine_displacement_Scaled,
    printf('%.3f', CASE WHEN mx_horsepower = mn_horsepower THEN 0.5 ELSE (horsepower - mn_horsepower) * (1.0::DOUBLE / (mx_horsepower - mn_horsepower)) END)::DOUBLE AS horsepower_Scaled
  FROM clean, ranges
), terms AS (
  SELECT max(CASE WHEN position = 0 THEN value END) AS w0,
    max(CASE WHEN position = 1 THEN value END) AS w1,
    max(CASE WHEN position = 2 THEN value END) AS w2,
    max(CASE WHEN position = 3 THEN value END) AS w3,
    max(CASE WHEN position = 4 THEN value END) AS w4,
    max(CASE WHEN position = 5 THEN value END) AS w5,
    max(CASE WHEN position = 6 THEN value END) AS w6,
    max(CASE WHEN position IS NULL THEN value END) AS b
  FROM (SELECT DISTINCT model_id, position, term, value FROM model_terms) WHERE model_id = 1
), test AS (
  SELECT scaled.*, (((((((w0 * mileage_Scaled) + w1 * city_fuel_economy_Scaled) + w2 * engine_displacement_Scaled) + w3 * horsepower_Scaled) + w4 * age) + w5 * owner_count) + w6 * daysonmarket) + b AS prediction
  FROM scaled, terms
  WHERE (vin, scraped_at, listing_id) IN (SELECT (vin, max(scraped_at), max_by(listing_id, (scraped_at, listing_id))) FROM listings GROUP BY vin)
), conformed AS (
  SELECT test.*, concat(mileage_Scaled::VARCHAR, ' ', city_fuel_economy_Scaled::VARCHAR, ' ', engine_displacement_Scaled::VARCHAR, ' ', horsepower_Scaled::VARCHAR, ' ', age::VARCHAR, ' ', owner_count::VARCHAR, ' ', daysonmarket::VARCHAR, ' ') AS predictors, CASE WHEN isfinite((1.0::DOUBLE - abs(prediction - price) / price) * 100.0::DOUBLE) THEN ((1.0::DOUBLE - abs(prediction - price) / price) * 100.0::DOUBLE)::VARCHAR::DECIMAL(38,2) END AS difference
  FROM test
), checked AS (
  SELECT conformed.*,
    CASE WHEN NOT (isfinite(prediction) AND isfinite(price) AND isfinite(mileage_Scaled) AND isfinite(city_fuel_economy_Scaled) AND isfinite(engine_displacement_Scaled) AND isfinite(horsepower_Scaled) AND isfinite(age) AND isfinite(owner_count) AND isfinite(daysonmarket)) THEN 'not_finite'
         WHEN difference IS NULL THEN 'null_difference'
         WHEN abs(difference) >= 1000 THEN 'difference_overflow'
         WHEN length(vin) > 17 OR length(make_name) > 50 OR length(model_name) > 50 OR length(predictors) > 200 THEN 'too_long'
    END AS reject_reason
  FROM conformed
), priced AS (
  SELECT DISTINCT vin, make_name, model_name, price, prediction::VARCHAR::DECIMAL(38,2) AS prediction,
    (prediction::VARCHAR::DECIMAL(38,2) - price::VARCHAR::DECIMAL(38,2))::DECIMAL(38,2) AS saving
  FROM checked WHERE reject_reason IS NULL
)
SELECT *, CAST(row_number() OVER (PARTITION BY make_name ORDER BY saving DESC, vin) AS INTEGER) AS make_rank FROM priced WHERE saving > 0
