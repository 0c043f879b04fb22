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
), ranges AS (
  SELECT min(mileage) AS mn_mileage, max(mileage) AS mx_mileage,
    min(city_fuel_economy) AS mn_city_fuel_economy, max(city_fuel_economy) AS mx_city_fuel_economy,
    min(engine_displacement) AS mn_engine_displacement, max(engine_displacement) AS mx_engine_displacement,
    min(horsepower) AS mn_horsepower, max(horsepower) AS mx_horsepower
  FROM clean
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
), by_model AS (
  SELECT make_name, model_name, quantile_cont(mileage, 0.5) AS mileage, quantile_cont(city_fuel_economy, 0.5) AS city_fuel_economy, quantile_cont(engine_displacement, 0.5) AS engine_displacement, quantile_cont(horsepower, 0.5) AS horsepower, quantile_cont(year, 0.5) AS year, quantile_cont(owner_count, 0.5) AS owner_count, quantile_cont(daysonmarket, 0.5) AS daysonmarket FROM clean GROUP BY make_name, model_name
), by_make AS (
  SELECT make_name, quantile_cont(mileage, 0.5) AS mileage, quantile_cont(city_fuel_economy, 0.5) AS city_fuel_economy, quantile_cont(engine_displacement, 0.5) AS engine_displacement, quantile_cont(horsepower, 0.5) AS horsepower, quantile_cont(year, 0.5) AS year, quantile_cont(owner_count, 0.5) AS owner_count, quantile_cont(daysonmarket, 0.5) AS daysonmarket FROM clean GROUP BY make_name
), overall AS (
  SELECT quantile_cont(mileage, 0.5) AS mileage, quantile_cont(city_fuel_economy, 0.5) AS city_fuel_economy, quantile_cont(engine_displacement, 0.5) AS engine_displacement, quantile_cont(horsepower, 0.5) AS horsepower, quantile_cont(year, 0.5) AS year, quantile_cont(owner_count, 0.5) AS owner_count, quantile_cont(daysonmarket, 0.5) AS daysonmarket FROM clean
), filled AS (
  SELECT t.listing_id, t.vin, (NOT coalesce(isfinite(t.mileage), false))::INTEGER + (NOT coalesce(isfinite(t.city_fuel_economy), false))::INTEGER + (NOT coalesce(isfinite(t.engine_displacement), false))::INTEGER + (NOT coalesce(isfinite(t.horsepower), false))::INTEGER + (NOT coalesce(isfinite(t.year), false))::INTEGER + (NOT coalesce(isfinite(t.owner_count), false))::INTEGER + (NOT coalesce(isfinite(t.daysonmarket), false))::INTEGER AS n_filled,
    coalesce(CASE WHEN isfinite(t.mileage) THEN t.mileage END, a.mileage, b.mileage, c.mileage) AS mileage,
    coalesce(CASE WHEN isfinite(t.city_fuel_economy) THEN t.city_fuel_economy END, a.city_fuel_economy, b.city_fuel_economy, c.city_fuel_economy) AS city_fuel_economy,
    coalesce(CASE WHEN isfinite(t.engine_displacement) THEN t.engine_displacement END, a.engine_displacement, b.engine_displacement, c.engine_displacement) AS engine_displacement,
    coalesce(CASE WHEN isfinite(t.horsepower) THEN t.horsepower END, a.horsepower, b.horsepower, c.horsepower) AS horsepower,
    coalesce(CASE WHEN isfinite(t.year) THEN t.year END, a.year, b.year, c.year) AS year,
    coalesce(CASE WHEN isfinite(t.owner_count) THEN t.owner_count END, a.owner_count, b.owner_count, c.owner_count) AS owner_count,
    coalesce(CASE WHEN isfinite(t.daysonmarket) THEN t.daysonmarket END, a.daysonmarket, b.daysonmarket, c.daysonmarket) AS daysonmarket
  FROM typed t LEFT JOIN by_model a USING (make_name, model_name) LEFT JOIN by_make b ON t.make_name = b.make_name, overall c
  WHERE NOT (t.vin IS NOT NULL AND t.make_name IS NOT NULL AND t.model_name IS NOT NULL AND coalesce(NOT isnan(t.mileage), false) AND coalesce(NOT isnan(t.city_fuel_economy), false) AND coalesce(NOT isnan(t.engine_displacement), false) AND coalesce(NOT isnan(t.horsepower), false) AND coalesce(NOT isnan(t.year), false) AND coalesce(NOT isnan(t.owner_count), false) AND coalesce(NOT isnan(t.daysonmarket), false) AND coalesce(NOT isnan(t.price), false))
)
SELECT listing_id, vin, n_filled, (((((((w0 * printf('%.3f', CASE WHEN mx_mileage = mn_mileage THEN 0.5 ELSE (mileage - mn_mileage) * (1.0::DOUBLE / (mx_mileage - mn_mileage)) END)::DOUBLE) + w1 * printf('%.3f', CASE WHEN mx_city_fuel_economy = mn_city_fuel_economy THEN 0.5 ELSE (city_fuel_economy - mn_city_fuel_economy) * (1.0::DOUBLE / (mx_city_fuel_economy - mn_city_fuel_economy)) END)::DOUBLE) + w2 * printf('%.3f', CASE WHEN mx_engine_displacement = mn_engine_displacement THEN 0.5 ELSE (engine_displacement - mn_engine_displacement) * (1.0::DOUBLE / (mx_engine_displacement - mn_engine_displacement)) END)::DOUBLE) + w3 * printf('%.3f', CASE WHEN mx_horsepower = mn_horsepower THEN 0.5 ELSE (horsepower - mn_horsepower) * (1.0::DOUBLE / (mx_horsepower - mn_horsepower)) END)::DOUBLE) + w4 * (2021.0 - year)) + w5 * owner_count) + w6 * daysonmarket) + b AS prediction
FROM filled, ranges, terms
