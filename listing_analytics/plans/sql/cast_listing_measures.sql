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
)
SELECT * FROM typed
