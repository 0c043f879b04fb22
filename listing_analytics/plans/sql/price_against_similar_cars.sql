WITH offers AS (
  SELECT vin, make_name, model_name,
    TRY_CAST(regexp_extract(year, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS year,
    TRY_CAST(regexp_extract(mileage, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS mileage,
    TRY_CAST(regexp_extract(price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS price
  FROM listings WHERE vin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY scraped_at DESC, listing_id DESC) = 1
), cars AS (
  SELECT * FROM offers
  WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND isfinite(year) AND isfinite(mileage) AND isfinite(price) AND price > 0
), nearest AS (
  SELECT a.vin, b.price
  FROM cars a JOIN cars b ON a.make_name = b.make_name AND a.model_name = b.model_name AND a.year = b.year AND a.vin <> b.vin
  QUALIFY row_number() OVER (PARTITION BY a.vin ORDER BY abs(b.mileage - a.mileage), b.vin) <= 10
), middle AS (
  SELECT vin, count(*) AS n, median(price) AS price FROM nearest GROUP BY vin
)
SELECT cars.vin, cars.price, coalesce(n, 0)::INTEGER AS n_similar, middle.price AS similar_price, cars.price - middle.price AS price_gap
FROM cars LEFT JOIN middle ON middle.vin = cars.vin
