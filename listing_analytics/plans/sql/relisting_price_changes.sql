WITH snapshots AS (
  SELECT DISTINCT ON (listing_id) vin, listing_id, scraped_at,
    TRY_CAST(regexp_extract(price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)\s*$', 1) AS DOUBLE) AS price
  FROM listings WHERE vin IS NOT NULL
), ordered AS (
  SELECT *,
    lag(listing_id) OVER w AS previous_listing_id,
    lag(price) OVER w AS previous_price,
    lag(scraped_at) OVER w AS previous_at
  FROM snapshots
  WINDOW w AS (PARTITION BY vin ORDER BY scraped_at, listing_id)
)
SELECT vin, listing_id, scraped_at, price, previous_listing_id, previous_price, price - previous_price AS price_change,
  (epoch_us(scraped_at) - epoch_us(previous_at)) / 86400000000.0 AS days_since_previous
FROM ordered WHERE previous_listing_id IS NOT NULL
