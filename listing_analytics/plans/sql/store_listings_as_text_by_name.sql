SELECT CAST(listing_id AS VARCHAR) AS listing_id, vin, make_name, price, strftime(timezone('UTC', scraped_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS scraped_at FROM listings WHERE vin IS NOT NULL
