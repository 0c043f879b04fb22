SELECT listing_id, vin, fleet, source_file FROM listings
