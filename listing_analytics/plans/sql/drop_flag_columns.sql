SELECT listing_id, vin, make_name, model_name, mileage, city_fuel_economy, engine_displacement, horsepower, year, owner_count, daysonmarket, price, listed_date, scraped_at, source_file FROM listings
