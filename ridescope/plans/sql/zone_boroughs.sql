SELECT pickup_ts, location_id, borough, CASE WHEN outcome = 'bad_location_id' THEN 'bad_location_id' WHEN outcome = 'unknown_borough' THEN 'unknown_borough' ELSE 'kept' END AS status FROM outcomes WHERE layout = 'uber_2015' AND pre IS NULL
