SELECT layout, pickup_ts, lat, lon, place_id, dist2, borough FROM outcomes WHERE layout <> 'uber_2015' AND pre IS NULL
