SELECT layout, pickup_ts, lat, lon, COALESCE(pre, 'kept') AS status FROM checked WHERE layout <> 'uber_2015' AND (pre IS NULL OR pre NOT IN ('bad_timestamp', 'outside_window'))
