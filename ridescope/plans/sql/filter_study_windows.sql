SELECT layout, pickup_raw, pickup_ts FROM checked WHERE pickup_ts IS NOT NULL AND (pre IS NULL OR pre NOT IN ('bad_timestamp', 'outside_window'))
