SELECT layout, pickup_raw, pickup_ts FROM parsed
