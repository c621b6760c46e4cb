SELECT layout, pickup_ts, borough FROM outcomes WHERE pre IS NULL AND borough IS NOT NULL AND borough NOT IN ('Unknown', 'EWR')
