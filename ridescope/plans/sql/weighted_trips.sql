SELECT service, pickup_ts, pickup_date, pickup_time, borough, CAST(weight AS INTEGER) AS weight FROM weighted
