SELECT service, CAST(hour(pickup_ts) AS INTEGER) AS hour, borough, count(*) AS rides FROM trips GROUP BY ALL
