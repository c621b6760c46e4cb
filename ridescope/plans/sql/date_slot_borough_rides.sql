SELECT service, pickup_date, CAST(hour(pickup_ts) // 4 AS INTEGER) AS slot, borough, count(*) AS rides FROM trips GROUP BY ALL
