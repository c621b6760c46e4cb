SELECT service, CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, CAST(hour(pickup_ts) // 4 AS INTEGER) AS slot, count(*) AS rides FROM trips GROUP BY ALL
