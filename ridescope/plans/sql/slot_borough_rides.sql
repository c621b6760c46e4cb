SELECT service, lpad(CAST((hour(pickup_ts) // 4) * 4 AS VARCHAR), 2, '0') || ':00:00' AS slot_start, borough, count(*) AS rides FROM trips GROUP BY ALL
