SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, count(*) AS rides FROM trips GROUP BY ALL
