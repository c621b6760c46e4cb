SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, condition, count(*) AS n_days FROM daily_weather GROUP BY ALL
