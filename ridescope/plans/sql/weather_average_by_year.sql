SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, condition, count(*) AS n_days, sum(rides) / count(*) AS avg_rides FROM daily_weather GROUP BY ALL
