SELECT service, CAST(floor(mean_temp / 10) * 10 AS INTEGER) AS temp_band, count(*) AS n_days, sum(rides) / count(*) AS avg_rides FROM daily_weather WHERE mean_temp IS NOT NULL AND NOT isnan(mean_temp) GROUP BY ALL
