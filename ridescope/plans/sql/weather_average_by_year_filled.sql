, a AS (SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, condition, count(*) AS n_days, sum(rides) / count(*) AS avg_rides FROM daily_weather GROUP BY ALL), f AS (SELECT DISTINCT service, year FROM a), c AS (SELECT unnest(['Rain', 'Snow', 'normal']) AS condition) SELECT f.service, f.year, c.condition, COALESCE(a.n_days, 0) AS n_days, COALESCE(a.avg_rides, 0.0) AS avg_rides FROM f CROSS JOIN c LEFT JOIN a ON a.service = f.service AND a.year = f.year AND a.condition = c.condition
