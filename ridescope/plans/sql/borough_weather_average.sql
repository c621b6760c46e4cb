, db AS (SELECT service, borough, pickup_date, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY ALL) SELECT db.service, CAST(year(db.pickup_date) AS INTEGER) AS year, db.borough, w.condition, count(*) AS n_days, sum(db.rides) / count(*) AS avg_rides FROM db JOIN weather w ON w.weather_date = db.pickup_date GROUP BY ALL
