, per AS (
    SELECT service, pickup_date, CAST(hour(pickup_ts) // 4 AS INTEGER) AS slot, CAST(sum(weight) AS BIGINT) AS rides
    FROM weighted GROUP BY ALL
)
SELECT p.service, p.slot, w.condition, count(*) AS n_days, sum(p.rides) / count(*) AS avg_rides
FROM per p JOIN weather w ON w.weather_date = p.pickup_date
GROUP BY ALL
