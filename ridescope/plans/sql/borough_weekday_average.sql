, db AS (
    SELECT service, borough, pickup_date, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY ALL
)
SELECT service, borough, CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, count(*) AS n_days,
       sum(rides) / count(*) AS avg_rides
FROM db GROUP BY service, borough, isodow(pickup_date)
