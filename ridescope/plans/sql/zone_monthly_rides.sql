SELECT CAST(location_id AS INTEGER) AS location_id, CAST(date_trunc('month', pickup_ts) AS DATE) AS month, count(*) AS rides
FROM outcomes WHERE layout = 'uber_2015' AND outcome = 'kept'
GROUP BY ALL
