SELECT month, borough, taxi_rides, uber_rides, uber_rides / (taxi_rides + uber_rides) AS uber_share FROM (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, borough, CAST(COALESCE(sum(weight) FILTER (WHERE service = 'taxi'), 0) AS BIGINT) AS taxi_rides, CAST(COALESCE(sum(weight) FILTER (WHERE service = 'uber'), 0) AS BIGINT) AS uber_rides FROM weighted GROUP BY 1, 2)
