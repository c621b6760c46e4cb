SELECT service, pickup_date, count(*) AS n_trips, count(DISTINCT (pickup_ts, borough)) AS n_distinct, count(*) - count(DISTINCT (pickup_ts, borough)) AS n_repeated FROM trips GROUP BY ALL
