SELECT service, borough, slot, rides, rides / total AS share FROM (SELECT service, borough, slot, rides, sum(rides) OVER (PARTITION BY service, borough) AS total, row_number() OVER (PARTITION BY service, borough ORDER BY rides DESC, slot) AS rn FROM (SELECT service, borough, CAST(hour(pickup_ts) // 4 AS INTEGER) AS slot, count(*) AS rides FROM trips GROUP BY ALL)) WHERE rn = 1
