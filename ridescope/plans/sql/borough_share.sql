SELECT service, year, borough, rides, rides / sum(rides) OVER (PARTITION BY service, year) AS share FROM (SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, borough, count(*) AS rides FROM trips GROUP BY ALL)
