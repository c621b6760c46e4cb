SELECT service, CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, dayname(min(pickup_date)) AS weekday_name, count(*) AS n_days, sum(rides) / count(*) AS avg_rides FROM daily GROUP BY service, isodow(pickup_date)
