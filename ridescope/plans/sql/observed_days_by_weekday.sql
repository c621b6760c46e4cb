SELECT service, CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, count(DISTINCT pickup_date) AS n_days FROM daily GROUP BY ALL
