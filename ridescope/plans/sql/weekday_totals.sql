SELECT service, CAST(isodow(pickup_date) - 1 AS INTEGER) AS weekday, dayname(min(pickup_date)) AS weekday_name, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY service, isodow(pickup_date)
