SELECT service, CAST(date_trunc('month', pickup_date) AS DATE) AS month, CAST(year(pickup_date) AS VARCHAR) || '-' || CAST(month(pickup_date) AS VARCHAR) AS month_label, borough, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY ALL
