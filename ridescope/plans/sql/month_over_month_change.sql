, m AS (SELECT service, CAST(date_trunc('month', pickup_date) AS DATE) AS month, borough, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY ALL) SELECT a.service, a.month, a.borough, a.rides, b.rides AS prev_rides, a.rides - b.rides AS change FROM m a LEFT JOIN m b ON b.service = a.service AND b.borough = a.borough AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
