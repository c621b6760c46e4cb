SELECT service, CAST(rank AS INTEGER) AS rank, pickup_date, rides FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY rides DESC, pickup_date) AS rank FROM daily) WHERE rank <= 10
