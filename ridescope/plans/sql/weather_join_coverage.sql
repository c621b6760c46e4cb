, per AS (SELECT weather_date, count(*) AS n FROM weather GROUP BY 1), d AS (SELECT d.service, d.pickup_date, COALESCE(p.n, 0) AS n FROM daily d LEFT JOIN per p ON p.weather_date = d.pickup_date) SELECT service, CAST(year(pickup_date) AS INTEGER) AS year, count(*) AS ride_days, count(*) FILTER (WHERE n >= 1) AS days_matched, count(*) FILTER (WHERE n = 0) AS days_unmatched, count(*) FILTER (WHERE n >= 2) AS days_repeated FROM d GROUP BY ALL
