SELECT outcome, count(*) AS n_rows FROM weather_checked GROUP BY outcome
