SELECT weather_date, mean_temp_raw, events, city FROM weather_fields WHERE year(weather_date) IN (2014, 2015) AND month(weather_date) BETWEEN 4 AND 7
