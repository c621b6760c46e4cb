SELECT date_raw, mean_temp_raw, events, city FROM weather_fields
