SELECT date_raw, mean_temp_raw, events, city FROM weather_checked WHERE outcome = 'bad_date'
