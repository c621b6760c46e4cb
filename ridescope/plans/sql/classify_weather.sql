SELECT events, condition FROM weather_checked
