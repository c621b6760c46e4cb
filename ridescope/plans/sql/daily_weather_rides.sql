SELECT * FROM daily_weather
