SELECT * FROM weather_daily
