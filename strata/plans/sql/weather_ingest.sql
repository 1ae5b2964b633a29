SELECT call_id, city, country, latitude, longitude, timestamp, temperature_c, humidity_pct, precipitation_mm,
       wind_speed_kmh, requested_at
FROM readings
