SELECT city, arg_max(call_id, (timestamp, requested_at, call_id)) AS call_id,
       max(timestamp) AS timestamp,
       arg_max(temperature_c, (timestamp, requested_at, call_id)) AS temperature_c,
       arg_max(humidity_pct, (timestamp, requested_at, call_id)) AS humidity_pct,
       arg_max(precipitation_mm, (timestamp, requested_at, call_id)) AS precipitation_mm,
       arg_max(wind_speed_kmh, (timestamp, requested_at, call_id)) AS wind_speed_kmh
FROM readings WHERE timestamp IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY city
