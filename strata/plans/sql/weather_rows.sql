-- Weather readings of calls with status 200 and a JSON body, and their daily rollup.
usable AS (
    SELECT *, json_extract(body, '$.current') AS cur
    FROM weather_calls
    WHERE status = 200 AND coalesce(json_valid(body), false)
),
readings AS (
    SELECT call_id, city, latitude, longitude, requested_at,
           CASE city WHEN 'Prague' THEN 'CZ' WHEN 'Vienna' THEN 'AT' WHEN 'Berlin' THEN 'DE' WHEN 'Warsaw' THEN 'PL'
                WHEN 'Bratislava' THEN 'SK' WHEN 'Budapest' THEN 'HU' WHEN 'Paris' THEN 'FR' WHEN 'Madrid' THEN 'ES'
                WHEN 'Rome' THEN 'IT' WHEN 'Amsterdam' THEN 'NL' WHEN 'Brussels' THEN 'BE' WHEN 'Copenhagen' THEN 'DK'
                WHEN 'Stockholm' THEN 'SE' WHEN 'Helsinki' THEN 'FI' WHEN 'Lisbon' THEN 'PT' WHEN 'Dublin' THEN 'IE'
           END AS country,
           CASE WHEN cur IS NULL OR json_extract(cur, '$.time') IS NULL THEN timezone('UTC', requested_at)
                ELSE TRY_CAST(json_extract_string(cur, '$.time') AS TIMESTAMP) END AS timestamp,
           TRY_CAST(json_extract_string(cur, '$.temperature_2m') AS DOUBLE) AS temperature_c,
           TRY_CAST(json_extract_string(cur, '$.relative_humidity_2m') AS DOUBLE) AS humidity_pct,
           TRY_CAST(json_extract_string(cur, '$.precipitation') AS DOUBLE) AS precipitation_mm,
           TRY_CAST(json_extract_string(cur, '$.wind_speed_10m') AS DOUBLE) AS wind_speed_kmh
    FROM usable
),
weather_daily AS (
    SELECT city, country, CAST(timestamp AS DATE) AS date,
           (sum(temperature_c::DECIMAL(28,6))::DOUBLE / count(temperature_c)) AS avg_temperature_c,
           (sum(humidity_pct::DECIMAL(28,6))::DOUBLE / count(humidity_pct)) AS avg_humidity_pct,
           sum(precipitation_mm::DECIMAL(28,6))::DOUBLE AS total_precipitation_mm,
           (sum(wind_speed_kmh::DECIMAL(28,6))::DOUBLE / count(wind_speed_kmh)) AS avg_wind_speed_kmh
    FROM readings GROUP BY city, country, CAST(timestamp AS DATE)
)
