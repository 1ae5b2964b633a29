SELECT 'not_null' AS rule, count(*) AS violations, count(*) = 0 AS passed
FROM readings
WHERE timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp < TIMESTAMP '2025-01-01 00:00:00'
  AND (city IS NULL OR temperature_c IS NULL)
