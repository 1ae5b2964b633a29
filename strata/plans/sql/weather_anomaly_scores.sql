SELECT call_id, city, timestamp, temperature_c, z FROM (
    SELECT r.call_id, r.city, r.timestamp, r.temperature_c,
           CASE WHEN m.std_c = 0 THEN NULL ELSE (r.temperature_c - m.mean_c) / m.std_c END AS z
    FROM readings r
    JOIN (SELECT city, month, s1 / n AS mean_c, sqrt(greatest((n * s2 - s1 * s1) / (n * n), 0.0)) AS std_c
          FROM (SELECT city, month(timestamp) AS month, count(*)::DOUBLE AS n,
                       sum(temperature_c::DECIMAL(20,6))::DOUBLE AS s1,
                       sum(temperature_c::DECIMAL(20,6) * temperature_c::DECIMAL(20,6))::DOUBLE AS s2
                FROM readings WHERE temperature_c IS NOT NULL AND timestamp IS NOT NULL
                GROUP BY city, month(timestamp))) m
      ON m.city = r.city AND m.month = month(r.timestamp)
    WHERE r.temperature_c IS NOT NULL AND r.timestamp IS NOT NULL)
WHERE abs(z) > 4
