SELECT country_code, indicator, year, prev_fetched_at, fetched_at, old_value, value AS new_value
FROM (SELECT *, lag(value) OVER w AS old_value, lag(fetched_at) OVER w AS prev_fetched_at
      FROM (SELECT country_code, indicator, year, response_id, max(value) AS value, max(fetched_at) AS fetched_at
            FROM ind GROUP BY ALL)
      WINDOW w AS (PARTITION BY country_code, indicator, year ORDER BY fetched_at, response_id))
WHERE prev_fetched_at IS NOT NULL AND value IS DISTINCT FROM old_value
