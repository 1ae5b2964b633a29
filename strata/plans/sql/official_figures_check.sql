SELECT coalesce(i.country_code, s.country_code) AS country_code, coalesce(i.year, s.year)::INT AS year,
       coalesce(i.measure, s.measure) AS measure, indicator_value, statistics_value, indicator_value - statistics_value AS difference
FROM (SELECT country_code, year, 'population' AS measure, population AS indicator_value FROM econ WHERE population IS NOT NULL
      UNION ALL
      SELECT country_code, year, 'inflation_pct', inflation_pct FROM econ WHERE inflation_pct IS NOT NULL) i
FULL JOIN (
    SELECT substr(keys, 14) AS country_code, left(time, 4)::INT AS year,
           CASE dataset WHEN 'demo_pjan' THEN 'population' ELSE 'inflation_pct' END AS measure, avg(value) AS statistics_value
    FROM (SELECT dataset, keys, time, arg_max_null(value, (fetched_at, fetch_id, -line_no)) AS value FROM stat_rows GROUP BY ALL)
    WHERE value IS NOT NULL AND length(keys) = 15
      AND (dataset = 'demo_pjan' AND starts_with(keys, 'A,NR,TOTAL,T,') AND regexp_full_match(time, '[0-9]{4}')
           OR dataset = 'prc_hicp_manr' AND starts_with(keys, 'M,RCH_A,CP00,') AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}'))
    GROUP BY ALL) s
ON i.country_code = s.country_code AND i.year = s.year AND i.measure = s.measure
