SELECT 'not_null' AS rule, count(*) AS violations, count(*) = 0 AS passed
FROM latest
WHERE year BETWEEN 2010 AND 2024 AND (country_code IS NULL OR indicator_name IS NULL OR value IS NULL)
UNION ALL
SELECT 'unique_combination', count(*), count(*) = 0
FROM (SELECT 1 FROM latest WHERE year BETWEEN 2010 AND 2024
      GROUP BY country_code, year, indicator HAVING count(*) > 1)
