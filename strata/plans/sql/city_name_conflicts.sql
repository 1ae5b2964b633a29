SELECT city, list_sort(list(DISTINCT country_code) FILTER (WHERE country_code IS NOT NULL)) AS countries,
       count(*) AS rows
FROM silver WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT country_code) >= 2
