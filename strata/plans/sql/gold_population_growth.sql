SELECT country_code, year, population, prev AS prev_year_population,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round((population - prev) / prev * 100, 2) END AS growth_pct
FROM (SELECT country_code, year, population,
             lag(population) OVER (PARTITION BY country_code ORDER BY year) AS prev
      FROM econ WHERE population IS NOT NULL)
ORDER BY country_code, year
