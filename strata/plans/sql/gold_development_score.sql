SELECT country_code, year, gdp_per_capita, inflation_pct, unemployment_pct,
       round((gdp_per_capita / nullif((SELECT max(gdp_per_capita) FROM cost), 0)) * 50
             + coalesce(greatest(100 - inflation_pct, 0), 0) * 0.25
             + coalesce(greatest(100 - unemployment_pct, 0), 0) * 0.25, 2) AS development_score
FROM cost
