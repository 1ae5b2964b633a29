SELECT rule, country_code, year, indicator_name, value FROM (
    SELECT CASE WHEN indicator_name = 'gdp_usd' AND value < 0 THEN 'gdp_negative'
                WHEN indicator_name = 'unemployment_pct' AND (value < 0 OR value > 50) THEN 'unemployment_range'
                WHEN indicator_name = 'population' AND value < 1000 THEN 'population_min' END AS rule, *
    FROM latest)
WHERE rule IS NOT NULL
