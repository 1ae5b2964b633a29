SELECT m.city, m.country_code, e.year, e.gdp_usd, e.gdp_growth_pct, e.inflation_pct, e.unemployment_pct,
       e.population, w.avg_temperature_c, w.total_precipitation_mm
FROM (VALUES ('Prague', 'CZ'), ('Vienna', 'AT'), ('Berlin', 'DE'), ('Warsaw', 'PL'), ('Bratislava', 'SK'),
             ('Budapest', 'HU'), ('Paris', 'FR'), ('Madrid', 'ES'), ('Rome', 'IT'), ('Amsterdam', 'NL'),
             ('Copenhagen', 'DK'), ('Stockholm', 'SE'), ('Helsinki', 'FI'), ('Lisbon', 'PT'), ('Dublin', 'IE'))
     AS m(city, country_code)
JOIN econ e ON e.country_code = m.country_code AND e.year = (SELECT max(year) FROM econ)
LEFT JOIN weather_daily w ON w.city = m.city AND year(w.date) = e.year
