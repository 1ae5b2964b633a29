SELECT s.city, s.country_code, s.sale_date, s.revenue_eur, s.lines, w.avg_temperature_c, w.total_precipitation_mm
FROM (SELECT city, country_code, sale_date, sum(revenue_eur::DECIMAL(38,6))::DOUBLE AS revenue_eur, count(*) AS lines
      FROM silver WHERE sale_date IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL) s
LEFT JOIN weather_daily w ON w.city = s.city AND w.country = s.country_code AND w.date = s.sale_date
