SELECT country_code, n::BIGINT AS years, slope, (last_year + 1)::INTEGER AS forecast_year,
       (sy - slope * sx) / n + slope * (last_year + 1 - 2000)::DOUBLE AS forecast_population
FROM (SELECT *, (n * sxy - sx * sy) / nullif(n * sxx - sx * sx, 0) AS slope
      FROM (SELECT country_code, count(*)::DOUBLE AS n,
                   sum((year - 2000)::DECIMAL(10,0))::DOUBLE AS sx,
                   sum(population::DECIMAL(28,6))::DOUBLE AS sy,
                   sum((year - 2000)::DECIMAL(10,0) * population::DECIMAL(28,6))::DOUBLE AS sxy,
                   sum((year - 2000)::DECIMAL(10,0) * (year - 2000)::DECIMAL(10,0))::DOUBLE AS sxx,
                   max(year) AS last_year
            FROM econ WHERE population IS NOT NULL GROUP BY country_code HAVING count(*) >= 3))
