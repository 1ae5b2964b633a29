SELECT (3 - grouping(country_code) - grouping(city) - grouping(product_category))::INTEGER AS level,
       country_code, city, product_category, sum(revenue_eur::DECIMAL(38,6))::DOUBLE AS revenue_eur,
       count(*) AS rows
FROM silver GROUP BY ROLLUP (country_code, city, product_category)
