SELECT p.country_code, p.year::INT AS year, count(*) AS matched_prices, 100 * exp(avg(ln(p.price / b.price))) AS price_index,
       any_value(e.inflation_pct) AS inflation_pct
FROM (SELECT country_code, product_name, currency, year(sale_date) AS year, sum(revenue_local::DECIMAL(28,10))::DOUBLE / sum(quantity) AS price
      FROM silver WHERE sale_date IS NOT NULL AND country_code IS NOT NULL AND product_name IS NOT NULL AND currency IS NOT NULL GROUP BY ALL) p
JOIN (SELECT country_code, product_name, currency, year(sale_date) AS year, sum(revenue_local::DECIMAL(28,10))::DOUBLE / sum(quantity) AS price
      FROM silver WHERE sale_date IS NOT NULL AND country_code IS NOT NULL AND product_name IS NOT NULL AND currency IS NOT NULL GROUP BY ALL) b
ON p.country_code = b.country_code AND p.product_name = b.product_name AND p.currency = b.currency AND p.year = b.year + 1
LEFT JOIN econ e ON e.country_code = p.country_code AND e.year = p.year
GROUP BY p.country_code, p.year
