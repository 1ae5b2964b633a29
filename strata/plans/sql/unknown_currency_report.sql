SELECT currency, count(*) AS rows, sum(revenue_local::DECIMAL(28,6))::DOUBLE AS revenue_local
FROM silver WHERE currency IS NULL OR currency NOT IN ('EUR', 'CZK', 'PLN', 'HUF')
GROUP BY currency
