SELECT 'not_null' AS rule, count(*) AS violations, count(*) = 0 AS passed
FROM sales
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND (country_code IS NULL OR city IS NULL OR product_name IS NULL OR quantity IS NULL OR unit_price IS NULL)
UNION ALL
SELECT 'unique_combination', count(*), count(*) = 0
FROM (SELECT 1 FROM sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY sale_date, city, product_name, _filename HAVING count(*) > 1)
