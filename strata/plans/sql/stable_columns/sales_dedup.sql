SELECT sale_date, country_code, city, product_category, product_name, quantity, unit_price, currency, _filename
FROM (SELECT *, row_number() OVER (PARTITION BY sale_date, city, product_name, _filename ORDER BY line_no DESC) AS rn
      FROM sales)
WHERE rn = 1
