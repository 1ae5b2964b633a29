SELECT sale_date, country_code, city, product_category, product_name, quantity, unit_price, currency, _filename
FROM sales
WHERE sale_date IS NULL OR country_code IS NULL OR city IS NULL OR product_name IS NULL OR quantity IS NULL
   OR unit_price IS NULL
