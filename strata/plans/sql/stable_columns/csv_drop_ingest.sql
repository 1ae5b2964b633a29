SELECT sale_date, country_code, city, product_category, product_name, quantity, unit_price, currency, _filename
FROM sales
