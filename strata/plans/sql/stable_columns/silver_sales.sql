SELECT sale_date, country_code, city, product_category, product_name, quantity, unit_price, currency, revenue_eur,
       revenue_local, _filename
FROM silver
