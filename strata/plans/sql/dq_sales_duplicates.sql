SELECT sale_date, city, product_name, _filename, count(*) AS row_count FROM sales
GROUP BY sale_date, city, product_name, _filename HAVING count(*) > 1
