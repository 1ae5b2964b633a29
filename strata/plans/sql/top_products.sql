SELECT city, rank::INTEGER AS rank, product_name, rev::DOUBLE AS product_revenue_eur FROM (
    SELECT city, product_name, rev,
           row_number() OVER (PARTITION BY city ORDER BY rev DESC, product_name ASC NULLS LAST) AS rank
    FROM (SELECT city, product_name, sum(revenue_eur::DECIMAL(38,6)) AS rev FROM silver GROUP BY ALL))
WHERE rank <= 5
