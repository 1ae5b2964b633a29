SELECT a.city, a.country_code, a.total_revenue_eur, a.active_days, a.daily_avg_revenue_eur,
       b.product_category, b.category_revenue_eur, b.category_share_pct,
       c.product_name AS top_product, c.product_revenue_eur AS top_product_revenue_eur
FROM (SELECT city, country_code, sum(revenue_eur::DECIMAL(38,6))::DOUBLE AS total_revenue_eur,
             count(DISTINCT sale_date) AS active_days,
             CASE WHEN count(DISTINCT sale_date) = 0 THEN NULL
                  ELSE round(sum(revenue_eur::DECIMAL(38,6))::DOUBLE / count(DISTINCT sale_date), 2) END
                 AS daily_avg_revenue_eur
      FROM silver GROUP BY city, country_code) a
LEFT JOIN (SELECT city, product_category, rev::DOUBLE AS category_revenue_eur,
                  CASE WHEN sum(rev) OVER (PARTITION BY city) = 0 THEN NULL
                       ELSE round(rev::DOUBLE * 100.0 / (sum(rev) OVER (PARTITION BY city))::DOUBLE, 1) END
                      AS category_share_pct
           FROM (SELECT city, product_category, sum(revenue_eur::DECIMAL(38,6)) AS rev FROM silver GROUP BY ALL)) b
  ON b.city = a.city
LEFT JOIN (SELECT city, product_name, rev::DOUBLE AS product_revenue_eur FROM (
               SELECT city, product_name, rev,
                      row_number() OVER (PARTITION BY city ORDER BY rev DESC, product_name ASC NULLS LAST) AS rk
               FROM (SELECT city, product_name, sum(revenue_eur::DECIMAL(38,6)) AS rev FROM silver GROUP BY ALL))
           WHERE rk <= 5) c
  ON c.city = a.city
ORDER BY a.total_revenue_eur DESC, b.category_revenue_eur DESC
