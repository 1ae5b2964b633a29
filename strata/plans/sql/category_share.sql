SELECT city, product_category, rev::DOUBLE AS category_revenue_eur,
       CASE WHEN sum(rev) OVER (PARTITION BY city) = 0 THEN NULL
            ELSE round(rev::DOUBLE * 100.0 / (sum(rev) OVER (PARTITION BY city))::DOUBLE, 1) END
           AS category_share_pct
FROM (SELECT city, product_category, sum(revenue_eur::DECIMAL(38,6)) AS rev FROM silver GROUP BY ALL)
