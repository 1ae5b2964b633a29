SELECT city, country_code, sum(revenue_eur::DECIMAL(38,6))::DOUBLE AS total_revenue_eur,
       count(DISTINCT sale_date) AS active_days,
       CASE WHEN count(DISTINCT sale_date) = 0 THEN NULL
            ELSE round(sum(revenue_eur::DECIMAL(38,6))::DOUBLE / count(DISTINCT sale_date), 2) END
           AS daily_avg_revenue_eur
FROM silver GROUP BY city, country_code
