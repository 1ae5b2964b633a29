SELECT city, country_code, month, revenue_eur, prev AS prev_revenue_eur,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE round((revenue_eur - prev) * 100.0 / prev, 2) END AS growth_pct
FROM (SELECT *, lag(revenue_eur) OVER (PARTITION BY city, country_code ORDER BY month) AS prev
      FROM (SELECT city, country_code, date_trunc('month', sale_date)::DATE AS month,
                   sum(revenue_eur::DECIMAL(38,6))::DOUBLE AS revenue_eur
            FROM silver WHERE sale_date IS NOT NULL GROUP BY ALL))
