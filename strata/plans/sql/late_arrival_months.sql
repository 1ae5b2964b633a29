SELECT date_trunc('month', s.sale_date)::DATE AS sale_month, count(*) AS late_rows,
       count(DISTINCT s.drop_id) AS drops, max(t.dropped_at) AS last_dropped_at
FROM sales s JOIN taken t ON t.drop_id = s.drop_id
WHERE s.sale_date IS NOT NULL
  AND (year(timezone('UTC', t.dropped_at)) * 12 + month(timezone('UTC', t.dropped_at)))
      - (year(s.sale_date) * 12 + month(s.sale_date)) >= 2
GROUP BY 1
