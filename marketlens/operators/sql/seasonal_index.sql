WITH r AS (SELECT p.category, CAST(quarter(o.created_at) AS INTEGER) AS quarter, SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS rev
           FROM order_lines l JOIN purchases o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
           WHERE o.status IS DISTINCT FROM 'Cancelled' AND p.category IS NOT NULL GROUP BY 1, 2)
SELECT category, quarter, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / (CAST(SUM(rev) OVER (PARTITION BY category) AS DOUBLE) / COUNT(*) OVER (PARTITION BY category)) AS seasonal_index
FROM r
