SELECT strftime(o.created_at, '%Y-%m') AS month, p.category, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_lines l JOIN purchases o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
WHERE o.status IS DISTINCT FROM 'Cancelled' AND p.category IS NOT NULL GROUP BY 1, 2
