WITH x AS (SELECT o.customer_id, pr.category, SUM(CAST(o.total_amount AS DECIMAL(18,2))) AS v
           FROM order_lines l JOIN purchases o ON o.order_id = l.order_id JOIN products pr ON pr.product_id = l.product_id
           WHERE o.status IS DISTINCT FROM 'Cancelled' AND pr.category IS NOT NULL GROUP BY 1, 2)
SELECT category, COUNT(*)::BIGINT AS customers, CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_customer_value FROM x GROUP BY 1
