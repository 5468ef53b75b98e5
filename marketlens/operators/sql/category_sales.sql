SELECT p.category, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_lines l JOIN products p ON p.product_id = l.product_id
WHERE p.category IS NOT NULL GROUP BY 1
