WITH pl AS (SELECT l.*, o.created_at, o.status, o.payment_method FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30')
SELECT p.category, SUM(quantity)::BIGINT AS units, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM pl JOIN products p ON p.product_id = pl.product_id WHERE p.category IS NOT NULL GROUP BY 1
