WITH pl AS (SELECT l.*, o.created_at, o.status, o.payment_method FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
a AS (SELECT CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue, COUNT(DISTINCT order_id)::BIGINT AS order_count FROM pl)
SELECT revenue, order_count, CASE WHEN order_count = 0 THEN 0.0 ELSE revenue / order_count END AS avg_order_value,
       revenue * 0.034 AS est_refunds FROM a
