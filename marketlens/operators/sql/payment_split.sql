WITH pl AS (SELECT l.*, o.created_at, o.status, o.payment_method FROM order_lines l JOIN purchases o ON o.order_id = l.order_id WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30')
SELECT COALESCE(payment_method, 'Unknown') AS payment_method, CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(quantity AS DECIMAL(20,0)) * CAST(price_per_unit AS DECIMAL(18,2))) AS DOUBLE) * 0.18 AS tax_estimate FROM pl GROUP BY 1
